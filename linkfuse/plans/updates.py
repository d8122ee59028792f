"""Batch jobs over the change feed (``feed_updates``).

Every public function taking ``(spark, data_dir)`` reads ``feed_updates``
stored as Parquet under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfuse.operators import updates as upd
from linkfuse.operators.history import golden_history
from linkfuse.operators.survivorship import golden_records, rank_golden, resolve_entities
from linkfuse.session import work_dir
from linkfuse.streaming.updates_stream import append_observations, read_state


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/feed_updates.parquet")


def apply_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per source and domain after upserts and deletes.

    The winning observations are appended to a state table in the shared work folder;
    the returned rows are its live keys.
    """
    state_root = work_dir(spark, "feed_state")
    append_observations(read_updates(spark, data_dir), state_root)
    return read_state(spark, state_root)


def fuse_state(state: DataFrame) -> DataFrame:
    """Ranked golden records of a per-source state table, one per domain."""
    return rank_golden(golden_records(resolve_entities(upd.state_entities(state))))


def fuse_updated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records fused from the current per-source state of the change feed."""
    return fuse_state(apply_feed_updates(spark, data_dir))


def golden_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each golden record over the change feed, with the time span in which it held."""
    return golden_history(read_updates(spark, data_dir))


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late observations arrive, per source and UTC day of observation."""
    return upd.lateness(read_updates(spark, data_dir))


def duplicate_update_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations delivered more than once."""
    return upd.redeliveries(read_updates(spark, data_dir))


def most_edited_domains(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` company keys with the most distinct observations.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the rank is numbered over
    those ``k`` rows.
    """
    order = [F.col("updates").desc(), F.col("source"), F.col("domain")]
    top = upd.edits_per_key(read_updates(spark, data_dir)).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "source",
        "domain",
        "updates",
    )


def update_volume_by_hour_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations per source and UTC hour of observation (whole table)."""
    u = read_updates(spark, data_dir)
    return (
        u.select("source", upd.hour_start(F.col("observed_at")).alias("window_start"), "update_id")
        .groupBy("source", "window_start")
        .agg(F.count_distinct("update_id").alias("updates"))
    )


# --- reference SQL (DuckDB, over a view named feed_updates) --------------------

_VALID_DOMAIN = (
    "(domain IS NOT NULL AND regexp_full_match(domain, '"
    r"(?:(?:(?:xn--|_)[a-z0-9-]{0,61}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{0,60}[a-z0-9])?)\.)*(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}\.[a-z]{2,})"
    "'))"
)

CURRENT_STATE_SQL = f"""
SELECT source, domain, name, category, phone, country, region,
       timezone('UTC', observed_at) AS observed_at, update_id FROM (
    SELECT *, row_number() OVER (PARTITION BY source, domain ORDER BY observed_at DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM feed_updates WHERE {_VALID_DOMAIN})
) WHERE rn = 1 AND action <> 'delete'
"""

UPDATE_LATENESS_SQL = """
SELECT source, CAST(timezone('UTC', observed_at) AS DATE) AS day,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000)
           AS late_updates,
       max(epoch_us(received_at) - epoch_us(observed_at)) / 1000000.0 AS max_delay_seconds
FROM feed_updates GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT update_id, any_value(source) AS source, count(*) AS copies
FROM feed_updates GROUP BY update_id HAVING count(*) >= 2
"""

MOST_EDITED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updates DESC, source, domain) AS INTEGER) AS rank, source, domain, updates
FROM (SELECT source, domain, count(DISTINCT update_id) AS updates FROM feed_updates
      WHERE {_VALID_DOMAIN} GROUP BY source, domain)
QUALIFY rank <= 50
"""

HOURLY_VOLUME_SQL = """
SELECT source, make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 3600000000) AS window_start,
       count(DISTINCT update_id) AS updates
FROM feed_updates GROUP BY ALL
"""
