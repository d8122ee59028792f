"""Change observations of the feeds: latest-wins state per source and domain.

An observation upserts or deletes the record of one company key
``(source, domain)``.  The latest ``observed_at`` wins whatever the arrival
order, a tie going to the larger ``update_id``; a redelivered observation is an
identical row, so it can never change the winner.  A delete that wins removes
the key, and it keeps winning over older observations that arrive later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.functions.keys import is_valid_domain
from linkfuse.operators.linkage import RECORD_TYPE, link_records, website_name

SOURCES = ("F", "G", "W")
VALUE_COLUMNS = ("name", "category", "phone", "country", "region")
STATE_COLUMNS = ("source", "domain", *VALUE_COLUMNS, "observed_at", "update_id")


def recency() -> Column:
    """Ordering of observations of one key: later event time, then larger id."""
    return F.struct(F.col("observed_at"), F.col("update_id"))


def valid_updates(updates: DataFrame) -> DataFrame:
    """Observations whose domain is a valid key."""
    return updates.where(is_valid_domain("domain"))


def latest_observations(updates: DataFrame) -> DataFrame:
    """The winning observation of each key, deletes included (tombstones).

    ``max_by`` aggregates partially on the map side, so a key edited millions
    of times is reduced before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in ("action", *VALUE_COLUMNS, "observed_at", "update_id")])
    return (
        updates.groupBy("source", "domain")
        .agg(F.max_by(row, recency()).alias("r"))
        .select("source", "domain", "r.*")
    )


def live_state(latest: DataFrame) -> DataFrame:
    """Drop tombstones: keys whose winning observation is a delete have no row."""
    return latest.where(F.col("action") != "delete").select(*STATE_COLUMNS)


def apply_updates(updates: DataFrame) -> DataFrame:
    """Current state per ``(source, domain)`` after all observations."""
    return live_state(latest_observations(valid_updates(updates)))


def update_record(source: str, row: Column) -> Column:
    """The feed record that a source's row of the five values stands for; a website's name is its legal name."""
    name = website_name(row["name"], F.lit(None).cast("string")) if source == "W" else row["name"]
    values = (row[c].alias(c) for c in VALUE_COLUMNS if c != "name")
    return F.struct(name.alias("name"), *values).cast(RECORD_TYPE)


def standing_record(source: str, row: Column) -> Column:
    """The feed record of a source's latest observation; null if there is none or it is a delete."""
    return F.when(row["action"] != "delete", update_record(source, row))


def state_records(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-source records ``(domain, record)`` of the state, in the feeds' shape."""
    row = F.struct(*VALUE_COLUMNS)
    return tuple(
        state.where(F.col("source") == src).select("domain", update_record(src, row).alias(src.lower())) for src in SOURCES
    )


def state_entities(state: DataFrame) -> DataFrame:
    """Linked entities of the current state: one per domain present in any source."""
    return link_records(*state_records(state))


def lateness(updates: DataFrame) -> DataFrame:
    """Per source and UTC day of observation: updates, late ones and the largest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("observed_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        updates.select("source", "update_id", day.alias("day"), delay.alias("delay"))
        .groupBy("source", "day")
        .agg(
            F.count_distinct("update_id").alias("updates"),
            F.count_distinct(F.when(F.col("delay") > 3_600_000_000, F.col("update_id"))).alias("late_updates"),
            (F.max("delay") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )


def redeliveries(updates: DataFrame) -> DataFrame:
    """Observation ids delivered more than once, with their number of copies."""
    return (
        updates.groupBy("update_id")
        .agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def edits_per_key(updates: DataFrame) -> DataFrame:
    """Distinct observations per valid ``(source, domain)``."""
    return (
        valid_updates(updates)
        .groupBy("source", "domain")
        .agg(F.count_distinct("update_id").alias("updates"))
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
