"""Streaming jobs over the change feed: source state, golden records, hourly volume, key validity, silence alarms.

Each job reads change observations as they land in a folder of Parquet files and
appends what a micro-batch changes to a plain Parquet table; the ``read_`` function
beside it tells what holds now.  A stopped job restarts from its checkpoint.  A batch
that is redone appends the same rows again, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkfuse.functions.keys import is_valid_domain
from linkfuse.operators import updates as upd
from linkfuse.operators.survivorship import golden_records, rank_golden, resolve_entities
from linkfuse.session import stored
from linkfuse.sources.feeds import GOLDEN_SCHEMA
from linkfuse.operators.history import latest_of_sources
from linkfuse.operators.silences import hourly_activity, silences
from linkfuse.streaming.running import run_stateful_stream, run_stream
from linkfuse.streaming.tables import append_current, read_current, read_or_empty

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

#: The winning observation of each key; deletes are kept, so that an older one applied later can't bring a key back.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("action", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in upd.VALUE_COLUMNS],
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("update_id", T.LongType()),
    ]
)

VALIDITY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("invalid_keys", T.LongType()),
        T.StructField("valid_keys", T.LongType()),
    ]
)

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("updates", T.LongType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
    ]
)

ALARM_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("last_received", T.TimestampType()),
        T.StructField("alarm_at", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
    ]
)


def read_update_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Observations landing as Parquet files in ``landing``, as a stream."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def append_observations(updates: DataFrame, state_root: str) -> None:
    """Append the winners among some observations to the state table."""
    latest = upd.latest_observations(upd.valid_updates(updates))
    latest.select(*STATE_SCHEMA.fieldNames()).write.mode("append").parquet(state_root)


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The current row of each source and domain: the latest of all appended observations, unless it is a delete."""
    return upd.live_state(upd.latest_observations(read_or_empty(spark, state_root, STATE_SCHEMA)))


def run_source_state_stream(
    spark: SparkSession,
    landing: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Maintain the per-source state table from the change feed as a stream.

    The latest observation wins whatever order batches come in, so the stream itself
    needs no state, and a late or redelivered observation is never dropped or counted twice.
    """

    def each_batch(updates: DataFrame, batch_id: int) -> None:
        append_observations(updates, state_root)

    stream = read_update_stream(spark, landing, files_per_batch)
    return run_stream(stream.writeStream.foreachBatch(each_batch), checkpoint, once)


def read_golden(spark: SparkSession, golden_root: str) -> DataFrame:
    """The ranked golden records that stand now."""
    return rank_golden(read_current(spark, golden_root, "domain", GOLDEN_SCHEMA))


def run_golden_stream(
    spark: SparkSession,
    landing: str,
    golden_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Keep golden records current, re-fusing only the domains a batch touches.

    Spark's state store keeps what each source last said about a domain, deletes
    included, and hands over all of it when any source says something new.  There is no
    watermark, so no observation is too late.  The state is kept in RocksDB, on the
    executors' disks.
    """

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        changed = stored(changed, "changed-domains")  # read twice below
        entities = changed.select("domain", *(upd.standing_record(s, F.col(s)).alias(s.lower()) for s in upd.SOURCES))
        standing = entities.where("f is not null or g is not null or w is not null")
        append_current(golden_records(resolve_entities(standing)), changed, "domain", golden_root, batch_id)

    stream = latest_of_sources(read_update_stream(spark, landing, files_per_batch))
    return run_stateful_stream(spark, stream.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, once, on_disk=True)


def read_volume(spark: SparkSession, volume_root: str) -> DataFrame:
    """Observations per source and hour; counts only grow, so the greatest is the current one."""
    return read_or_empty(spark, volume_root, VOLUME_SCHEMA).groupBy("source", "window_start").agg(F.max("updates").alias("updates"))


def run_volume_stream(
    spark: SparkSession,
    landing: str,
    volume_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Hourly observation counts per source by event time, late rows folded in.

    Neither the removal of redelivered copies nor the windows have a watermark,
    so a row counts however late it comes and in whatever order files arrive.
    The ids seen are kept in RocksDB, on the executors' disks.
    """

    def each_batch(windows: DataFrame, batch_id: int) -> None:
        windows.write.mode("append").parquet(volume_root)

    updates = read_update_stream(spark, landing, files_per_batch)
    counted = (
        updates.dropDuplicates(["update_id"])
        .select("source", upd.hour_start(F.col("observed_at")).alias("window_start"))
        .groupBy("source", "window_start")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    return run_stateful_stream(spark, counted.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, once, on_disk=True)


def read_validity(spark: SparkSession, validity_root: str) -> DataFrame:
    """Null, invalid and valid keys of each source; counts only grow, so the greatest are the current ones."""
    counts = ("null_keys", "invalid_keys", "valid_keys")
    return read_or_empty(spark, validity_root, VALIDITY_SCHEMA).groupBy("source").agg(*(F.max(c).alias(c) for c in counts))


def run_validity_stream(
    spark: SparkSession,
    landing: str,
    validity_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Observations with a null, invalid and valid key per source, kept current.

    A redelivered observation counts once, however late it comes.
    """

    def each_batch(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("append").parquet(validity_root)

    updates = read_update_stream(spark, landing, files_per_batch).dropDuplicates(["update_id"])
    counts = key_validity(updates)
    return run_stateful_stream(spark, counts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, once, on_disk=True)


def key_validity(updates: DataFrame) -> DataFrame:
    """``source, null_keys, invalid_keys, valid_keys`` of a feed or stream of distinct observations."""
    valid, missing = is_valid_domain("domain"), F.col("domain").isNull()
    return updates.groupBy("source").agg(
        F.count(F.when(missing, 1)).alias("null_keys"),
        F.count(F.when(~missing & ~valid, 1)).alias("invalid_keys"),
        F.count(F.when(valid, 1)).alias("valid_keys"),
    )


def read_alarms(spark: SparkSession, alarm_root: str) -> DataFrame:
    """One row per silence of a source; ``resumed_at`` is null while it lasts."""
    log = read_or_empty(spark, alarm_root, ALARM_SCHEMA)
    return log.groupBy("source", "last_received", "alarm_at").agg(F.max("resumed_at").alias("resumed_at"))


def run_silence_stream(
    spark: SparkSession,
    landing: str,
    activity_root: str,
    alarm_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Raise an alarm when a source has sent nothing for over an hour, and close it when the source resumes.

    Observations arrive in the order of ``received_at``; the newest of any source tells the
    time.  Each batch appends every source's first and last arrival by hour, then the alarms
    that are new or newly closed.  A redone batch finds its alarms there and adds none.
    """

    def each_batch(updates: DataFrame, batch_id: int) -> None:
        hourly_activity(updates).write.mode("append").parquet(activity_root)
        raised = read_alarms(spark, alarm_root)
        now = silences(read_or_empty(spark, activity_root, ACTIVITY_SCHEMA)).alias("now")
        known = (F.col("now.source") == raised["source"]) & (F.col("now.last_received") == raised["last_received"])
        news = now.join(raised, known & F.col("now.resumed_at").eqNullSafe(raised["resumed_at"]), "left_anti")
        stored(news, "alarms").write.mode("append").parquet(alarm_root)

    return run_stream(read_update_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each_batch), checkpoint, once)
