"""Streaming ingest of raw feed files, and golden records refreshed per batch.

Feed files (rows of ``file_id, source, file_name, received_at, body``) land as Parquet
files in a folder.  A file is taken in once, even if it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkfuse.operators.linkage import keyed_records, link_records
from linkfuse.operators.survivorship import golden_records, resolve_entities
from linkfuse.session import stored
from linkfuse.sources.feed_files import bind_by_header, parsed_records, records_of, tokenized_files
from linkfuse.sources.feeds import FEEDS
from linkfuse.streaming.running import run_stateful_stream
from linkfuse.streaming.tables import append_current, read_or_empty, with_attempt

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("source", T.StringType()),
    ]
)
#: Folders that the records to fuse are stored in, by a hash of their domain.
PARTS = 64


def read_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Files as they land, each once; the state store remembers their ids."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).dropDuplicates(["file_id"])


def run_ingest_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Append the parsed records of arriving files to one table, by source.

    Spark's file sink writes each batch exactly once; read the table with
    ``read_feed_tables`` and ``read_file_log``.
    """
    parsed = tokenized_files(read_file_stream(spark, landing, files_per_batch))
    return run_stateful_stream(spark, parsed.writeStream.format("parquet").partitionBy("source").option("path", table), checkpoint, once)


def read_file_log(spark: SparkSession, table: str) -> DataFrame:
    """``file_id, source, records``: how many records each ingested file holds."""
    files = read_or_empty(spark, table, INGESTED_SCHEMA)
    return files.select("file_id", "source", F.greatest(F.size("records"), F.lit(0)).cast("long").alias("records"))


def read_feed_tables(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The ingested rows of the three feeds, declared columns plus ``file_id``."""
    files = read_or_empty(spark, table, INGESTED_SCHEMA)
    return {spec.code: bind_by_header(records_of(files.where(F.col("source") == spec.code)), spec) for spec in FEEDS}


def _part() -> Column:
    return F.pmod(F.xxhash64("domain"), F.lit(PARTS)).cast("int").alias("part")


def _keyed(files: DataFrame) -> DataFrame:
    """``domain, source, record, part`` of the valid records in raw files."""
    parsed = stored(parsed_records(files), "parsed-files")  # once for all three feeds
    f, g, w = keyed_records(*(bind_by_header(parsed.where(F.col("source") == spec.code), spec) for spec in FEEDS))
    rows = [t.select("domain", F.lit(s).alias("source"), F.col(s.lower()).alias("record"), _part()) for s, t in (("F", f), ("G", g), ("W", w))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def _records_on(log: DataFrame, domains: DataFrame) -> DataFrame:
    """All records so far on the given domains; only the folders that can hold them are read."""
    parts = [row[0] for row in domains.select(_part()).distinct().collect()]  # at most PARTS rows
    attempts = log.groupBy("version.batch").agg(F.max("version").alias("version"))  # a redone batch counts once
    return log.where(F.col("part").isin(parts)).join(attempts.select("version"), "version", "left_semi").join(domains, "domain", "left_semi")


def run_fuse_files_stream(
    spark: SparkSession,
    landing: str,
    records_root: str,
    golden_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Refresh the golden records after each batch of arriving files.

    Entities never span domains, so re-fusing the domains that a batch touches, from all
    of their records so far, gives the same rows as fusing everything.  Read the result
    with ``updates_stream.read_golden``.
    """

    def each_batch(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        new = stored(with_attempt(_keyed(files), batch_id), "new-records")
        # Few files a folder, of even size, whatever the number of tasks and however frequent a domain.
        new.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(records_root)
        touched = stored(new.select("domain").distinct(), "touched-domains")
        records = stored(_records_on(session.read.schema(new.schema).parquet(records_root), touched), "records-to-fuse")
        sides = [records.where(F.col("source") == s).select("domain", F.col("record").alias(s.lower())) for s in "FGW"]
        append_current(golden_records(resolve_entities(link_records(*sides))), touched, "domain", golden_root, batch_id)

    return run_stateful_stream(spark, read_file_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each_batch), checkpoint, once)
