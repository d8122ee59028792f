"""Jobs over the raw feed files table (``feed_files``): ingest, checks, fusion.

Every public function taking ``(spark, data_dir)`` reads ``feed_files``
stored as Parquet under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.plans.fusion import fuse_feeds, fuse_to_csv
from linkfuse.session import work_dir
from linkfuse.sources.feed_files import (
    bind_by_header,
    header_check,
    ingest_files,
    parsed_records,
    short_records,
    short_records_of,
)
from linkfuse.sources.feeds import FEEDS, FEEDS_BY_CODE


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/feed_files.parquet")


def ingest_source_files(spark: SparkSession, files: DataFrame, source: str, root: str) -> DataFrame:
    """Parse one source's files, write its rows and its quarantine list under ``root``.

    The files are tokenized once into ``root/parsed``; the feed rows bound by
    header name go to ``root/rows`` and the records with fewer fields than
    their header to ``root/short_records``.  Returns the feed rows.
    """
    parsed_path = f"{root}/parsed"
    parsed_records(files.where(F.col("source") == source)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    short_records_of(parsed).write.parquet(f"{root}/short_records")
    bind_by_header(parsed, FEEDS_BY_CODE[source]).write.parquet(f"{root}/rows")
    return spark.read.parquet(f"{root}/rows")


def ingest_social_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social-page files parsed into the declared schema, bound by header name."""
    return ingest_source_files(spark, read_feed_files(spark, data_dir), "F", work_dir(spark, "ingest_social"))


def ingest_places_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-listing files parsed into the declared schema, bound by header name."""
    return ingest_source_files(spark, read_feed_files(spark, data_dir), "G", work_dir(spark, "ingest_places"))


def ingest_website_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website files parsed into the declared schema, bound by header name."""
    return ingest_source_files(spark, read_feed_files(spark, data_dir), "W", work_dir(spark, "ingest_website"))


def feed_file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unexpected and reordered columns of each received file."""
    return header_check(read_feed_files(spark, data_dir))


def short_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of records with fewer fields than their file's header."""
    return short_records(read_feed_files(spark, data_dir))


def fuse_files(files: DataFrame) -> DataFrame:
    """Ranked golden records of feeds parsed from raw files."""
    feeds = [ingest_files(files, code).drop("file_id") for code in ("F", "G", "W")]
    return fuse_feeds(*feeds)


def fuse_companies_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fusion job run from the raw CSV files, written as a CSV folder.

    Every file is tokenized once into a parsed-records table in the shared work
    folder; the three feeds bind from that table by header name, so the fusion
    plan, which reads each feed in several branches, never re-runs the parser.
    """
    root = work_dir(spark, "fuse_companies_from_files")
    parsed_path = f"{root}/parsed_records"
    parsed_records(read_feed_files(spark, data_dir)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    feeds = [
        bind_by_header(parsed.where(F.col("source") == spec.code), spec).drop("file_id")
        for spec in FEEDS
    ]
    return fuse_to_csv(*feeds, "fuse_companies_from_files")


def ingest_files_original_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the files with Spark's CSV reader and the feeds' original options.

    Those are backslash as the only quote escape, multi-line records for social
    pages only and ``;`` for websites, so a map listing whose text holds a
    newline falls apart.  Bodies are landed without their headers, one folder
    for each source and header, and each folder is read under its own header.
    Returns ``source`` and the record as a map from declared column to value.
    """
    landing = work_dir(spark, "feed_file_landing")
    header = F.regexp_replace(F.substring_index("body", "\n", 1), r"\r\z", "")
    files = read_feed_files(spark, data_dir).select(
        "source", header.alias("header"), F.sha2(header, 256).alias("layout"),
        F.regexp_replace("body", r"\A[^\n]*\n|\n\z", "").alias("body"),
    )
    layouts = files.select("source", "layout", "header").distinct().collect()  # column orders, not files
    files.select("source", "layout", "body").write.partitionBy("source", "layout").text(landing)
    # Reader options of the first delivery: multi-line social pages, semicolon websites.
    first_delivery_options = {"F": {"multiLine": "true"}, "G": {}, "W": {"sep": ";"}}
    out = None
    for row in sorted(layouts):
        spec, options = FEEDS_BY_CODE[row["source"]], first_delivery_options[row["source"]]
        names = [name.strip('"') for name in row["header"].split(options.get("sep", ","))]
        schema = ", ".join(f"`{name}` string" for name in names)
        raw = spark.read.options(**options).schema(schema).csv(f"{landing}/source={row['source']}/layout={row['layout']}")
        cells = [x for c in spec.columns for x in (F.lit(c), F.col(c) if c in names else F.lit(None).cast("string"))]
        part = raw.select(F.lit(spec.code).alias("source"), F.create_map(*cells).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "source string, record map<string,string>")
