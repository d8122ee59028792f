"""The three company feeds: declared schemas, readers and the CSV sink.

Every feed column is a nullable string.  Columns bind by name, never by
position: a file may list its columns in any order, and a declared column that a
file lacks is an error for the readers here (the raw-file ingest in
``linkfuse.sources.feed_files`` instead fills it with nulls).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """How one source feed is named, keyed and read."""

    code: str
    table: str
    key: str
    columns: tuple[str, ...]
    csv_options: tuple[tuple[str, str], ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Declared columns of the social-page feed (F), in declared order.
SOCIAL = FeedSpec(
    code="F",
    table="social_profiles",
    key="domain",
    columns=(
        "domain", "address", "categories", "city", "country_code", "country_name",
        "description", "email", "link", "name", "page_type", "phone",
        "phone_country_code", "region_code", "region_name", "zip_code",
    ),
    csv_options=(("multiLine", "true"),),
)

# Declared columns of the map-listing feed (G), in declared order (domain last).
PLACES = FeedSpec(
    code="G",
    table="place_listings",
    key="domain",
    columns=(
        "address", "category", "city", "country_code", "country_name", "name", "phone",
        "phone_country_code", "raw_address", "raw_phone", "region_code", "region_name",
        "text", "zip_code", "domain",
    ),
    # Review texts hold newlines inside quoted fields.
    csv_options=(("multiLine", "true"),),
)

# Declared columns of the website feed (W), in declared order.
WEBSITE = FeedSpec(
    code="W",
    table="site_profiles",
    key="root_domain",
    columns=(
        "root_domain", "domain_suffix", "language", "legal_name", "main_city",
        "main_country", "main_region", "phone", "site_name", "tld", "s_category",
    ),
    csv_options=(("sep", ";"),),
)

FEEDS: tuple[FeedSpec, ...] = (SOCIAL, PLACES, WEBSITE)
FEEDS_BY_CODE = {spec.code: spec for spec in FEEDS}

# Columns of the fused ("golden") record, in output order.
GOLDEN_COLUMNS = ("domain", "category", "country", "region", "phone", "name", "score")
GOLDEN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), False) for c in GOLDEN_COLUMNS[:-1]]
    + [T.StructField("score", T.IntegerType(), False)]
)


def bind_schema(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Select the declared columns by name, in declared order, as strings."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.table}: missing declared columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in spec.columns])


def read_feed_table(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read a feed stored as Parquet and bind it to its declared schema."""
    return bind_schema(spark.read.parquet(path), spec)


def read_feed_csv(
    spark: SparkSession, path: str, spec: FeedSpec, **options: str
) -> DataFrame:
    """Read a feed delivered as CSV files with headers; caller options override.

    Spark binds all files of one read by position to one header.  Files are
    therefore read by groups of equal headers, and each group binds by name.  A
    file that lacks a declared column is an error.
    """
    reader = spark.read.option("header", "true").options(**dict(spec.csv_options)).options(**options)
    groups = [bind_schema(reader.csv(files), spec) for files in files_by_header(spark, path)]
    out = groups[0] if groups else spark.createDataFrame([], spec.schema)
    for group in groups[1:]:
        out = out.unionByName(group)
    return out


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, grouped by their first line."""
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    encoded = F.regexp_replace("file_path", r"\+", "%2B")  # a plus sign stands for itself in a path
    path_text = F.regexp_replace(F.url_decode(encoded), r"([\\*?{}\[\]])", r"\\$1")  # names are no patterns
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups: dict[str, list[str]] = {}
    for header, file in first.select("header", path_text).collect():  # Spark's driver lists a read's files anyway
        groups.setdefault(header, []).append(file)
    return [sorted(groups[header]) for header in sorted(groups)]


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read any CSV with a header as all-string columns."""
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv_folder(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a new CSV folder at ``path`` (header, values written exactly).

    Spark's CSV writer trims values by default; both trims are turned off so the
    output text is the source text.  Each part file carries its own header.  The
    folder must not exist: nothing is ever overwritten.  The write goes through
    Spark's commit protocol, so a complete folder has a ``_SUCCESS`` marker.
    ``single_file`` coalesces to one part file, for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )


def publish_csv(df: DataFrame, output: str) -> str:
    """Publish ``df`` as the current CSV folder of ``output``; returns the folder.

    Each run writes a folder of its own, named by the time.  Spark marks it as complete
    at the end, and readers take the newest complete one (``current_csv``).  Nothing is
    deleted, and a run that is stopped leaves the previous folder current.
    """
    path = f"{output}/run-{time.time_ns()}"
    write_csv_folder(df, path)
    return path


def current_csv(spark: SparkSession, output: str) -> str:
    """The folder currently published under ``output`` by ``publish_csv``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/run-*/_SUCCESS")
    found = done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"nothing published under {output}")
    return f"{output}/{max(status.getPath().getParent().getName() for status in found)}"


def read_golden_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a golden-record CSV folder written by ``write_csv_folder``.

    Golden records hold no nulls, so an empty field reads back as ``""``.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in GOLDEN_COLUMNS[:-1]],
        F.col("score").cast("int").alias("score"),
    )
