"""Raw feed files as received: parsing bodies, binding by header, header checks.

Each row of the ``feed_files`` table is one CSV file: its ``body`` holds a
header line and one record per CSV row.  Social-page and map-listing files are
comma-separated, website files semicolon-separated.  Quoted fields may hold
separators and newlines; inside them both ``\\"`` and ``""`` stand for a quote.

Spark's CSV reader accepts only one quote-escape convention per read, and it
binds every file of a read to one header by position.  So the only Python in
this module is a tokenizer for one file body (a regular expression for one
field, run in an Arrow-batched pandas UDF); binding columns by header name,
nulls, field counts and checks are Spark expressions.  Files are independent,
so parsing spreads across tasks by file.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkfuse.sources.feeds import FEEDS_BY_CODE, FeedSpec

# The tokenizer runs in Python workers; ship this module's code with the UDF so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field separator of each source's files.
SEPARATORS = {"F": ",", "G": ",", "W": ";"}

PARSED_TYPE = T.StructType(
    [
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


# A field: quoted text if it starts with a quote, what follows that, and the end.
FIELDS = {
    sep: re.compile(rf'''(?:"((?:[^"\\]++|""|\\"|\\)*+)("?))?([^{sep}\n]*+)({sep}|\n|\Z)''')
    for sep in SEPARATORS.values()
}
ESCAPED_QUOTE = re.compile(r'""|\\"')


def tokenize_csv(body: str, sep: str) -> tuple[list[str], list[list[str]]]:
    """Split one CSV file into its header and records of raw field strings.

    Records end at a newline outside quotes, with a carriage return right before
    it; blank lines give no record.  Inside quotes ``""`` and ``\\"`` are a quote.
    All else is kept, padding included; empty fields stay ``""``.
    """
    rows: list[list[str]] = []
    row: list[str] = []
    for quoted, closed, rest, end in FIELDS[sep].findall(body):
        if end == "\n" and rest.endswith("\r"):
            rest = rest[:-1]
        row.append(ESCAPED_QUOTE.sub('"', quoted) + rest)
        if end != sep:
            if len(row) > 1 or row[0] or closed:
                rows.append(row)
            row = []
    return (rows[0], rows[1:]) if rows else ([], [])


@F.pandas_udf(PARSED_TYPE)
def parse_bodies(body: pd.Series, sep: pd.Series) -> pd.DataFrame:
    """Arrow-batched tokenizer: each body to ``struct(header, records)``."""
    headers, records = [], []
    for b, s in zip(body, sep):
        if b is None:
            headers.append(None)
            records.append(None)
            continue
        h, r = tokenize_csv(b, s)
        headers.append(h)
        records.append(r)
    return pd.DataFrame({"header": headers, "records": records})


def separator_of(source: Column) -> Column:
    """The field separator of a file from its source code."""
    out = None
    for code, sep in SEPARATORS.items():
        out = F.when(source == code, F.lit(sep)) if out is None else out.when(source == code, F.lit(sep))
    return out


def tokenized_files(files: DataFrame) -> DataFrame:
    """One row per file: ``file_id, source, header, records``, each record a list of fields."""
    parsed = parse_bodies(F.col("body"), separator_of(F.col("source"))).alias("p")
    return files.select("file_id", "source", parsed).select("file_id", "source", "p.header", "p.records")


def records_of(tokenized: DataFrame) -> DataFrame:
    """One row per record: ``file_id, source, record_no, header, fields``.

    ``record_no`` is the 1-based position among the file's records (blank lines
    are not records).
    """
    each = tokenized.select("file_id", "source", "header", F.posexplode("records").alias("pos", "fields"))
    return each.select("file_id", "source", (F.col("pos") + 1).cast("int").alias("record_no"), "header", "fields")


def parsed_records(files: DataFrame) -> DataFrame:
    """The records of raw files, as ``records_of`` gives them."""
    return records_of(tokenized_files(files))


def bind_by_header(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bind each record's fields to the declared columns by header name.

    A declared column missing from the header, or past the end of a short
    record, is null; an empty field is null.
    """
    cols = []
    for c in spec.columns:
        idx = F.array_position(F.col("header"), F.lit(c)).cast("int")
        raw = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
        cols.append(F.when(raw != "", raw).alias(c))
    return records.select(*cols, "file_id")


def ingest_files(files: DataFrame, source: str) -> DataFrame:
    """Rows of one source's feed parsed from its files, declared columns plus ``file_id``."""
    spec = FEEDS_BY_CODE[source]
    return bind_by_header(parsed_records(files.where(F.col("source") == source)), spec)


def short_records(files: DataFrame) -> DataFrame:
    """Records carrying fewer fields than their file's header."""
    return short_records_of(parsed_records(files))


def short_records_of(recs: DataFrame) -> DataFrame:
    """Quarantine list from parsed records: ``file_id, record_no, fields, expected``."""
    return recs.where(F.size("fields") < F.size("header")).select(
        "file_id",
        "record_no",
        F.size("fields").cast("int").alias("fields"),
        F.size("header").cast("int").alias("expected"),
    )


def header_names(files: DataFrame) -> Column:
    """The first line of each body split on its separator, names unquoted."""
    first_line = F.regexp_replace(F.substring_index(F.col("body"), "\n", 1), r"\r\z", "")
    parts = F.split(first_line, F.concat(F.lit(r"\Q"), separator_of(F.col("source")), F.lit(r"\E")), -1)
    return F.transform(parts, lambda n: F.regexp_replace(n, r'\A"(.*)"\z', "$1"))


def header_check(files: DataFrame) -> DataFrame:
    """Each file's header against its source's declared columns."""
    declared = (
        F.when(F.col("source") == "F", F.array(*[F.lit(c) for c in FEEDS_BY_CODE["F"].columns]))
        .when(F.col("source") == "G", F.array(*[F.lit(c) for c in FEEDS_BY_CODE["G"].columns]))
        .otherwise(F.array(*[F.lit(c) for c in FEEDS_BY_CODE["W"].columns]))
    )
    df = files.select("file_id", "source", header_names(files).alias("header"), declared.alias("declared"))
    # Positions in the header of the declared columns that appear, in declared order.
    positions = F.filter(
        F.transform("declared", lambda c: F.array_position(F.col("header"), c)), lambda p: p > 0
    )
    return df.select(
        "file_id",
        "source",
        F.size(F.array_intersect("declared", "header")).cast("int").alias("declared_found"),
        F.array_sort(F.array_except("declared", "header")).alias("missing_columns"),
        F.array_sort(F.array_except("header", "declared")).alias("extra_columns"),
        (F.array_sort(positions) == positions).alias("in_declared_order"),
    )
