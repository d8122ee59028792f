"""Column profiles of any table, computed in one pass.

Cells are read as text.  The table is unpivoted to ``(column_name, value)`` and
then grouped by column, so the work is one scan and one shuffle whatever the number
of columns, and every aggregate merges partial results across partitions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def unpivot(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, value, row)`` for every cell of the given columns, as text.

    ``row`` is 1.  Each column has one more row where it is null, so that the
    columns of an empty table are there too.
    """
    cols = columns or df.columns
    named = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"), F.lit(1).alias("row")) for c in cols]
    cells = df.select(F.explode(F.array(*named)).alias("cell")).select("cell.*")
    names = df.sparkSession.createDataFrame([(c, None, None) for c in cols], "column_name string, value string, row int")
    return cells.union(names)


def read_number(text: Column) -> Column:
    """The decimal number that a text states, or null."""
    stripped = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    return F.when(text.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, non-null and exact distinct values, extremes, numeric mean and spread.

    ``min_value`` / ``max_value`` compare in binary string order.  ``mean`` and
    ``stddev`` (sample) cover values that read as a decimal number.
    """
    return (
        unpivot(df, columns).withColumn("number", read_number(F.col("value")))
        .groupBy("column_name")
        .agg(
            F.count("row").alias("rows"),
            F.count("value").alias("non_null"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("number").alias("mean"),
            F.stddev_samp("number").alias("stddev"),
        )
    )


def profile_typed_columns(df: DataFrame) -> DataFrame:
    """Per column of any type: rows, non-null and exact distinct values, and numeric or text measures.

    Distinct values are counted in the columns' own types, so lists compare by
    their elements, NaN equals itself and 0.0 equals -0.0.  Numbers have a mean,
    spread (sample) and extremes; texts have extremes in binary order, and a mean
    and spread over the values that read as numbers.  All else is null.

    Measures come from one pass that shuffles one row a task.  Distinct values are
    counted for all columns of one type at once, each value once a task at most.
    """
    by_type: dict[T.DataType, list[str]] = {}
    for field in df.schema:
        by_type.setdefault(field.dataType, []).append(field.name)

    def distinct(names: list[str]) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("value")) for n in names))
        values = df.select(F.inline(cells)).where(F.col("value").isNotNull()).distinct()
        return values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))

    def measures(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        is_number, is_text = isinstance(field.dataType, T.NumericType), isinstance(field.dataType, T.StringType)
        none, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
        number = value.cast("double") if is_number else read_number(value)
        has_numbers = is_number or is_text
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("non_null"),
            (F.avg(number) if has_numbers else none).alias("mean"),
            (F.stddev_samp(number) if has_numbers else none).alias("stddev"),
            (F.min(number) if is_number else none).alias("min_number"),
            (F.max(number) if is_number else none).alias("max_number"),
            (F.min(value) if is_text else no_text).alias("min_text"),
            (F.max(value) if is_text else no_text).alias("max_text"),
        )

    measured = df.agg(F.array(*map(measures, df.schema)).alias("columns")).select(F.inline("columns"))
    counted = functools.reduce(DataFrame.union, map(distinct, by_type.values()))
    return measured.join(F.broadcast(counted), "column_name", "left").select(
        "column_name", "rows", "non_null", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "mean", "stddev", "min_number", "max_number", "min_text", "max_text",
    )


def profile_distinct_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of the distinct non-null values.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps the
    estimate well within a few percent while each partial sketch stays a few
    kilobytes, whatever the number of rows.
    """
    return (
        unpivot(df)
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows as stored (all rows when fewer)."""
    return df.limit(n)


def row_repeats(df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated groups and extra copies of exact repeats.

    Rows compare on every column, nulls equal to nulls (grouping semantics).
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("repeated_groups"),
        F.coalesce(F.sum("_copies") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("extra_copies"),
    )


def profile_table(df: DataFrame, preview_rows: int = 20) -> dict[str, DataFrame]:
    """A table's profile as DataFrames, each one Spark job when collected.

    ``describe``: Spark's count, mean, stddev, min and max of every column;
    ``distinct``: exact distinct non-null values per column, one row with a
    column ``unq(<column>)`` each; ``count``: total rows; ``preview``: any
    ``preview_rows`` rows.

    The distinct counts come from the unpivoted profile (one shuffle keyed by
    column and value) rather than one distinct aggregate per column, which
    Spark would plan as an ``Expand`` copying every row once per column.
    """
    per_column = profile_columns(df).select("column_name", "distinct_values")
    distinct = (
        per_column.groupBy()
        .pivot("column_name", list(df.columns))
        .agg(F.first("distinct_values"))
    )
    return {
        "describe": df.describe(*df.columns),
        "distinct": distinct.select(*[F.col(f"`{c}`").alias(f"unq({c})") for c in df.columns]),
        "count": df.agg(F.count(F.lit(1)).alias("count")),
        "preview": preview(df, preview_rows),
    }
