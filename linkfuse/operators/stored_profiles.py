"""Column profiles that are stored with each delivery and merged later.

A stored profile holds, per column, the rows, the filled values and a HyperLogLog sketch of
the distinct values.  Profiles of several deliveries merge into one without reading the
deliveries again, and a value found in two of them counts once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.operators.profile import unpivot

#: Sketches have 2^15 registers (32 KB): a standard error of 0.6% at any number of values.
SKETCH_BITS = 15


def store_profile(df: DataFrame, path: str, source: str, delivery: str) -> None:
    """Append the profile of one delivery of ``source`` to the profiles under ``path``.

    Profiling a delivery again, such as after a failure, replaces its earlier profile.
    """
    # Sketches skip empty text, so they take hashes.
    value = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    profile = unpivot(df).groupBy("column_name").agg(
        F.count("row").alias("rows"),
        F.count("value").alias("non_null"),
        F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias("sketch"),
    )
    labels = [F.lit(source).alias("source"), F.lit(delivery).alias("delivery"), F.lit(time.time_ns()).alias("profiled")]
    profile.select(*labels, "*").write.mode("append").parquet(path)


def merged_profiles(spark: SparkSession, path: str) -> DataFrame:
    """``source, column_name, rows, non_null, distinct_estimate`` over all deliveries profiled under ``path``."""
    measures = F.struct("rows", "non_null", "sketch")
    newest = spark.read.parquet(path).groupBy("source", "delivery", "column_name").agg(F.max_by(measures, "profiled").alias("p"))
    return newest.groupBy("source", "column_name").agg(
        F.sum("p.rows").alias("rows"),
        F.sum("p.non_null").alias("non_null"),
        F.hll_sketch_estimate(F.hll_union_agg("p.sketch")).cast("double").alias("distinct_estimate"),
    )
