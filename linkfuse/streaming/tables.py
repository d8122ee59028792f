"""Tables that a stream keeps current by appending plain Parquet files.

Each micro-batch appends the rows that now stand for the keys it touches, and one row
that names each touched key, so that a key without rows is known to be gone.  All
carry the batch's number and the attempt at it.  A key's current rows are those of its
greatest pair of the two, so a batch that is redone after a stop changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows where nothing has been written yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)


def with_attempt(rows: DataFrame, batch_id: int) -> DataFrame:
    """``rows`` with the batch's number and a number that is greater for each later attempt at it."""
    return rows.withColumn("version", F.struct(F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("attempt")))


VERSION = T.StructField("version", T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())]))


def append_current(rows: DataFrame, touched: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Append what now stands for the ``touched`` keys: ``rows``, or nothing."""
    named = touched.select(key).distinct().withColumn("stands", F.lit(False))
    both = rows.withColumn("stands", F.lit(True)).unionByName(named, allowMissingColumns=True)
    with_attempt(both, batch_id).write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame:
    """The rows that stand for each key now."""
    log = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("stands", T.BooleanType()), VERSION]))
    newest = log.groupBy(key).agg(F.max("version").alias("version"))
    return log.where("stands").join(newest, [key, "version"], "left_semi").select(*schema.fieldNames())
