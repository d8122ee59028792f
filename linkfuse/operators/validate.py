"""Link-key validation and key frequency for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.functions.keys import is_valid_domain
from linkfuse.session import stored
from linkfuse.sources.feeds import FEEDS, FeedSpec


def valid_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose link key is a valid domain; null and malformed keys dropped.

    The predicate is a plain ``rlike`` over the key column, so Catalyst pushes
    ``IsNotNull(key)`` into the Parquet scan and prunes unused columns.
    """
    return df.where(is_valid_domain(key))


def key_frequency(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """How many rows carry each key value (one row per distinct key).

    A grouped count aggregates partially on the map side, so a platform domain
    carried by a third of all rows reaches the shuffle as one row per input
    partition, never as one giant group.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def split_by_key_frequency(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key occurs once and those whose key repeats.

    Exact repeat rows make their key repeated; both halves keep every row.  The
    repeated keys (usually far fewer than the unique ones) are stored first.
    Spark then knows their size and broadcasts them if they are few; otherwise
    both sides of the joins are plain shuffles, whose skewed partitions it splits.
    """
    repeated = stored(key_frequency(df, key, "n").where(F.col("n") > 1).select(key), "repeated-keys")
    unique_rows = df.join(repeated, key, "left_anti")
    shared_rows = df.join(repeated, key, "left_semi")
    return unique_rows, shared_rows


def tagged_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(source, key)`` for every row of every feed, unvalidated."""
    parts = []
    for spec in FEEDS:
        if spec.code in feeds:
            parts.append(
                feeds[spec.code].select(
                    F.lit(spec.code).alias("source"), F.col(spec.key).alias("domain")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw key values each feed rejects, with the number of rows carrying each."""
    keys = tagged_keys(feeds)
    return (
        keys.where(~is_valid_domain("domain"))
        .groupBy("source", "domain")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def domain_validity_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows with a null, invalid or valid key and distinct valid keys."""
    keys = tagged_keys(feeds).select("*", is_valid_domain("domain").alias("valid"), F.lit(1).alias("row"))
    spark = next(iter(feeds.values())).sparkSession
    none = spark.createDataFrame([(code, None, False, None) for code in feeds], "source string, domain string, valid boolean, row int")  # for feeds without rows
    counted = F.col("row").isNotNull()
    return keys.union(none).groupBy("source").agg(
        F.count("row").alias("rows"),
        F.count(F.when(counted & F.col("domain").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("domain").isNotNull() & ~F.col("valid"), 1)).alias("invalid_keys"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
        F.count_distinct(F.when(F.col("valid"), F.col("domain"))).alias("distinct_valid_keys"),
    )


def repeated_keys(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every valid key of a feed carried by two or more rows, with its row count."""
    return (
        key_frequency(valid_rows(df, spec.key), spec.key)
        .where(F.col("rows") > 1)
        .select(F.lit(spec.code).alias("source"), F.col(spec.key).alias("domain"), "rows")
    )
