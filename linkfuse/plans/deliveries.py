"""Comparing one delivery of the feeds with the next, before and after fusion.

Every public function taking ``(spark, data_dir)`` reads the three feed tables
and, for the following delivery, the same tables with the prefix ``next_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.functions.keys import is_valid_domain
from linkfuse.operators.linkage import linked_entities
from linkfuse.operators.survivorship import resolve_entities
from linkfuse.operators.stored_profiles import merged_profiles, store_profile
from linkfuse.session import stored, work_dir
from linkfuse.sources.feeds import FEEDS, GOLDEN_COLUMNS, FeedSpec, read_feed_table

DRIFT_MEASURES = ("rows_before", "rows_after", "filled_before", "filled_after", "compared", "changed")


def _delivery(spark: SparkSession, data_dir: str, spec: FeedSpec, prefix: str = "") -> DataFrame:
    return read_feed_table(spark, f"{data_dir}/{prefix}{spec.table}.parquet", spec)


# --- golden records -------------------------------------------------------------


def _golden_with_sources(feeds: list[DataFrame]) -> DataFrame:
    """Golden records with the codes of the feeds behind each, such as ``FW``."""
    resolved = resolve_entities(linked_entities(*feeds))
    codes = [F.when(F.col(f"has_{spec.code.lower()}"), spec.code) for spec in FEEDS]
    return resolved.select(*GOLDEN_COLUMNS, F.concat_ws("", *codes).alias("sources"))


def compare_golden(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Golden rows that only one of two runs has, repeats included.

    Both runs have the golden columns and ``sources``.  Equal rows cancel one for
    one by a grouped count, so a domain with many listings is reduced before the
    shuffle.  What is left is ``changed`` where both runs have left-over rows of
    one domain and source set, else ``removed`` or ``added``.
    """
    columns = [*GOLDEN_COLUMNS, "sources"]
    signed = earlier.select(*columns, F.lit(1).alias("sign")).unionByName(later.select(*columns, F.lit(-1).alias("sign")))
    surplus = signed.groupBy(*columns).agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
    surplus = stored(surplus, "golden-surplus")
    in_both = (
        surplus.groupBy("domain", "sources")
        .agg(F.max("surplus").alias("most"), F.min("surplus").alias("least"))
        .where("most > 0 AND least < 0")
        .select("domain", "sources", F.lit(True).alias("in_both"))
    )
    is_earlier = F.col("surplus") > 0
    change = F.when(F.col("in_both"), "changed").when(is_earlier, "removed").otherwise("added")
    return (
        surplus.join(stored(in_both, "golden-changed"), ["domain", "sources"], "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("surplus"))))
        .select(
            change.alias("change"), F.when(is_earlier, "earlier").otherwise("later").alias("run"),
            "domain", "sources", "category", "country", "region", "phone", "name", "score",
        )
    )


def golden_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records added, removed and changed by fusing the next delivery instead of this one."""
    runs = [_golden_with_sources([_delivery(spark, data_dir, spec, prefix) for spec in FEEDS]) for prefix in ("", "next_")]
    return compare_golden(*runs)


# --- raw feeds ------------------------------------------------------------------


def _per_column(rows: DataFrame, spec: FeedSpec, **measures) -> DataFrame:
    """``column_name`` and sums of one or more measures, each a function of a column's name, in one aggregate."""
    cells = [F.struct(F.lit(c).alias("column_name"), *[m(c).alias(name) for name, m in measures.items()]) for c in spec.columns]
    return rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _filled(column: str) -> Column:
    return F.count(F.when(F.col(column) != "", 1))


def _row_count(_: str) -> Column:
    return F.count(F.lit(1))


def delivery_drift(before: DataFrame, after: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per declared column: rows, filled values and changed values of two deliveries of a feed.

    Values are compared for valid keys that each delivery has in exactly one row.
    One grouped aggregate over both deliveries finds them, in which a key that
    many rows share shrinks to one row before the shuffle.
    """
    row = F.struct(*spec.columns)
    tagged = before.select(F.col(spec.key).alias("key"), row.alias("b"), F.lit(None).alias("a")).union(
        after.select(F.col(spec.key).alias("key"), F.lit(None).alias("b"), row.alias("a"))
    )
    pairs = (
        tagged.where(is_valid_domain("key")).groupBy("key")
        .agg(F.count("b").alias("nb"), F.count("a").alias("na"), F.first("b", True).alias("b"), F.first("a", True).alias("a"))
        .where("nb = 1 AND na = 1")
    )

    def changed(column: str) -> Column:
        return F.count(F.when(~F.col("b")[column].eqNullSafe(F.col("a")[column]), 1))

    parts = [
        _per_column(before, spec, rows_before=_row_count, filled_before=_filled),
        _per_column(after, spec, rows_after=_row_count, filled_after=_filled),
        _per_column(pairs, spec, compared=_row_count, changed=changed),
    ]
    joint = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return joint.groupBy("column_name").agg(*[F.sum(m).alias(m) for m in DRIFT_MEASURES])


def feed_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's next delivery against this one, column by column, to notice a damaged one before it is fused."""
    parts = [
        delivery_drift(_delivery(spark, data_dir, spec), _delivery(spark, data_dir, spec, "next_"), spec)
        .select(F.lit(spec.code).alias("source"), "column_name", *DRIFT_MEASURES)
        for spec in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- profiles of all deliveries ---------------------------------------------------


def merged_delivery_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, filled and distinct values of each feed column over both deliveries, merged from their stored profiles.

    Each delivery is read once, when it is profiled; a further one only adds its own profile.
    """
    profiles = work_dir(spark, "delivery-profiles")
    for prefix in ("", "next_"):
        for spec in FEEDS:
            store_profile(_delivery(spark, data_dir, spec, prefix), profiles, spec.code, f"{prefix}{spec.table}")
    return merged_profiles(spark, profiles)
