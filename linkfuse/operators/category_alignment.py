"""Matching the category labels of two feeds one to one, by how often they meet in a company.

Label pairs that meet more often than chance would have it are taken by falling strength,
unless one of the two is taken already.  That order needs no single task: a pair that is the
strongest one left for both its labels can be taken whatever happens elsewhere, so each round
takes all such pairs at once and drops the others of their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.session import stored

#: Chi-squared with one degree of freedom exceeds this by chance once in a thousand times.
CHI_SQUARED = 10.83


def associated_labels(labelled: DataFrame, min_together: int = 5) -> DataFrame:
    """``source_pair, label_a, label_b, together, strength`` of the labels that belong together.

    ``labelled`` has one row per entity and source pair: ``source_pair`` and two arrays of
    distinct labels, ``labels_a`` and ``labels_b``.  Rows where one is null or empty don't count.
    """
    both = stored(labelled.where((F.size("labels_a") > 0) & (F.size("labels_b") > 0)), "labelled")
    entities = both.groupBy("source_pair").agg(F.count(F.lit(1)).cast("double").alias("n"))

    def having(side: str) -> DataFrame:
        each = both.select("source_pair", F.explode(f"labels_{side}").alias(f"label_{side}"))
        return each.groupBy("source_pair", f"label_{side}").agg(F.count(F.lit(1)).alias(side))

    pairs = both.select("source_pair", F.explode("labels_a").alias("label_a"), "labels_b")
    together = (
        pairs.select("source_pair", "label_a", F.explode("labels_b").alias("label_b"))
        .groupBy("source_pair", "label_a", "label_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_together)
    )
    counted = together.join(having("a"), ["source_pair", "label_a"]).join(having("b"), ["source_pair", "label_b"]).join(entities, "source_pair")
    a, b, n, t = (F.col(c) for c in ("a", "b", "n", "together"))
    excess = t * n - a * b
    # Where every entity has one of the labels there is no excess, and no division by zero.
    chi_squared = F.when(excess > 0, n * excess * excess / (a * b * (n - a) * (n - b)))
    return counted.where(chi_squared >= CHI_SQUARED).select("source_pair", "label_a", "label_b", "together", (t / (a + b - t)).alias("strength"))


def take_strongest(pairs: DataFrame) -> DataFrame:
    """The pairs taken by falling ``strength``, then labels, when each label is taken once per source pair."""
    order = [F.col("strength").desc(), "label_a", "label_b"]
    left, taken = stored(pairs, "label-pairs"), None
    while not left.isEmpty():
        first = [F.row_number().over(Window.partitionBy("source_pair", f"label_{s}").orderBy(*order)) == 1 for s in "ab"]
        strongest = stored(left.withColumn("taken", first[0] & first[1]).where("taken").drop("taken"), "aligned-labels")
        taken = strongest if taken is None else taken.unionByName(strongest)
        for label in ("label_a", "label_b"):
            left = left.join(strongest.select("source_pair", label), ["source_pair", label], "left_anti")
        left = stored(left.select(*pairs.columns), "label-pairs")
    return left if taken is None else taken


def align_labels(labelled: DataFrame, min_together: int = 5) -> DataFrame:
    """The one-to-one matching of the labels of ``associated_labels``."""
    return take_strongest(associated_labels(labelled, min_together))
