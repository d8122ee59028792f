"""Spellings of one company name, found by weighing rare words more than common ones.

A name's words are its longest runs of Unicode letters, marks and numbers, lower-cased,
each once.  A word found in ``n`` of ``N`` distinct word sets weighs ``ln(N / n)``, so
legal forms of any language weigh little without a list of them.  Two word sets are as
similar as the weight of their common words is to the weight of all their words.

Only word sets that can be similar enough meet.  Words are ordered rarest first, and a
set is looked up under its leading words alone: those without which the rest weighs too
little.  Two similar sets share such a word.  Sets meet under a word only if their total
weights are near each other, and only under their first common word, so that no pair
comes twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored

#: Sums of the same weights in another order may differ by this much.
ROUNDING = 1e-9


def name_words(name: str | Column) -> Column:
    """The distinct words of a name, ascending in binary order."""
    runs = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def _weighted_sets(sets: DataFrame) -> DataFrame:
    """``words`` (joined text), ``ranked`` (its weighted words, rarest first) and ``total`` weight."""
    each = stored(sets.select(F.array_join("words", " ").alias("words"), F.explode("words").alias("word")), "name-words")
    found_in = each.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    weights = stored(found_in.select("word", F.log(sets.select(F.count(F.lit(1))).scalar() / F.col("found_in")).alias("weight")), "word-weights")
    ranked = (
        each.join(weights.where("weight > 0"), "word")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("order"), "word", "weight"))).alias("ranked"))
    )
    return ranked.select("words", "ranked", _total(F.col("ranked")).alias("total"))


def similar_word_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``words_a, words_b, similarity`` for each two of the distinct ``words`` arrays at or above ``threshold``."""
    weighted = stored(_weighted_sets(sets), "weighted-names")
    # Totals of similar sets differ by a factor of 1 / threshold at most: by one band or none.
    band = F.floor(F.log("total") / math.log(1 / threshold) + ROUNDING)
    leading = weighted.withColumn("band", band).select(
        "*",
        F.inline(
            F.transform(
                "ranked",
                lambda w, i: F.struct(w["word"].alias("word"), _total(F.slice("ranked", i + 1, F.size("ranked"))).alias("rest")),
            )
        ),
    )
    leading = stored(leading.where(F.col("rest") >= threshold * F.col("total") - ROUNDING), "leading-words")

    a, b = leading.alias("a"), leading.withColumn("meets", F.explode(F.array("band", F.col("band") + 1))).alias("b")
    within = F.least("a.rest", "b.rest") >= threshold / (1 + threshold) * (F.col("a.total") + F.col("b.total")) - ROUNDING
    once = (F.col("a.band") != F.col("b.band")) | (F.col("a.words") < F.col("b.words"))
    met = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.band") == F.col("b.meets")) & once & within)
    common = F.array_intersect("a.ranked", "b.ranked")
    pairs = met.select(
        F.least("a.words", "b.words").alias("words_a"),
        F.greatest("a.words", "b.words").alias("words_b"),
        F.col("a.word").alias("word"),
        common.alias("common"),
        (F.col("a.total") + F.col("b.total")).alias("totals"),
    ).where(F.col("common")[0]["word"] == F.col("word"))
    shared = _total(F.col("common"))
    return pairs.select("words_a", "words_b", (shared / (F.col("totals") - shared)).alias("similarity")).where(
        F.col("similarity") >= threshold - ROUNDING
    )


def similar_names(names: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of word sets at or above ``threshold``, each with the names that have these words.

    ``names`` has one column ``name``; nulls and names without words take no part, and
    repeated names count once.  Returns ``words_a, words_b, similarity, names_a, names_b``.
    """
    spelled = names.select("name", name_words("name").alias("words")).where(F.size("words") > 0)
    spellings = stored(spelled.groupBy("words").agg(F.array_sort(F.collect_set("name")).alias("names")), "spellings")
    pairs = stored(similar_word_sets(spellings.select("words"), threshold), "similar-names")
    named = spellings.select(F.array_join("words", " ").alias("words"), "names")
    return (
        pairs.join(named.toDF("words_a", "names_a"), "words_a")
        .join(named.toDF("words_b", "names_b"), "words_b")
        .select("words_a", "words_b", "similarity", "names_a", "names_b")
    )
