"""Linking two feeds without a common key, with match weights learnt from the data.

Records of one block (such as a postal code) are compared on name, category, phone and
location.  Each attribute agrees, disagrees or is missing, so a pair shows one of 81
patterns.  Matches and non-matches are told apart by expectation maximisation: every
attribute agrees with one probability among matches and another among the rest.

Patterns are counted without forming the pairs.  For each choice of attributes with one
key (name, phone, location), both feeds are counted by block and these keys, and the
counts of equal keys multiplied: that many pairs agree at least there.  Subtracting what
agrees on more attributes leaves the exact patterns.  Categories, which agree by any
common token, stay in the counts as whole token lists.  Only pattern counts reach the
driver.  Pairs are formed at the end, joined on the keys that their pattern says agree.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored

ATTRIBUTES = ("name", "category", "phone", "location")
#: Attributes that agree by one equal key; categories agree by any common token.
KEYED = ("name", "phone", "location")

#: One of True (agrees), False (disagrees) or None (missing) per attribute.
Pattern = tuple[bool | None, ...]


def _category_agrees() -> Column:
    """True, false, or null where a side has no category."""
    return F.arrays_overlap("a.category", "b.category")


def _choices() -> list[tuple[str, ...]]:
    return [c for n in range(len(KEYED) + 1) for c in itertools.combinations(KEYED, n)]


def count_patterns(a: DataFrame, b: DataFrame) -> dict[Pattern, int]:
    """How many pairs of one block show each pattern."""
    at_least: dict[tuple, int] = {}
    parts = []
    for equal in _choices():
        others = [k for k in KEYED if k not in equal]
        sides = []
        for side, name in ((a, "a"), (b, "b")):
            side = side.dropna(subset=list(equal)) if equal else side
            known = [F.col(k).isNotNull().alias(f"has_{k}") for k in others]
            sides.append(side.groupBy("block", *equal, "category", *known).agg(F.count(F.lit(1)).alias("n")).alias(name))
        met = sides[0].join(sides[1], ["block", *equal])
        has = [(F.col(f"a.has_{k}") & F.col(f"b.has_{k}") if k in others else F.lit(True)).alias(k) for k in KEYED]
        parts.append(
            met.select(F.lit(",".join(equal)).alias("equal"), *has, _category_agrees().alias("category"), (F.col("a.n") * F.col("b.n")).alias("n"))
        )
    counted = functools.reduce(DataFrame.unionByName, parts).groupBy("equal", *KEYED, "category").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most 8 x 8 x 3 rows
        equal = frozenset(filter(None, row["equal"].split(",")))
        at_least[equal, tuple(row[k] for k in KEYED), row["category"]] = row["n"]

    patterns: dict[Pattern, int] = {}
    for (equal, has, category), _ in at_least.items():
        present = {k for k, there in zip(KEYED, has) if there}
        exactly = sum(
            (-1) ** (len(more) - len(equal)) * at_least.get((frozenset(more), has, category), 0)
            for more in map(set, _choices())
            if equal <= more <= present
        )
        if exactly:
            agrees = {k: (k in equal) if k in present else None for k in KEYED} | {"category": category}
            patterns[tuple(agrees[k] for k in ATTRIBUTES)] = exactly
    return patterns


def match_probabilities(patterns: dict[Pattern, int], rounds: int = 100) -> dict[Pattern, float]:
    """Each pattern's probability to be a match, by expectation maximisation over its counts.

    Starts at even odds, with 0.9 for an agreement in a match and 0.1 in another pair.
    One imagined match and one imagined other pair keep every parameter inside (0, 1).
    """
    share, in_match, in_other = 0.5, [0.9] * len(ATTRIBUTES), [0.1] * len(ATTRIBUTES)

    def probability(pattern: Pattern) -> float:
        match, other = share, 1 - share
        for agrees, m, u in zip(pattern, in_match, in_other):
            if agrees is not None:
                match *= m if agrees else 1 - m
                other *= u if agrees else 1 - u
        return match / (match + other)

    pairs = sum(patterns.values())
    for _ in range(rounds):
        matches = {p: n * probability(p) for p, n in patterns.items()}
        others = {p: n - matches[p] for p, n in patterns.items()}
        share = (1 + sum(matches.values())) / (2 + pairs)
        for weights, rates in ((matches, in_match), (others, in_other)):
            for i in range(len(ATTRIBUTES)):
                agreeing = sum(w for p, w in weights.items() if p[i])
                rates[i] = (1 + agreeing) / (2 + sum(w for p, w in weights.items() if p[i] is not None))
    return {p: probability(p) for p in patterns}


def learned_links(a: DataFrame, b: DataFrame, least: float = 0.5, rounds: int = 100) -> DataFrame:
    """Pairs of one block that match with a probability of at least ``least``.

    Both tables have ``block``, the voting keys ``name, category, phone, location`` (null
    where missing) and ``record``, which is handed on.  Rows with a null block take no
    part, repeated rows all do.  Returns ``a, b`` (the records) and ``match_probability``.
    """
    a, b = stored(a.where("block is not null"), "left-records"), stored(b.where("block is not null"), "right-records")
    probabilities = match_probabilities(count_patterns(a, b), rounds)
    matching = {p: q for p, q in probabilities.items() if q >= least}
    empty = a.select(F.col("record").alias("a")).limit(0).join(b.select(F.col("record").alias("b")).limit(0), F.lit(False))
    found = [empty.withColumn("match_probability", F.lit(0.0))]
    for equal in _choices():
        own = {p: q for p, q in matching.items() if {k for k, v in zip(ATTRIBUTES, p) if v} - {"category"} == set(equal)}
        if own:
            found.append(_pairs_showing(a, b, equal, own))
    return functools.reduce(DataFrame.unionByName, found)


def _pairs_showing(a: DataFrame, b: DataFrame, equal: tuple[str, ...], patterns: dict[Pattern, float]) -> DataFrame:
    """The pairs that show one of ``patterns``, all of which agree on the ``equal`` keys."""
    joined = a.alias("a").join(b.alias("b"), functools.reduce(operator.and_, (F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("block", *equal))))
    agrees = {k: F.col(f"a.{k}") == F.col(f"b.{k}") for k in KEYED} | {"category": _category_agrees()}
    probability = F.lit(None).cast("double")
    for pattern, q in patterns.items():
        shown = functools.reduce(operator.and_, (agrees[k].eqNullSafe(F.lit(v).cast("boolean")) for k, v in zip(ATTRIBUTES, pattern)))
        probability = F.when(shown, F.lit(q)).otherwise(probability)
    return joined.select(F.col("a.record").alias("a"), F.col("b.record").alias("b"), probability.alias("match_probability")).dropna(
        subset=["match_probability"]
    )
