"""How reliable each source is per attribute, learnt from how sources agree.

A claim is a source's value in an entity where at least two sources have one.  Its support
is the reliability of the sources that agree with it, its own included, as a share of all
that claim; a source's reliability is the mean support of its claims.  Both are computed in
turn.  An entity only matters by who claims, who agrees and which source was chosen, so
Spark counts these patterns, a few hundred at most, and the rounds run on their counts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.operators.survivorship import ATTRIBUTES, CATEGORY_ORDER, LOCATION_ORDER, NAME_ORDER, PHONE_ORDER

SOURCES = ("F", "G", "W")
SOURCE_PAIRS = tuple(itertools.combinations(SOURCES, 2))
RELIABILITY_SCHEMA = "source string, attribute string, claims bigint, reliability double, overruled bigint"


def _claims(attribute: str) -> dict[str, Column]:
    """Each source's voting keys in a resolved entity, as an array; null without any."""
    if attribute == "category":
        tagged = F.arrays_zip(F.col("_cat_keys").alias("key"), F.col("_cat_sources").alias("source"))

        def keys(source: str) -> Column:
            own = F.filter(tagged, lambda t: t["key"].isNotNull() & (t["source"] == source))
            return F.when(F.size(own) > 0, own["key"])

        return {s: keys(s) for s in CATEGORY_ORDER}
    column, order = {"name": ("_name_keys", NAME_ORDER), "phone": ("_phone_keys", PHONE_ORDER), "location": ("_loc_keys", LOCATION_ORDER)}[attribute]
    claim = {s: F.col(column)[i] for i, s in enumerate(order)}
    return {s: F.when(k.isNotNull(), F.array(k)) for s, k in claim.items()}


def claim_patterns(resolved: DataFrame) -> DataFrame:
    """How many entities show each pattern: ``attribute, claiming, agreeing, preferred, entities``.

    ``claiming`` has one flag per source, ``agreeing`` one per pair of sources;
    ``preferred`` is the source that a conflict was settled for, else null.
    """

    def pattern(attribute: str) -> Column:
        claims = _claims(attribute)
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.array(*(claims[s].isNotNull() for s in SOURCES)).alias("claiming"),
            F.array(*(F.coalesce(F.arrays_overlap(claims[a], claims[b]), F.lit(False)) for a, b in SOURCE_PAIRS)).alias("agreeing"),
            F.when(F.col(f"{attribute}_rule") == "conflict", F.col(f"{attribute}_source")).alias("preferred"),
        )

    shown = resolved.select(F.inline(F.array(*map(pattern, ATTRIBUTES))))
    contested = shown.where(F.size(F.filter("claiming", lambda c: c)) >= 2)
    return contested.groupBy("attribute", "claiming", "agreeing", "preferred").agg(F.count(F.lit(1)).alias("entities"))


def rate_sources(patterns: list[tuple[tuple[bool, ...], tuple[bool, ...], int]], rounds: int = 100) -> dict[str, tuple[int, float | None]]:
    """Claims and reliability of each source for one attribute's ``(claiming, agreeing, entities)`` patterns."""
    # Per claim: its source, the sources that agree with it, all that claim, and how often.
    claims = []
    for claiming, agreeing, entities in patterns:
        those = [s for s, claims_one in zip(SOURCES, claiming) if claims_one]
        alike = {frozenset(pair) for pair, agree in zip(SOURCE_PAIRS, agreeing) if agree}
        claims += [(s, [o for o in those if o == s or frozenset((s, o)) in alike], those, entities) for s in those]
    made = {s: sum(n for source, _, _, n in claims if source == s) for s in SOURCES}
    reliability = dict.fromkeys(SOURCES, 1.0)
    for _ in range(rounds):
        support = dict.fromkeys(SOURCES, 0.0)
        for source, backers, those, entities in claims:
            support[source] += entities * sum(reliability[o] for o in backers) / sum(reliability[o] for o in those)
        reliability = {s: support[s] / made[s] if made[s] else None for s in SOURCES}
    return {s: (made[s], reliability[s]) for s in SOURCES}


def source_reliability(resolved: DataFrame, rounds: int = 100, margin: float = 1e-6) -> DataFrame:
    """Per source and attribute: claims, learnt reliability, and conflicts it won against a more reliable source.

    ``resolved`` holds resolved entities.  There are always twelve rows; without claims the
    reliability is null.  ``overruled`` counts the conflicts settled for this source by the
    fixed order although another claiming source's reliability is higher by over ``margin``.
    """
    patterns = claim_patterns(resolved).collect()
    rows = []
    for attribute in ATTRIBUTES:
        own = [p for p in patterns if p["attribute"] == attribute]
        rated = rate_sources([(p["claiming"], p["agreeing"], p["entities"]) for p in own], rounds)
        for source, (claims, reliability) in rated.items():
            overruled = sum(
                p["entities"]
                for p in own
                if p["preferred"] == source
                and reliability is not None
                and any(claims_one and rated[s][1] > reliability + margin for s, claims_one in zip(SOURCES, p["claiming"]))
            )
            rows.append((source, attribute, claims, reliability, overruled))
    return resolved.sparkSession.createDataFrame(rows, RELIABILITY_SCHEMA)
