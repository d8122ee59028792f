"""Splitting entities whose sources conflict.

A shared domain doesn't prove that its records are about one business.  Each pair of an
entity's records gets a weight: for name, category, phone and location, one more where
both have a voting key and agree, one less where both have one and differ.  The entity
falls into the parts with the greatest sum of weights over the pairs kept together
(correlation clustering).  With one record per source there are five ways to part them,
which are all compared within the row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.operators.linkage import RECORD_TYPE
from linkfuse.operators.survivorship import LOCATION_ORDER, NAME_ORDER, PHONE_ORDER, resolve_entities

#: Ways to part an entity, by preference among equal sums: fewest parts, then F with G, then F with W.
PARTITIONS = [["FGW"], ["FG", "W"], ["FW", "G"], ["F", "GW"], ["F", "G", "W"]]


def _weight(a: str, b: str) -> Column:
    """Agreements less conflicts between the records of two sources of a resolved entity."""

    def vote(both: Column, agree: Column) -> Column:
        return F.when(both, F.when(agree, 1).otherwise(-1)).otherwise(0)

    total = F.lit(0)
    for keys, order in (("_name_keys", NAME_ORDER), ("_phone_keys", PHONE_ORDER), ("_loc_keys", LOCATION_ORDER)):
        x, y = (F.col(keys)[order.index(s)] for s in (a, b))
        total += vote(x.isNotNull() & y.isNotNull(), x == y)
    pairs = F.filter(F.arrays_zip(F.col("_cat_keys").alias("key"), F.col("_cat_sources").alias("source")), lambda t: t["key"].isNotNull())

    def tokens(source: str) -> Column:
        return F.transform(F.filter(pairs, lambda t: t["source"] == source), lambda t: t["key"])

    x, y = tokens(a), tokens(b)
    return total + vote((F.size(x) > 0) & (F.size(y) > 0), F.arrays_overlap(x, y))


def split_entities(entities: DataFrame) -> DataFrame:
    """``domain, f, g, w, sources, parts``: one row per part of each entity; every record stands in exactly one."""
    known = entities.select(F.struct("domain", "f", "g", "w").alias("domain"), "f", "g", "w")
    weighed = resolve_entities(known).select("domain.*", *(_weight(a, b).alias(a + b) for a, b in combinations("FGW", 2)))

    def total(partition: list[str]) -> Column:
        return sum((F.col(a + b) for part in partition for a, b in combinations(part, 2)), F.lit(0))

    # The first of the greatest sums: structs compare field by field.
    best = F.greatest(*(F.struct(total(p).alias("sum"), F.lit(-i).alias("choice")) for i, p in enumerate(PARTITIONS)))

    def part(members: str) -> Column:
        records = [F.when(F.lit(s in members), F.col(s.lower())).cast(RECORD_TYPE).alias(s.lower()) for s in "FGW"]
        present = F.concat(*(F.when(F.lit(s in members) & F.col(s.lower()).isNotNull(), s).otherwise("") for s in "FGW"))
        return F.struct(*records, present.alias("sources"))

    ways = F.array(*(F.filter(F.array(*map(part, p)), lambda x: x["sources"] != "") for p in PARTITIONS))
    chosen = weighed.select("domain", ways[-best["choice"]].alias("chosen"))
    return chosen.select("domain", F.size("chosen").alias("parts"), F.explode("chosen").alias("part")).select("domain", "part.*", "parts")


def fuse_parts(parts: DataFrame) -> DataFrame:
    """The golden record of each part, with its ``sources`` and the entity's number of ``parts``."""
    named = parts.select(F.struct("domain", "sources", "parts").alias("domain"), "f", "g", "w")
    return resolve_entities(named).select(
        "domain.domain", "category", "country", "region", "phone", "name", "score", F.col("domain.sources").alias("sources"), "domain.parts"
    )
