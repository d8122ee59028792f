"""Resolving each entity's attributes by agreement, with source priority on conflict.

For one attribute of one entity:

* ``defined`` counts candidates that are non-null and not ``""`` (nothing is
  trimmed); a location needs both parts non-empty; a pipe-separated category
  counts once.
* Candidates with a voting key form groups of equal keys.  The agreeing group
  is the largest, a tie going to the group whose first member comes earliest.
  ``similarity`` is its size when at least 2, else 0.
* Result: with agreement, a pick from the group (the longest original value,
  earliest on ties; for locations the first pair); otherwise, if one candidate
  is defined, the first non-null candidate in candidate order; if several, the
  first non-null one in the conflict order; else ``""``.

Candidate orders: name F, G, W; category F, G, W then token position; phone
G, F, W; location W, G, F (conflict order F, G, W).

The vote runs on arrays inside each row, with Spark's higher-order functions:
no shuffle, no Python.  Keys, votes and picks are computed in successive
projections so that no key expression is re-evaluated inside a lambda.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.functions.keys import (
    category_key,
    category_tokens,
    jtrim,
    location_key,
    name_key,
    phone_key,
)
from linkfuse.operators.linkage import source_count

ATTRIBUTES = ("name", "category", "phone", "location")

# Source codes of each attribute's candidates, in candidate order.
NAME_ORDER = ("F", "G", "W")
CATEGORY_ORDER = ("F", "G", "W")
PHONE_ORDER = ("G", "F", "W")
LOCATION_ORDER = ("W", "G", "F")

_EMPTY_STRINGS = "array<string>"
_PAIR = "struct<country:string,region:string>"


def _pair(record: str) -> Column:
    c, r = F.col(f"{record}.country"), F.col(f"{record}.region")
    return F.when(c.isNotNull() & r.isNotNull(), F.struct(c.alias("country"), r.alias("region")))


def candidate_columns() -> list[Column]:
    """The ordered candidate arrays of the four attributes, three elements each."""
    return [
        F.array(*[F.col(f"{s.lower()}.name") for s in NAME_ORDER]).alias("names"),
        F.array(*[F.col(f"{s.lower()}.category") for s in CATEGORY_ORDER]).alias("categories"),
        F.array(*[F.col(f"{s.lower()}.phone") for s in PHONE_ORDER]).alias("phones"),
        F.array(*[_pair(s.lower()) for s in LOCATION_ORDER]).cast(f"array<{_PAIR}>").alias("locations"),
    ]


def entity_candidates(entities: DataFrame) -> DataFrame:
    """``domain, sources`` and the four ordered candidate arrays of each entity."""
    return entities.select(
        "domain",
        source_count().alias("sources"),
        F.col("f").isNotNull().alias("has_f"),
        F.col("g").isNotNull().alias("has_g"),
        F.col("w").isNotNull().alias("has_w"),
        *candidate_columns(),
    )


def _codes(order: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(s) for s in order])


def _votes(keys: str) -> Column:
    """For each position, how many voting keys equal its key (0 when it cannot vote)."""
    k = F.col(keys)
    return F.transform(
        k, lambda x: F.when(x.isNull(), F.lit(0)).otherwise(F.size(F.filter(k, lambda y: y == x)))
    )


def _defined_strings(values: str) -> Column:
    return F.size(F.filter(F.col(values), lambda v: v.isNotNull() & (v != ""))).cast("int")


def _defined_pairs(values: str) -> Column:
    return F.size(
        F.filter(
            F.col(values), lambda p: p.isNotNull() & (p.country != "") & (p.region != "")
        )
    ).cast("int")


def _first_present(values: str, sources: Column) -> Column:
    """``struct(value, source)`` of the first non-null element, null if none."""
    zipped = F.transform(
        F.col(values), lambda v, i: F.struct(v.alias("value"), F.element_at(sources, i + 1).alias("source"))
    )
    return F.try_element_at(F.filter(zipped, lambda z: z.value.isNotNull()), F.lit(1))


def _first_present_reversed(values: str, order: tuple[str, ...]) -> Column:
    """Like ``_first_present`` but scanning the candidates from the last one."""
    reversed_codes = _codes(tuple(reversed(order)))
    zipped = F.transform(
        F.reverse(F.col(values)),
        lambda v, i: F.struct(v.alias("value"), F.element_at(reversed_codes, i + 1).alias("source")),
    )
    return F.try_element_at(F.filter(zipped, lambda z: z.value.isNotNull()), F.lit(1))


def _agreed(values: str, keys: str, sources: Column, winner: str, pick: str) -> Column:
    """``struct(value, source)`` picked from the agreeing group, or null without agreement.

    ``pick`` is ``longest`` (longest value in code points, earliest on ties) or
    ``first`` (earliest member).
    """
    win = F.col(winner)
    members = F.filter(
        F.transform(
            F.col(values),
            lambda v, i: F.struct(
                v.alias("value"),
                F.element_at(sources, i + 1).alias("source"),
                F.element_at(F.col(keys), i + 1).alias("key"),
            ),
        ),
        lambda m: m.key == win,
    )
    first = F.try_element_at(members, F.lit(1))
    if pick == "first":
        agreed = first
    else:
        agreed = F.aggregate(
            members,
            first,
            lambda acc, m: F.when(F.length(m.value) > F.length(acc.value), m).otherwise(acc),
        )
    return F.when(win.isNotNull(), F.struct(agreed.value.alias("value"), agreed.source.alias("source")))


def resolve_entities(
    entities: DataFrame, strict_names: bool = False, strict_location: bool = False
) -> DataFrame:
    """Resolve all four attributes of every entity and keep the evidence.

    Returns the entity's ``domain``, ``sources``, ``has_f/g/w``, the candidate
    arrays and, per attribute ``a``: ``a_defined``, ``a_similarity``,
    ``a_rule``, ``a_source`` and the resolved value (``name``, ``category``,
    ``phone``, ``country`` and ``region``), plus ``score``.  ``strict_names``
    drops empty name pieces; ``strict_location`` makes pairs agree only when
    country and region agree.

    The work is six projections, each computing one stage for all attributes:
    keys; cleaned keys and defined counts; votes; winners; picks; choice.
    """
    key = (strict_names, strict_location, entities.sparkSession.sparkContext.applicationId)
    stages, final = _resolution_columns(*key)
    df = entity_candidates(entities)
    for stage in stages:
        df = df.select("*", *stage)
    return df.select(*final)


@functools.lru_cache(maxsize=8)
def _resolution_columns(strict_names: bool, strict_location: bool, application_id: str):
    """The resolution's column expressions, built once per application and option set.

    Building the higher-order expressions takes thousands of calls into the
    JVM; the unresolved expressions are reusable, so each query only binds them.
    """

    # Stage 1: comparison keys and category tokens.
    if strict_location:
        def loc_key(p: Column) -> Column:
            c, r = jtrim(F.lower(p.country)), jtrim(F.lower(p.region))
            return F.when((c != "") & (r != ""), F.array(c, r))
    else:
        def loc_key(p: Column) -> Column:
            return F.array(location_key(p.country))

    stages = []
    stages.append([
        F.transform("names", lambda n: name_key(n, drop_empty=strict_names)).alias("_name_keys_raw"),
        F.transform(
            "categories",
            lambda c: F.coalesce(category_tokens(c), F.array().cast(_EMPTY_STRINGS)),
        ).alias("_cat_tokens_nested"),
        F.transform("phones", lambda p: phone_key(p)).alias("_phone_keys_raw"),
        F.transform("locations", loc_key).alias("_loc_keys_raw"),
    ])

    # Stage 2: voting keys (null where a candidate cannot vote) and defined counts.
    stages.append([
        F.transform("_name_keys_raw", lambda k: F.when(F.size(k) > 0, k)).alias("_name_keys"),
        F.flatten("_cat_tokens_nested").alias("_cat_tokens"),
        F.transform(
            F.flatten("_cat_tokens_nested"), lambda t: F.when(category_key(t) != "", category_key(t))
        ).alias("_cat_keys"),
        F.flatten(
            F.transform(
                "_cat_tokens_nested",
                lambda t, i: F.array_repeat(F.element_at(_codes(CATEGORY_ORDER), i + 1), F.size(t)),
            )
        ).alias("_cat_sources"),
        F.transform("_phone_keys_raw", lambda k: F.when(k != "", k)).alias("_phone_keys"),
        F.transform(
            "_loc_keys_raw",
            lambda k: F.when(F.exists(k, lambda x: x.isNull() | (x == "")), F.lit(None)).otherwise(k),
        ).alias("_loc_keys"),
        _defined_strings("names").alias("name_defined"),
        _defined_strings("categories").alias("category_defined"),
        _defined_strings("phones").alias("phone_defined"),
        _defined_pairs("locations").alias("location_defined"),
    ])

    specs = {
        # attribute: (values, keys, sources, pick)
        "name": ("names", "_name_keys", _codes(NAME_ORDER), "longest"),
        "category": ("_cat_tokens", "_cat_keys", F.col("_cat_sources"), "longest"),
        "phone": ("phones", "_phone_keys", _codes(PHONE_ORDER), "longest"),
        "location": ("locations", "_loc_keys", _codes(LOCATION_ORDER), "first"),
    }

    # Stage 3: votes per position, and the fallbacks in candidate and conflict order.
    stages.append([
        *[_votes(keys).alias(f"_{a}_votes") for a, (_, keys, _, _) in specs.items()],
        _first_present("names", _codes(NAME_ORDER)).alias("_name_first"),
        _first_present("categories", _codes(CATEGORY_ORDER)).alias("_category_first"),
        _first_present("phones", _codes(PHONE_ORDER)).alias("_phone_first"),
        _first_present("locations", _codes(LOCATION_ORDER)).alias("_location_first"),
        _first_present_reversed("locations", LOCATION_ORDER).alias("_location_conflict"),
    ])

    # Stage 4: the agreeing group's key (largest group, earliest first member) and size.
    stage4 = []
    for a, (_, keys, _, _) in specs.items():
        votes = F.col(f"_{a}_votes")
        best = F.array_max(votes)
        winner = F.try_element_at(F.col(keys), F.array_position(votes, best).cast("int"))
        stage4.append(F.when(best >= 2, best).otherwise(F.lit(0)).cast("int").alias(f"{a}_similarity"))
        stage4.append(F.when(best >= 2, winner).alias(f"_{a}_winner"))
    stages.append(stage4)

    # Stage 5: picks from the agreeing groups, and the rule that applies.
    def rule(a: str) -> Column:
        return (
            F.when(F.col(f"{a}_similarity") >= 2, F.lit("agreement"))
            .when(F.col(f"{a}_defined") == 1, F.lit("single"))
            .when(F.col(f"{a}_defined") > 1, F.lit("conflict"))
            .otherwise(F.lit("none"))
        )

    stages.append([
        *[
            _agreed(values, keys, sources, f"_{a}_winner", pick).alias(f"_{a}_agreed")
            for a, (values, keys, sources, pick) in specs.items()
        ],
        *[rule(a).alias(f"{a}_rule") for a in ATTRIBUTES],
    ])

    # Stage 6: choose.  Strings fall back to the first non-null candidate;
    # locations use W, G, F for a single defined pair and F, G, W on conflict.
    def chosen(a: str) -> Column:
        r = F.col(f"{a}_rule")
        if a == "location":
            return (
                F.when(r == "agreement", F.col("_location_agreed"))
                .when(r == "single", F.col("_location_first"))
                .when(r == "conflict", F.col("_location_conflict"))
            )
        return F.when(r == "agreement", F.col(f"_{a}_agreed")).otherwise(F.col(f"_{a}_first"))

    stages.append([chosen(a).alias(f"_{a}_chosen") for a in ATTRIBUTES])
    loc = F.col("_location_chosen.value")
    final = [
        "domain",
        "sources",
        "has_f",
        "has_g",
        "has_w",
        "names",
        "categories",
        "phones",
        "locations",
        *[F.col(f"{a}_{k}") for a in ATTRIBUTES for k in ("defined", "similarity", "rule")],
        *[
            F.when(F.col(f"{a}_rule") != "none", F.col(f"_{a}_chosen.source")).alias(f"{a}_source")
            for a in ATTRIBUTES
        ],
        F.coalesce(F.col("_name_chosen.value"), F.lit("")).alias("name"),
        F.coalesce(F.col("_category_chosen.value"), F.lit("")).alias("category"),
        F.coalesce(F.col("_phone_chosen.value"), F.lit("")).alias("phone"),
        F.coalesce(loc.country, F.lit("")).alias("country"),
        F.coalesce(loc.region, F.lit("")).alias("region"),
        "_name_keys",
        "_cat_keys",
        "_cat_sources",
        "_phone_keys",
        "_loc_keys",
        record_score().alias("score"),
    ]
    return stages, final


def record_score(source_weight: int = 10, defined_weight: int = 1, agreement_weight: int = 2) -> Column:
    """``10 x sources + sum over attributes of (defined + 2 x similarity)``."""
    total = F.col("sources") * source_weight
    for a in ATTRIBUTES:
        total = total + F.col(f"{a}_defined") * defined_weight + F.col(f"{a}_similarity") * agreement_weight
    return total.cast("int")


def rows_where(df: DataFrame, condition: Column, columns: list[str | Column]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    The condition is evaluated inside a one-element generator placed after the
    resolution.  A plain filter on a resolved column would be pushed below the
    resolution's projections, and Catalyst would inline the whole vote
    expression tree into it and evaluate it twice; column pruning still works
    through the generator.
    """
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.explode(F.filter(F.array(packed), lambda _: condition)).alias("_row")).select("_row.*")


def golden_records(resolved: DataFrame) -> DataFrame:
    """The seven-column golden record of each resolved entity; no value is null."""
    return resolved.select("domain", "category", "country", "region", "phone", "name", "score")


def rank_golden(golden: DataFrame) -> DataFrame:
    """Order golden records by score descending, then the text columns ascending.

    Spark compares strings in binary (UTF-8 byte) order, which is code-point
    order, so ties break the same way on every run and partitioning.
    """
    return golden.orderBy(
        F.col("score").desc(),
        "domain", "category", "country", "region", "phone", "name",
    )
