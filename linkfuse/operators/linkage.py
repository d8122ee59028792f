"""Linking feed records that share a domain into entities.

A linked entity is a domain plus at most one record per source, held in the
nullable struct columns ``f``, ``g`` and ``w``.  Each struct carries the five
attributes the merge needs under uniform names (``name``, ``category``,
``phone``, ``country``, ``region``); for websites ``name`` is the legal name
when it is non-empty, else the site name.

Rules:

* rows with an invalid key are dropped in every feed;
* map listings whose domain is carried by several valid listings (platforms,
  chains, repeats) are set aside: each becomes an entity of its own, and the
  social and website rows on that domain still link to each other;
* everything else links by exact domain equality, like a full outer join of
  F, the unique-domain listings and W.  If F or W repeat a domain, every
  combination of their rows on it is an entity, as a join would give.

Plan.  Instead of two full outer joins (four shuffles, and AQE cannot split a
skewed full outer join) the three feeds are tagged, unioned and grouped by
domain once, and the groups are stored.  For the usual domain with at most one
row per feed, that group is the entity.  The rows of domains that a feed repeats
are fetched by joins with the stored groups.  Each join has a plain shuffle or a
stored table on both sides, so Spark broadcasts a small side and splits a skewed
one; no join follows another on the same key within a query, as Spark would then
split neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.operators.validate import valid_rows
from linkfuse.session import stored
from linkfuse.sources.feeds import PLACES, SOCIAL, WEBSITE

# Fields of a source record inside an entity, and their Spark type.
ATTRIBUTE_FIELDS = ("name", "category", "phone", "country", "region")
RECORD_TYPE = "struct<" + ",".join(f"{f}:string" for f in ATTRIBUTE_FIELDS) + ">"


def website_name(legal_name: Column, site_name: Column) -> Column:
    """The website's name candidate: legal name if non-null and not "", else site name."""
    return F.when(legal_name.isNotNull() & (legal_name != ""), legal_name).otherwise(site_name)


def social_record() -> Column:
    return F.struct(
        F.col("name").alias("name"),
        F.col("categories").alias("category"),
        F.col("phone").alias("phone"),
        F.col("country_name").alias("country"),
        F.col("region_name").alias("region"),
    )


def places_record() -> Column:
    return F.struct(
        F.col("name").alias("name"),
        F.col("category").alias("category"),
        F.col("phone").alias("phone"),
        F.col("country_name").alias("country"),
        F.col("region_name").alias("region"),
    )


def website_record() -> Column:
    return F.struct(
        website_name(F.col("legal_name"), F.col("site_name")).alias("name"),
        F.col("s_category").alias("category"),
        F.col("phone").alias("phone"),
        F.col("main_country").alias("country"),
        F.col("main_region").alias("region"),
    )


def keyed_records(social: DataFrame, places: DataFrame, website: DataFrame):
    """Valid rows of each feed as ``(domain, record)``; only merge fields are read."""
    f = valid_rows(social, SOCIAL.key).select(
        F.col("domain"), social_record().alias("f")
    )
    g = valid_rows(places, PLACES.key).select(
        F.col("domain"), places_record().alias("g")
    )
    w = valid_rows(website, WEBSITE.key).select(
        F.col("root_domain").alias("domain"), website_record().alias("w")
    )
    return f, g, w


def _null_record() -> Column:
    return F.lit(None).cast(RECORD_TYPE)


def link_records(f: DataFrame, g: DataFrame, w: DataFrame) -> DataFrame:
    """Link keyed records ``(domain, f)``, ``(domain, g)``, ``(domain, w)`` into entities.

    Returns ``domain, f, g, w``: one row per entity, repeats included.
    """
    tagged = (
        f.select("domain", "f", _null_record().alias("g"), _null_record().alias("w"))
        .unionByName(g.select("domain", _null_record().alias("f"), "g", _null_record().alias("w")))
        .unionByName(w.select("domain", _null_record().alias("f"), _null_record().alias("g"), "w"))
    )
    # One shuffle for all three feeds; the partial aggregate collapses hot keys.
    per_domain = tagged.groupBy("domain").agg(
        F.count("f").alias("nf"),
        F.count("g").alias("ng"),
        F.count("w").alias("nw"),
        F.first("f", ignorenulls=True).alias("f"),
        F.first("g", ignorenulls=True).alias("g"),
        F.first("w", ignorenulls=True).alias("w"),
    )
    per_domain = stored(per_domain, "domains")
    linked_g = F.when(F.col("ng") == 1, F.col("g")).otherwise(_null_record())

    # Domains where F and W hold at most one row: the group is the entity.
    simple = per_domain.where(
        (F.col("nf") <= 1)
        & (F.col("nw") <= 1)
        & ((F.col("nf") + F.col("nw") + (F.col("ng") == 1).cast("int")) > 0)
    ).select("domain", "f", linked_g.alias("g"), "w")

    # Listings on a shared domain: each row is an entity on its own.
    shared_domains = per_domain.where(F.col("ng") > 1).select("domain")
    set_aside = g.join(shared_domains, "domain", "left_semi").select(
        "domain", _null_record().alias("f"), "g", _null_record().alias("w")
    )

    # Domains that F or W repeat: every combination of their rows.
    multi = per_domain.where((F.col("nf") > 1) | (F.col("nw") > 1)).select(
        "domain", "nf", "nw", linked_g.alias("g")
    )
    f_side = f.join(multi.select("domain", "g"), "domain").unionByName(
        multi.where(F.col("nf") == 0).select("domain", _null_record().alias("f"), "g")
    )
    w_side = w.join(multi.select("domain"), "domain", "left_semi").unionByName(
        multi.where(F.col("nw") == 0).select("domain", _null_record().alias("w"))
    )
    combos = stored(f_side, "repeated-social").join(stored(w_side, "repeated-websites"), "domain").select("domain", "f", "g", "w")
    return simple.unionByName(set_aside).unionByName(combos)


def linked_entities(social: DataFrame, places: DataFrame, website: DataFrame) -> DataFrame:
    """Entities of the three raw feeds: validation, set-aside and linking."""
    f, g, w = keyed_records(social, places, website)
    return link_records(f, g, w)


def source_count() -> Column:
    """Number of sources present in an entity, even those with no usable value."""
    return (
        F.col("f").isNotNull().cast("int")
        + F.col("g").isNotNull().cast("int")
        + F.col("w").isNotNull().cast("int")
    )


def presence_counts(entities: DataFrame) -> DataFrame:
    """Entities counted by which of the three sources are present."""
    return (
        entities.select(
            F.col("f").isNotNull().alias("has_f"),
            F.col("g").isNotNull().alias("has_g"),
            F.col("w").isNotNull().alias("has_w"),
        )
        .groupBy("has_f", "has_g", "has_w")
        .agg(F.count(F.lit(1)).alias("entities"))
    )
