"""Assigning map listings on a shared domain to the company they belong to.

A domain that many listings carry is either a company with branches or a platform with
clients.  A listing belongs to a social-page or website row on its domain if its name
holds all words of that row's name, or if both have the same phone number.

A platform may hold a large part of all rows on both sides, so pairs within a domain are
never listed.  Distinct candidates meet distinct listings by phone, or by the one word of
the candidate's name that the fewest of the domain's listings have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.functions.keys import name_key, phone_key
from linkfuse.session import stored


def _matches(listings: DataFrame, candidates: DataFrame) -> DataFrame:
    """``listing, source, company``: for each source that a distinct listing belongs to, its smallest name."""
    phone = F.when(F.col("phone_key") != "", F.col("phone_key"))
    by_phone = (
        listings.select("domain", "listing", phone.alias("phone_key")).dropna()
        .join(candidates.where(phone.isNotNull()).groupBy("domain", "phone_key", "source").agg(F.min("company").alias("company")), ["domain", "phone_key"])
        .select("listing", "source", "company")
    )
    words = stored(listings.select("domain", "listing", "words", F.explode("words").alias("word")), "listing-words")
    counts = words.groupBy("domain", "word").agg(F.count(F.lit(1)).alias("n"))
    named = candidates.where(F.size("words") > 0).groupBy("domain", "words", "source").agg(F.min("company").alias("company"))
    # A word that no listing has rules its candidate out; else the rarest one stands for it.
    spread = named.select("*", F.explode("words").alias("word")).join(counts, ["domain", "word"])
    rarest = spread.groupBy("domain", "words", "source", "company").agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.count(F.lit(1)).alias("met"))
    by_name = (
        words.withColumnRenamed("words", "own")
        .join(rarest.where(F.col("met") == F.size("words")), ["domain", "word"])
        .where(F.size(F.array_except("words", "own")) == 0)
        .select("listing", "source", "company")
    )
    return by_phone.unionByName(by_name).groupBy("listing", "source").agg(F.min("company").alias("company"))


def link_listings(listings: DataFrame, social: DataFrame, websites: DataFrame) -> DataFrame:
    """``listings`` with ``company_source`` (F before W, null without a company) and ``company_name``.

    ``listings`` has ``domain, name, phone`` and any other columns; ``social`` and ``websites``
    have ``domain, name, phone``.  All domains are valid keys.
    """
    listing = F.struct("domain", "name", "phone")
    keys = (F.coalesce(name_key("name", drop_empty=True), F.array().cast("array<string>")).alias("words"), phone_key("phone").alias("phone_key"))
    candidates = [t.select("domain", F.lit(s).alias("source"), F.col("name").alias("company"), *keys) for s, t in (("F", social), ("W", websites))]
    on_domains = candidates[0].unionByName(candidates[1]).distinct()
    distinct = listings.select("domain", "name", "phone").distinct().select("domain", listing.alias("listing"), *keys)
    found = _matches(distinct, on_domains)
    best = found.groupBy("listing").agg(F.min_by(F.struct("source", "company"), "source").alias("best"))
    best = stored(best.select("listing", F.col("best.source").alias("company_source"), F.col("best.company").alias("company_name")), "companies")
    return listings.withColumn("listing", listing).join(best, "listing", "left").drop("listing")
