"""Winning back feed rows whose link key is missing or malformed.

Every public function taking ``(spark, data_dir)`` reads the three feed tables
stored as Parquet under ``data_dir``.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.functions.keys import is_valid_domain, jtrim, name_key, phone_key
from linkfuse.operators.linkage import website_name
from linkfuse.operators.validate import domain_rejects, split_by_key_frequency, tagged_keys
from linkfuse.plans.fusion import load_feeds
from linkfuse.session import stored
from linkfuse.sources.feeds import FEEDS

#: What is removed from a raw key, in order: scheme, all after the host, "www." and a trailing dot.
CLUTTER = (r"\Ahttps?://", r"(?s)[/?#:].*", r"\Awww\.", r"\.\z")


def repaired_domain(raw: Column) -> Column:
    """The domain inside a malformed key such as a web address, or null."""
    lowered = F.translate(jtrim(raw), ascii_uppercase, ascii_lowercase)
    host = reduce(lambda value, pattern: F.regexp_replace(value, pattern, ""), CLUTTER, lowered)
    return F.when(is_valid_domain(host), host)


def repair_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed key with its repair and the feeds that know the repaired domain."""
    feeds = {spec.code: feed for spec, feed in zip(FEEDS, load_feeds(spark, data_dir))}
    rejects = domain_rejects(feeds).where(F.col("domain").isNotNull())
    rejects = stored(rejects.withColumn("repaired_domain", repaired_domain(F.col("domain"))), "rejects")
    wanted = stored(rejects.select("repaired_domain").dropna().distinct().toDF("domain"), "repaired-domains")
    known = (
        tagged_keys(feeds).where(is_valid_domain("domain"))
        .join(wanted, "domain", "left_semi")
        .groupBy(F.col("domain").alias("repaired_domain"))
        .agg(F.sort_array(F.collect_set("source")).alias("known_in"))
    )
    nowhere = F.array().cast("array<string>")
    return rejects.join(stored(known, "known-domains"), "repaired_domain", "left").select(
        "source", "domain", "rejected_rows", "repaired_domain", F.coalesce("known_in", nowhere).alias("known_in")
    )


def _contacts(feeds: dict[str, DataFrame]) -> DataFrame:
    """``source, domain, name, phone`` of the given feeds' rows, with the keys that names and phones are compared by."""
    names = {"W": website_name(F.col("legal_name"), F.col("site_name"))}
    parts = [
        feeds[spec.code].select(
            F.lit(spec.code).alias("source"), F.col(spec.key).alias("domain"),
            names.get(spec.code, F.col("name")).alias("name"), "phone",
        )
        for spec in FEEDS
    ]
    words, digits = name_key("name"), phone_key("phone")
    return reduce(DataFrame.unionByName, parts).select(
        "*", F.when(F.size(words) > 0, words).alias("name_key"), F.when(digits != "", digits).alias("phone_key")
    )


def link_rows_without_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a valid domain, and the domains that other feeds give for the same name and phone.

    A row is linked where there is exactly one such domain.  Listings on a domain
    that several listings share say nothing about a company's own domain and are
    left out.  Domains are gathered once for each name and phone, not for each row.
    """
    feeds = {spec.code: feed for spec, feed in zip(FEEDS, load_feeds(spark, data_dir))}
    contacts = _contacts(feeds)
    lost = stored(contacts.where(~is_valid_domain("domain")), "rows-without-domain")

    keys = ["name_key", "phone_key"]
    wanted = stored(lost.select(*keys).dropna().distinct(), "contacts-without-domain")
    valid_places = feeds["G"].where(is_valid_domain("domain"))
    feeds["G"], _ = split_by_key_frequency(valid_places, "domain")
    anchors = _contacts(feeds).where(is_valid_domain("domain")).join(wanted, keys, "left_semi")
    by_source = [F.collect_set(F.when(F.col("source") == spec.code, F.col("domain"))).alias(spec.code) for spec in FEEDS]
    found = stored(anchors.groupBy(*keys).agg(*by_source), "domains-of-contacts")

    def others(code: str) -> Column:
        one, two = (spec.code for spec in FEEDS if spec.code != code)
        return F.sort_array(F.array_union(one, two))

    candidates = reduce(lambda c, spec: c.when(F.col("source") == spec.code, others(spec.code)), FEEDS[1:], F.when(F.col("source") == "F", others("F")))
    nowhere = F.array().cast("array<string>")
    return (
        lost.join(found, keys, "left")
        .select("source", "domain", "name", "phone", F.coalesce(candidates, nowhere).alias("candidates"))
        .withColumn("linked_domain", F.when(F.size("candidates") == 1, F.col("candidates")[0]))
    )
