"""What the feeds reveal without a fixed rule: similar names, learnt links, reliable sources, dependencies.

Every public function taking ``(spark, data_dir)`` reads the feed tables stored as Parquet
under ``data_dir``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.operators import dependencies, reliability
from linkfuse.operators.category_alignment import align_labels
from linkfuse.operators.companies import merge_companies
from linkfuse.operators.learned_links import learned_links
from linkfuse.operators.linkage import linked_entities
from linkfuse.operators.record_keys import voting_keys
from linkfuse.operators.similar_names import similar_names
from linkfuse.operators.survivorship import golden_records, rank_golden, resolve_entities
from linkfuse.plans.feeds import company_name_keys
from linkfuse.plans.fusion import load_feeds
from linkfuse.session import stored


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one company name in any language, found by weighing rare words more than common ones."""
    return similar_names(company_name_keys(spark, data_dir).select("name"))


def _records(feed: DataFrame, category: str) -> DataFrame:
    keys = voting_keys(F.col("name"), F.col(category), F.col("phone"), F.col("country_name"), F.col("region_name"))
    block = F.when(F.col("zip_code") != "", F.col("zip_code"))
    return feed.select(block.alias("block"), *(k.alias(a) for a, k in keys.items()), F.struct("domain", "name").alias("record"))


def learned_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social pages and map listings of one postal code that match, by weights learnt from the data instead of domains."""
    social, places, _ = load_feeds(spark, data_dir)
    return learned_links(_records(social, "categories"), _records(places, "category")).select(
        F.col("a.domain").alias("social_domain"),
        F.col("b.domain").alias("place_domain"),
        F.col("a.name").alias("social_name"),
        F.col("b.name").alias("place_name"),
        "match_probability",
    )


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliable each source is per attribute, and how often the fixed order prefers a less reliable one."""
    return reliability.source_reliability(resolve_entities(linked_entities(*load_feeds(spark, data_dir))))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal column sets of the website feed that determine another column or identify a row."""
    _, _, website = load_feeds(spark, data_dir)
    return dependencies.column_dependencies(website)


def align_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels of each two feeds matched one to one, by how often they meet in a company."""

    def labels(source: str) -> Column:
        record = F.col(source.lower())
        return voting_keys(*(record[c] for c in ("name", "category", "phone", "country", "region")))["category"]

    pairs = [
        F.struct(F.lit(f"{a}-{b}").alias("source_pair"), labels(a).alias("labels_a"), labels(b).alias("labels_b"))
        for a, b in itertools.combinations("FGW", 2)
    ]
    return align_labels(linked_entities(*load_feeds(spark, data_dir)).select(F.inline(F.array(*pairs))))


def one_record_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fusion with one record per company, even if it has several domains or repeated listings."""
    golden = golden_records(resolve_entities(linked_entities(*load_feeds(spark, data_dir))))
    return rank_golden(stored(merge_companies(golden), "companies"))
