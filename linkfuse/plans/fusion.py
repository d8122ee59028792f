"""The company fusion job and the reports built on its linked entities.

Every public function taking ``(spark, data_dir)`` reads the three feed tables
``social_profiles``, ``place_listings`` and ``site_profiles`` stored as Parquet
under ``data_dir`` and returns a DataFrame.  The lower-level functions take
DataFrames, so the same plans run on feeds read from CSV or built by a stream.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfuse.functions.keys import phone_key
from linkfuse.operators.branches import link_listings
from linkfuse.operators.linkage import (
    RECORD_TYPE,
    linked_entities,
    places_record,
    presence_counts,
    website_name,
)
from linkfuse.operators.splitting import fuse_parts, split_entities
from linkfuse.operators.validate import split_by_key_frequency, valid_rows
from linkfuse.operators.survivorship import (
    ATTRIBUTES,
    golden_records,
    rank_golden,
    resolve_entities,
    rows_where,
)
from linkfuse.session import cut_lineage, stored, work_dir
from linkfuse.sources.feeds import (
    PLACES,
    SOCIAL,
    WEBSITE,
    read_feed_csv,
    read_feed_table,
    publish_csv,
    write_csv_folder,
)


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds stored as Parquet tables under ``data_dir``."""
    return tuple(
        read_feed_table(spark, f"{data_dir}/{spec.table}.parquet", spec)
        for spec in (SOCIAL, PLACES, WEBSITE)
    )


def fuse_feeds(
    social: DataFrame,
    places: DataFrame,
    website: DataFrame,
    strict_names: bool = False,
    strict_location: bool = False,
) -> DataFrame:
    """Ranked golden records of three feeds (seven columns, never null).

    The records are stored before they are ordered: a distributed sort reads its
    input twice, once to find the ranges, and would resolve every entity twice.
    """
    entities = linked_entities(social, places, website)
    resolved = resolve_entities(entities, strict_names=strict_names, strict_location=strict_location)
    return rank_golden(stored(golden_records(resolved), "golden"))


def run_fusion_job(
    spark: SparkSession,
    social_path: str,
    places_path: str,
    website_path: str,
    output_path: str,
    input_format: str = "parquet",
    **csv_options: str,
) -> str:
    """The whole job: read three feed locations, fuse, publish one CSV folder.

    ``input_format`` is ``parquet`` or ``csv`` (the feeds' delivery options:
    multi-line social pages, semicolon-separated websites).  The ranked rows go
    to a fresh CSV folder under ``output_path`` that replaces the earlier one
    as the current output (``linkfuse.sources.feeds.current_csv``); nothing is
    deleted, and a rerun after a stop publishes the same complete output.
    Returns the published folder.
    """
    if input_format == "csv":
        feeds = [
            read_feed_csv(spark, p, spec, **csv_options)
            for p, spec in ((social_path, SOCIAL), (places_path, PLACES), (website_path, WEBSITE))
        ]
    else:
        feeds = [
            read_feed_table(spark, p, spec)
            for p, spec in ((social_path, SOCIAL), (places_path, PLACES), (website_path, WEBSITE))
        ]
    return publish_csv(fuse_feeds(*feeds), output_path)


def fuse_to_csv(social: DataFrame, places: DataFrame, website: DataFrame, name: str) -> DataFrame:
    """Ranked golden records of three feeds, also written to a CSV folder in the work folder of job ``name``."""
    ranked = fuse_feeds(social, places, website)
    write_csv_folder(ranked, work_dir(ranked.sparkSession, name))
    return ranked


def fuse_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records of the three feeds, ranked, also written as a CSV folder."""
    return fuse_to_csv(*load_feeds(spark, data_dir), "fuse_companies")


def fuse_split_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fusion job with entities split where their sources conflict, also written as a CSV folder.

    Two businesses under one domain become two golden records.  ``sources`` names the feeds
    behind a record, ``parts`` tells into how many its entity fell.
    """
    parts = stored(split_entities(_entities(spark, data_dir)), "entity-parts")
    ranked = rank_golden(stored(fuse_parts(parts), "golden-parts"))
    write_csv_folder(ranked, work_dir(spark, "fuse_split_entities"))
    return ranked


def link_shared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map listing on a shared domain with the company it belongs to, if any: branches, not clients of a platform."""
    social, places, website = load_feeds(spark, data_dir)
    _, shared = split_by_key_frequency(valid_rows(places, PLACES.key), PLACES.key)
    sites = valid_rows(website, WEBSITE.key).select(
        F.col("root_domain").alias("domain"), website_name(F.col("legal_name"), F.col("site_name")).alias("name"), "phone"
    )
    return link_listings(
        shared.select("domain", "name", "phone", "address"), valid_rows(social, SOCIAL.key).select("domain", "name", "phone"), sites
    )


def fuse_companies_strict_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fusion where locations agree only when both country and region agree."""
    return fuse_feeds(*load_feeds(spark, data_dir), strict_location=True)


def fuse_companies_strict_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fusion where empty name pieces are ignored by the name key."""
    return fuse_feeds(*load_feeds(spark, data_dir), strict_names=True)


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_entities(*load_feeds(spark, data_dir))


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_entities(_entities(spark, data_dir))


def _golden(spark: SparkSession, data_dir: str) -> DataFrame:
    return golden_records(_resolved(spark, data_dir))


def best_name_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked entity's resolved name and how many sources know it."""
    return _resolved(spark, data_dir).select("domain", "name", F.col("sources").cast("int"))


def entity_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked entities counted by which sources are present."""
    return presence_counts(_entities(spark, data_dir))


def entity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered name, category, phone and location candidates of each entity."""
    return _resolved(spark, data_dir).select(
        "domain", F.col("sources").cast("int"), "names", "categories", "phones", "locations"
    )


def _merge_report(spark: SparkSession, data_dir: str, attribute: str, values: list[str]) -> DataFrame:
    return _resolved(spark, data_dir).select(
        "domain",
        *values,
        F.col(f"{attribute}_defined").alias("defined"),
        F.col(f"{attribute}_similarity").alias("similarity"),
    )


def merge_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's resolved name with its defined and agreeing counts."""
    return _merge_report(spark, data_dir, "name", ["name"])


def merge_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's resolved category with its defined and agreeing counts."""
    return _merge_report(spark, data_dir, "category", ["category"])


def merge_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's resolved phone with its defined and agreeing counts."""
    return _merge_report(spark, data_dir, "phone", ["phone"])


def merge_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's resolved country and region with the location evidence."""
    return _merge_report(spark, data_dir, "location", ["country", "region"])


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: sources present and each attribute's defined and agreeing counts."""
    return _resolved(spark, data_dir).select(
        "domain",
        F.col("sources").cast("int"),
        *[F.col(f"{a}_{k}") for a in ATTRIBUTES for k in ("defined", "similarity")],
        "score",
    )


def shared_domain_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records of the map listings set aside because their domain is shared.

    Each such listing is an entity of its own, holding only that listing.
    """
    places = read_feed_table(spark, f"{data_dir}/{PLACES.table}.parquet", PLACES)
    _, shared = split_by_key_frequency(valid_rows(places, PLACES.key), PLACES.key)
    entities = shared.select(
        "domain",
        F.lit(None).cast(RECORD_TYPE).alias("f"),
        places_record().alias("g"),
        F.lit(None).cast(RECORD_TYPE).alias("w"),
    )
    return golden_records(resolve_entities(entities))


def top_companies_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored golden records of each non-empty country.

    A rank filter over a window per country plans as a partial
    ``WindowGroupLimit`` before the shuffle, so even a country holding a third
    of all records moves only ``k`` rows per task.
    """
    golden = rows_where(
        _golden(spark, data_dir),
        F.col("country") != "",
        ["country", "domain", "name", "phone", "category", "region", "score"],
    )
    order = Window.partitionBy("country").orderBy(
        F.col("score").desc(), "domain", "category", "region", "phone", "name"
    )
    return (
        golden.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "domain", "name", "phone", "category", "region", "score")
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity attributes where several sources give a value but none agree.

    One pass: each entity yields a struct per attribute and only conflicting
    ones are exploded into rows.
    """
    r = _resolved(spark, data_dir)

    def pair_text(p):
        return F.concat(p.country, F.lit(" / "), p.region)

    def defined_strings(c: str):
        return F.filter(c, lambda v: v.isNotNull() & (v != ""))

    candidates = {
        "name": defined_strings("names"),
        "category": defined_strings("categories"),
        "phone": defined_strings("phones"),
        "location": F.transform(
            F.filter("locations", lambda p: p.isNotNull() & (p.country != "") & (p.region != "")),
            pair_text,
        ),
    }
    chosen = {
        "name": F.col("name"),
        "category": F.col("category"),
        "phone": F.col("phone"),
        "location": F.concat(F.col("country"), F.lit(" / "), F.col("region")),
    }
    per_attribute = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"{a}_defined").alias("defined"),
                candidates[a].alias("candidates"),
                chosen[a].alias("chosen"),
                ((F.col(f"{a}_defined") >= 2) & (F.col(f"{a}_similarity") == 0)).alias("conflict"),
            )
            for a in ATTRIBUTES
        ]
    )
    return r.select(
        "domain", F.explode(F.filter(per_attribute, lambda x: x.conflict)).alias("c")
    ).select("domain", "c.attribute", "c.defined", "c.candidates", "c.chosen")


def attribute_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity attribute, the source of the golden value and the rule used."""
    r = _resolved(spark, data_dir)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("attribute"),
                    F.col(f"{a}_rule").alias("rule"),
                    F.col(f"{a}_source").alias("source"),
                )
                for a in ATTRIBUTES
            ]
        )
    )
    return r.select("domain", stacked.alias("p")).select(
        "domain", "p.attribute", "p.rule", "p.source"
    )


def cross_source_agreement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of sources agrees on each attribute when both have a key."""
    r = _resolved(spark, data_dir)
    # Key arrays are in each attribute's candidate order; positions by source.
    pos = {
        "name": {"F": 1, "G": 2, "W": 3},
        "phone": {"G": 1, "F": 2, "W": 3},
        "location": {"W": 1, "G": 2, "F": 3},
    }
    key_cols = {"name": "_name_keys", "phone": "_phone_keys", "location": "_loc_keys"}
    checks = []
    for a, b in (("F", "G"), ("F", "W"), ("G", "W")):
        pair = f"{a}-{b}"
        for attr in ("name", "category", "phone", "location"):
            if attr == "category":
                ka = F.array_distinct(
                    F.filter(
                        F.transform(F.arrays_zip(F.col("_cat_keys").alias("k"), F.col("_cat_sources").alias("s")),
                                    lambda z: F.when(z.s == a, z.k)),
                        lambda x: x.isNotNull(),
                    )
                )
                kb = F.array_distinct(
                    F.filter(
                        F.transform(F.arrays_zip(F.col("_cat_keys").alias("k"), F.col("_cat_sources").alias("s")),
                                    lambda z: F.when(z.s == b, z.k)),
                        lambda x: x.isNotNull(),
                    )
                )
                both = (F.size(ka) > 0) & (F.size(kb) > 0)
                agree = both & F.arrays_overlap(ka, kb)
            else:
                col = F.col(key_cols[attr])
                ka = F.element_at(col, pos[attr][a])
                kb = F.element_at(col, pos[attr][b])
                both = ka.isNotNull() & kb.isNotNull()
                agree = both & (ka == kb)
            checks.append(
                F.struct(
                    F.lit(pair).alias("source_pair"),
                    F.lit(attr).alias("attribute"),
                    both.cast("long").alias("both"),
                    F.coalesce(agree, F.lit(False)).cast("long").alias("agree"),
                )
            )
    counted = r.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    pairs = [(f"{a}-{b}", attr, 0, 0) for a, b in ("FG", "FW", "GW") for attr in ("name", "category", "phone", "location")]
    return (
        counted.union(spark.createDataFrame(pairs, counted.schema))  # pairs that no entity has are there too
        .groupBy("source_pair", "attribute")
        .agg(F.sum("both").alias("both_keyed"), F.sum("agree").alias("agreeing"))
    )


def single_source_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records known to only one source, with that source."""
    r = _resolved(spark, data_dir).where(F.col("sources") == 1)
    source = (
        F.when(F.col("has_f"), F.lit("F")).when(F.col("has_g"), F.lit("G")).otherwise(F.lit("W"))
    )
    return r.select(source.alias("source"), "domain", "name", "score")


def entity_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked entities that may join two different companies under one domain.

    An entity backed by several sources whose names and phones both conflict
    (each defined by at least two sources, with no agreement) is a likely false
    link, such as two businesses sharing a site-builder domain; stewards review
    these before trusting the golden record.
    """
    r = _resolved(spark, data_dir)
    suspicious = (
        (F.col("sources") >= 2)
        & (F.col("name_defined") >= 2) & (F.col("name_similarity") == 0)
        & (F.col("phone_defined") >= 2) & (F.col("phone_similarity") == 0)
    )
    return rows_where(
        r,
        suspicious,
        [
            "domain",
            F.col("sources").cast("int").alias("sources"),
            F.filter("names", lambda v: v.isNotNull() & (v != "")).alias("names"),
            F.filter("phones", lambda v: v.isNotNull() & (v != "")).alias("phones"),
            "score",
        ],
    )


def source_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved country: golden records, how many each source backs, and single-source ones.

    Shows where a feed is thin (enrichment targets) and how much of a country
    rests on one source only.  One grouped aggregate over the resolved entities.
    """
    r = _resolved(spark, data_dir)
    return r.groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(F.col("has_f"), 1)).alias("with_f"),
        F.count(F.when(F.col("has_g"), 1)).alias("with_g"),
        F.count(F.when(F.col("has_w"), 1)).alias("with_w"),
        F.count(F.when(F.col("sources") == 1, 1)).alias("single_source"),
    )


def golden_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records by resolved country: count, mean and best score, phones known."""
    return _golden(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("phone") != "", 1)).alias("with_phone"),
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many golden records have each score."""
    return _golden(spark, data_dir).groupBy("score").agg(F.count(F.lit(1)).alias("companies"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile score per country.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries across partitions, so a huge country never gathers its rows.
    The accuracy 10000 bounds the rank error by 0.01% of the group size.
    """
    return _golden(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.percentile_approx("score", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("score", 0.9, 10000).cast("int").alias("p90"),
    )


def empty_key_name_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose names agree only because every word was stripped away.

    The agreeing name group's key is the set holding only the empty piece,
    as for wholly non-Latin or empty names.
    """
    r = _resolved(spark, data_dir)
    empty = F.array(F.lit(""))
    agreeing_empty = (F.col("name_similarity") >= 2) & (
        F.size(F.filter("_name_keys", lambda k: k == empty)) == F.col("name_similarity")
    )
    names = F.filter(
        F.transform(
            F.arrays_zip(F.col("names").alias("n"), F.col("_name_keys").alias("k")),
            lambda z: F.when(z.k == empty, z.n),
        ),
        lambda x: x.isNotNull(),
    )
    return rows_where(r, agreeing_empty, ["domain", names.alias("names"), "name"])


def name_variants_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different spellings of the name for entities backed by several sources."""
    r = _resolved(spark, data_dir).where(F.col("sources") >= 2)
    return r.select(
        "domain",
        F.array_sort(F.array_distinct(F.filter("names", lambda v: v.isNotNull() & (v != "")))).alias(
            "names"
        ),
        F.size(F.array_distinct(F.filter("_name_keys", lambda k: k.isNotNull()))).cast("int").alias(
            "distinct_keys"
        ),
    )


def phone_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of golden-record domains connected by a shared phone number.

    Golden records are fused once and cut from their lineage (a reliable
    checkpoint); nodes and phone memberships both read that copy.
    """
    from linkfuse.operators.clusters import connected_components

    keyed = cut_lineage(_golden(spark, data_dir).select("domain", phone_key("phone").alias("phone_key")))
    links = keyed.where(F.length("phone_key") >= 7)
    return connected_components(keyed.select("domain"), links, "domain", "phone_key")


# --- reference SQL (DuckDB, over views named like the feed tables) -------------

# Resolved entities, written relationally: joins, unnested candidates, GROUP BY votes.
ENTITY_RESOLUTION_SQL = (Path(__file__).parent / "entity_resolution.sql").read_text()

GOLDEN_RECORDS_SQL = f"""
SELECT domain, category, country, region, phone, name, score FROM ({ENTITY_RESOLUTION_SQL})
ORDER BY score DESC, domain, category, country, region, phone, name
"""

BEST_NAME_SQL = f"SELECT domain, name, sources FROM ({ENTITY_RESOLUTION_SQL})"

MERGE_NAME_SQL = (
    f"SELECT domain, name, name_defined AS defined, name_similarity AS similarity FROM ({ENTITY_RESOLUTION_SQL})"
)

MERGE_CATEGORY_SQL = f"""
SELECT domain, category, category_defined AS defined, category_similarity AS similarity
FROM ({ENTITY_RESOLUTION_SQL})
"""

MERGE_PHONE_SQL = (
    f"SELECT domain, phone, phone_defined AS defined, phone_similarity AS similarity FROM ({ENTITY_RESOLUTION_SQL})"
)

MERGE_LOCATION_SQL = f"""
SELECT domain, country, region, location_defined AS defined, location_similarity AS similarity
FROM ({ENTITY_RESOLUTION_SQL})
"""

SCORE_BREAKDOWN_SQL = f"""
SELECT domain, sources, name_defined, name_similarity, category_defined, category_similarity,
       phone_defined, phone_similarity, location_defined, location_similarity, score
FROM ({ENTITY_RESOLUTION_SQL})
"""

ENTITY_PRESENCE_SQL = f"""
SELECT has_f, has_g, has_w, count(*) AS entities FROM ({ENTITY_RESOLUTION_SQL}) GROUP BY ALL
"""

SINGLE_SOURCE_SQL = f"""
SELECT CASE WHEN has_f THEN 'F' WHEN has_g THEN 'G' ELSE 'W' END AS source, domain, name, score
FROM ({ENTITY_RESOLUTION_SQL}) WHERE sources = 1
"""

SCORE_DISTRIBUTION_SQL = f"SELECT score, count(*) AS companies FROM ({ENTITY_RESOLUTION_SQL}) GROUP BY score"

GOLDEN_SUMMARY_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS companies, avg(score) AS mean_score, max(score) AS max_score,
       count(*) FILTER (WHERE phone <> '') AS with_phone
FROM ({ENTITY_RESOLUTION_SQL}) GROUP BY country
"""

SOURCE_COVERAGE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS companies,
       count(*) FILTER (WHERE has_f) AS with_f,
       count(*) FILTER (WHERE has_g) AS with_g,
       count(*) FILTER (WHERE has_w) AS with_w,
       count(*) FILTER (WHERE sources = 1) AS single_source
FROM ({ENTITY_RESOLUTION_SQL}) GROUP BY country
"""

ENTITY_SPLIT_CANDIDATES_SQL = f"""
SELECT domain, sources, defined_names AS names, defined_phones AS phones, score
FROM ({ENTITY_RESOLUTION_SQL})
WHERE sources >= 2 AND name_defined >= 2 AND name_similarity = 0 AND phone_defined >= 2 AND phone_similarity = 0
"""

TOP_COMPANIES_PER_COUNTRY_SQL = f"""
SELECT country, rank, domain, name, phone, category, region, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country
                   ORDER BY score DESC, domain, category, region, phone, name) AS INTEGER) AS rank
    FROM ({ENTITY_RESOLUTION_SQL}) WHERE country <> ''
) WHERE rank <= 10
"""
