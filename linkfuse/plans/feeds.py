"""Feed-quality reports: key validity, key frequency, normalised keys, profiles.

Every public function taking ``(spark, data_dir)`` reads the feed tables
stored as Parquet under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.functions.keys import (
    category_key,
    category_tokens,
    location_key,
    name_key,
    phone_key,
    phone_shape,
)
from linkfuse.operators import profile as prof
from linkfuse.operators.linkage import website_name
from linkfuse.operators.validate import (
    domain_rejects as _domain_rejects,
    domain_validity_summary as _domain_validity_summary,
    key_frequency,
    repeated_keys,
    split_by_key_frequency,
    valid_rows,
)
from linkfuse.sources.feeds import FEEDS, PLACES, SOCIAL, WEBSITE, FeedSpec, read_feed_table


def _feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    return read_feed_table(spark, f"{data_dir}/{spec.table}.parquet", spec)


def _all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.code: _feed(spark, data_dir, spec) for spec in FEEDS}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- validity -----------------------------------------------------------------


def valid_social_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social-page rows whose domain is valid, unchanged."""
    return valid_rows(_feed(spark, data_dir, SOCIAL), SOCIAL.key)


def valid_places_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-listing rows whose domain is valid, unchanged."""
    return valid_rows(_feed(spark, data_dir, PLACES), PLACES.key)


def valid_website_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website rows whose root domain is valid, unchanged."""
    return valid_rows(_feed(spark, data_dir, WEBSITE), WEBSITE.key)


def domain_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key values each feed rejects, with how many rows carry each."""
    return _domain_rejects(_all_feeds(spark, data_dir))


def domain_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: null, invalid and valid keys, and distinct valid keys."""
    return _domain_validity_summary(_all_feeds(spark, data_dir))


# --- key frequency ------------------------------------------------------------


def places_domain_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid map-listing rows share each domain."""
    return key_frequency(valid_places_rows(spark, data_dir), PLACES.key)


def places_unique_domain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid map listings whose domain occurs exactly once; these may link."""
    unique, _ = split_by_key_frequency(valid_places_rows(spark, data_dir), PLACES.key)
    return unique.select(*PLACES.columns)


def places_shared_domain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid map listings whose domain repeats; they are kept apart from linking."""
    _, shared = split_by_key_frequency(valid_places_rows(spark, data_dir), PLACES.key)
    return shared.select(*PLACES.columns)


def feed_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid social-page and website keys carried by more than one row."""
    return repeated_keys(_feed(spark, data_dir, SOCIAL), SOCIAL).unionByName(
        repeated_keys(_feed(spark, data_dir, WEBSITE), WEBSITE)
    )


def platform_domains(spark: SparkSession, data_dir: str, min_names: int = 3) -> DataFrame:
    """Shared listing domains whose rows carry at least ``min_names`` distinct name keys.

    Such a domain hosts many unrelated listings (a platform) rather than one
    company's branches.  Distinct keys are counted with a two-level aggregate
    (domain, key) then domain, so a hot platform domain is pre-aggregated.
    """
    shared = places_shared_domain_rows(spark, data_dir)
    keyed = shared.select("domain", name_key("name").alias("key"))
    per_key = keyed.groupBy("domain", "key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("domain")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.when(F.size("key") > 0, 1)).alias("distinct_names"),
        )
        .where(F.col("distinct_names") >= min_names)
    )


def hot_places_domains_approx(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Map-listing domains carrying about ``min_share`` or more of all rows.

    A sketch of frequent items, of a size that depends on ``min_share`` alone,
    finds the candidates, so the many rare domains are never shuffled.  The
    candidates are then counted exactly; the cut at three quarters of
    ``min_share`` returns every domain at ``min_share`` and none below half of it.
    """
    places = _feed(spark, data_dir, PLACES).select("domain")
    total = places.select(F.count(F.lit(1))).scalar()
    frequent = places.dropna().freqItems(["domain"], min_share / 4).select(F.explode("domain_freqItems").alias("domain"))
    counts = places.join(F.broadcast(frequent), "domain").groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("domain", (F.col("n") / total).alias("share")).where(
        F.col("share") >= min_share * 0.75
    )


# --- normalised keys ----------------------------------------------------------


def _name_values(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feed(spark, data_dir, SOCIAL).select("name")
    g = _feed(spark, data_dir, PLACES).select("name")
    w = _feed(spark, data_dir, WEBSITE).select(
        website_name(F.col("legal_name"), F.col("site_name")).alias("name")
    )
    return _union([f, g, w]).where(F.col("name").isNotNull())


def company_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name candidate and its word-set key."""
    return _name_values(spark, data_dir).distinct().select("name", name_key("name").alias("name_key"))


def _category_values(spark: SparkSession, data_dir: str, with_source: bool = False) -> DataFrame:
    parts = [
        _feed(spark, data_dir, SOCIAL).select(F.lit("F").alias("source"), F.col("categories").alias("category")),
        _feed(spark, data_dir, PLACES).select(F.lit("G").alias("source"), F.col("category")),
        _feed(spark, data_dir, WEBSITE).select(F.lit("W").alias("source"), F.col("s_category").alias("category")),
    ]
    out = _union(parts).where(F.col("category").isNotNull())
    return out if with_source else out.select("category")


def category_key_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct category value, its tokens and their comparison keys."""
    values = _category_values(spark, data_dir).distinct()
    tokens = values.select("category", category_tokens("category").alias("tokens"))
    return tokens.select(
        "category", "tokens", F.transform("tokens", lambda t: category_key(t)).alias("token_keys")
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank token key: occurrences, sources using it and raw spellings."""
    values = _category_values(spark, data_dir, with_source=True)
    # Pre-aggregate identical (source, value) pairs before exploding tokens.
    per_value = values.groupBy("source", "category").agg(F.count(F.lit(1)).alias("n"))
    toks = per_value.select(
        "source", "n", F.explode(category_tokens("category")).alias("token")
    ).withColumn("key", category_key("token")).where(F.col("key") != "")
    per_variant = toks.groupBy("key", "token", "source").agg(F.sum("n").alias("n"))
    return per_variant.groupBy(F.col("key").alias("category_key")).agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("token").alias("variants"),
    )


def _phone_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(
        [
            _feed(spark, data_dir, SOCIAL).select(F.lit("F").alias("source"), "phone"),
            _feed(spark, data_dir, PLACES).select(F.lit("G").alias("source"), "phone"),
            _feed(spark, data_dir, WEBSITE).select(F.lit("W").alias("source"), "phone"),
        ]
    )


def phone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct phone value and its digit key."""
    values = _phone_values(spark, data_dir).where(F.col("phone").isNotNull()).select("phone").distinct()
    return values.select("phone", phone_key("phone").alias("phone_key"))


def phone_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone formats per feed: each value's shape with digits masked, and its rows."""
    return (
        _phone_values(spark, data_dir)
        .select("source", phone_shape("phone").alias("shape"))
        .groupBy("source", "shape")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _location_values(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        _feed(spark, data_dir, SOCIAL).select(
            F.lit("F").alias("source"), F.col("country_name").alias("country"), F.col("region_name").alias("region")
        ),
        _feed(spark, data_dir, PLACES).select(
            F.lit("G").alias("source"), F.col("country_name").alias("country"), F.col("region_name").alias("region")
        ),
        _feed(spark, data_dir, WEBSITE).select(
            F.lit("W").alias("source"), F.col("main_country").alias("country"), F.col("main_region").alias("region")
        ),
    ]
    return _union(parts).where(F.col("country").isNotNull() & F.col("region").isNotNull())


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (country, region) pair and its country key."""
    pairs = _location_values(spark, data_dir).select("country", "region").distinct()
    return pairs.select("country", "region", location_key("country").alias("location_key"))


def country_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised country and region spellings with row counts per feed."""
    pairs = _location_values(spark, data_dir).select(
        "source",
        location_key("country").alias("country_key"),
        location_key("region").alias("region_key"),
    )
    return pairs.groupBy("country_key", "region_key").agg(
        F.count(F.when(F.col("source") == "F", 1)).alias("f_rows"),
        F.count(F.when(F.col("source") == "G", 1)).alias("g_rows"),
        F.count(F.when(F.col("source") == "W", 1)).alias("w_rows"),
    )


# --- repeats and profiles -----------------------------------------------------


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each feed."""
    return _union(
        [
            prof.row_repeats(_feed(spark, data_dir, spec)).select(F.lit(spec.code).alias("source"), "*")
            for spec in FEEDS
        ]
    )


def distinct_places_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map listings with exact repeated rows removed."""
    return _feed(spark, data_dir, PLACES).distinct()


def profile_any_table(
    spark: SparkSession, data_dir: str,
    tables: tuple[str, ...] = ("customer", "orders", "lineitem", "events", "embeddings", "feed_updates"),
) -> DataFrame:
    """Every column of the given tables, whatever their types: counts, distinct values, spread and extremes."""
    return _union([
        prof.profile_typed_columns(spark.read.parquet(f"{data_dir}/{table}.parquet")).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    ])


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every declared column of the three raw feeds."""
    return _union(
        [
            prof.profile_columns(_feed(spark, data_dir, spec)).select(F.lit(spec.code).alias("source"), "*")
            for spec in FEEDS
        ]
    ).select(
        "source", "column_name", "rows", "non_null", "distinct_values",
        "min_value", "max_value", "mean", "stddev",
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimates of the distinct values of every feed column."""
    return _union(
        [
            prof.profile_distinct_approx(_feed(spark, data_dir, spec)).select(
                F.lit(spec.code).alias("source"), "*"
            )
            for spec in FEEDS
        ]
    )


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty map-listing rows as they are stored."""
    return prof.preview(_feed(spark, data_dir, PLACES), 20)


# --- reference SQL (DuckDB, over views named like the feed tables) -------------

# DuckDB predicate for a valid link key (whole-value match of the domain grammar).
_VALID = "({c} IS NOT NULL AND regexp_full_match({c}, '" + r"(?:(?:(?:xn--|_)[a-z0-9-]{{0,61}}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{{0,60}}[a-z0-9])?)\.)*(?:xn--)?(?:[a-z0-9][a-z0-9-]{{0,60}}|[a-z0-9-]{{1,30}}\.[a-z]{{2,}})" + "'))"

# Java-style trim: strip leading and trailing characters up to U+0020.
_JTRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_KEYS = f"""
SELECT 'F' AS source, domain FROM social_profiles
UNION ALL SELECT 'G', domain FROM place_listings
UNION ALL SELECT 'W', root_domain FROM site_profiles
"""

VALID_SOCIAL_ROWS_SQL = f"SELECT * FROM social_profiles WHERE {_VALID.format(c='domain')}"
VALID_PLACES_ROWS_SQL = f"SELECT * FROM place_listings WHERE {_VALID.format(c='domain')}"
VALID_WEBSITE_ROWS_SQL = f"SELECT * FROM site_profiles WHERE {_VALID.format(c='root_domain')}"

DOMAIN_REJECTS_SQL = f"""
SELECT source, domain, count(*) AS rejected_rows FROM ({_KEYS})
WHERE NOT coalesce({_VALID.format(c='domain')}, false) GROUP BY source, domain
"""

DOMAIN_VALIDITY_SUMMARY_SQL = f"""
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE domain IS NULL) AS null_keys,
       count(*) FILTER (WHERE domain IS NOT NULL AND NOT {_VALID.format(c='domain')}) AS invalid_keys,
       count(*) FILTER (WHERE {_VALID.format(c='domain')}) AS valid_rows,
       count(DISTINCT domain) FILTER (WHERE {_VALID.format(c='domain')}) AS distinct_valid_keys
FROM ({_KEYS}) GROUP BY source
"""

PLACES_DOMAIN_FREQUENCY_SQL = f"SELECT domain, count(*) AS rows FROM ({VALID_PLACES_ROWS_SQL}) GROUP BY domain"

PLACES_UNIQUE_DOMAIN_ROWS_SQL = f"""
SELECT v.* FROM ({VALID_PLACES_ROWS_SQL}) v
JOIN ({PLACES_DOMAIN_FREQUENCY_SQL}) c USING (domain) WHERE c.rows = 1
"""

PLACES_SHARED_DOMAIN_ROWS_SQL = f"""
SELECT v.* FROM ({VALID_PLACES_ROWS_SQL}) v
JOIN ({PLACES_DOMAIN_FREQUENCY_SQL}) c USING (domain) WHERE c.rows > 1
"""

FEED_KEY_UNIQUENESS_SQL = f"""
SELECT 'F' AS source, domain, count(*) AS rows FROM ({VALID_SOCIAL_ROWS_SQL}) GROUP BY domain HAVING count(*) > 1
UNION ALL
SELECT 'W', root_domain, count(*) FROM ({VALID_WEBSITE_ROWS_SQL}) GROUP BY root_domain HAVING count(*) > 1
"""

_NAMES = """
SELECT name FROM social_profiles
UNION ALL SELECT name FROM place_listings
UNION ALL SELECT CASE WHEN legal_name IS NOT NULL AND legal_name <> '' THEN legal_name ELSE site_name END
FROM site_profiles
"""

# DuckDB form of the name key: pieces at single spaces, ASCII word characters,
# lower case, stop words dropped, as a sorted set.
_NAME_KEY = """list_sort(list_distinct(list_filter(
    list_transform(
        CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim({x}, ' '), ' ') END,
        lambda p: lower(regexp_replace(p, '[^A-Za-z0-9_]', '', 'g'))),
    lambda p: p NOT IN ('ltd', 'limited', 'and', 'inc', 'incorporation', 'company', 'co', 'gmbh'))))"""

COMPANY_NAME_KEYS_SQL = f"""
SELECT name, {_NAME_KEY.format(x="name")} AS name_key
FROM (SELECT DISTINCT name FROM ({_NAMES}) WHERE name IS NOT NULL)
"""

PLATFORM_DOMAINS_SQL = f"""
WITH keyed AS (
    SELECT domain, CASE WHEN name IS NULL THEN NULL ELSE {_NAME_KEY.format(x="name")} END AS k
    FROM ({PLACES_SHARED_DOMAIN_ROWS_SQL})
)
SELECT domain, count(*) AS rows, count(DISTINCT k) FILTER (WHERE len(k) > 0) AS distinct_names
FROM keyed GROUP BY domain
HAVING count(DISTINCT k) FILTER (WHERE len(k) > 0) >= 3
"""

_CATEGORIES = """
SELECT 'F' AS source, categories AS category FROM social_profiles
UNION ALL SELECT 'G', category FROM place_listings
UNION ALL SELECT 'W', s_category FROM site_profiles
"""

# Tokens with positions: split at '|', trailing empty pieces dropped, first copy kept.
_CATEGORY_TOKENS = f"""
WITH v AS (SELECT DISTINCT category FROM ({_CATEGORIES}) WHERE category IS NOT NULL),
s AS (
    SELECT category, CASE WHEN category = '' THEN [''] WHEN rtrim(category, '|') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(category, '|'), '|') END AS pieces
    FROM v
),
t AS (SELECT category, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS i FROM s),
firsts AS (SELECT category, token, min(i) AS i FROM t GROUP BY category, token)
SELECT category, token, i, {_JTRIM.format(x='lower(token)')} AS token_key FROM firsts
"""

CATEGORY_KEY_TOKENS_SQL = f"""
WITH tk AS ({_CATEGORY_TOKENS}),
v AS (SELECT DISTINCT category FROM ({_CATEGORIES}) WHERE category IS NOT NULL)
SELECT v.category,
       coalesce(list(tk.token ORDER BY tk.i) FILTER (WHERE tk.token IS NOT NULL), []::VARCHAR[]) AS tokens,
       coalesce(list(tk.token_key ORDER BY tk.i) FILTER (WHERE tk.token IS NOT NULL), []::VARCHAR[]) AS token_keys
FROM v LEFT JOIN tk USING (category) GROUP BY v.category
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH tk AS ({_CATEGORY_TOKENS}),
occ AS (SELECT c.source, tk.token, tk.token_key FROM ({_CATEGORIES}) c JOIN tk USING (category))
SELECT token_key AS category_key, count(*) AS occurrences, list_sort(list_distinct(list(source))) AS sources,
       count(DISTINCT token) AS variants
FROM occ WHERE token_key <> '' GROUP BY token_key
"""

_PHONES = """
SELECT 'F' AS source, phone FROM social_profiles
UNION ALL SELECT 'G', phone FROM place_listings
UNION ALL SELECT 'W', phone FROM site_profiles
"""

PHONE_KEYS_SQL = f"""
SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
FROM (SELECT DISTINCT phone FROM ({_PHONES}) WHERE phone IS NOT NULL)
"""

PHONE_FORMAT_PROFILE_SQL = f"""
SELECT source, regexp_replace(phone, '[0-9]', '9', 'g') AS shape, count(*) AS rows FROM ({_PHONES}) GROUP BY ALL
"""

_LOCATIONS = """
SELECT 'F' AS source, country_name AS country, region_name AS region FROM social_profiles
UNION ALL SELECT 'G', country_name, region_name FROM place_listings
UNION ALL SELECT 'W', main_country, main_region FROM site_profiles
"""

LOCATION_KEYS_SQL = f"""
SELECT country, region, {_JTRIM.format(x='lower(country)')} AS location_key
FROM (SELECT DISTINCT country, region FROM ({_LOCATIONS}) WHERE country IS NOT NULL AND region IS NOT NULL)
"""

COUNTRY_REGION_PAIRS_SQL = f"""
SELECT {_JTRIM.format(x='lower(country)')} AS country_key, {_JTRIM.format(x='lower(region)')} AS region_key,
       count(*) FILTER (WHERE source = 'F') AS f_rows,
       count(*) FILTER (WHERE source = 'G') AS g_rows,
       count(*) FILTER (WHERE source = 'W') AS w_rows
FROM ({_LOCATIONS}) WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY ALL
"""


def _repeats_sql(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS extra_copies
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
"""


DUPLICATE_FEED_ROWS_SQL = " UNION ALL ".join(
    _repeats_sql(s, t) for s, t in (("F", "social_profiles"), ("G", "place_listings"), ("W", "site_profiles"))
)

DISTINCT_PLACES_ROWS_SQL = "SELECT DISTINCT * FROM place_listings"
