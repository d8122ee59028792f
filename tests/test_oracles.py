"""Each query against its DuckDB reference SQL, on small, mid-size and odd data."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over, spark_rows, sql_rows
from conftest import data_root
from linkfuse.plans import feeds, fusion, updates

CASES = [
    ("fuse_companies", fusion.fuse_companies, fusion.GOLDEN_RECORDS_SQL, True),
    ("best_name_per_domain", fusion.best_name_per_domain, fusion.BEST_NAME_SQL, False),
    ("merge_name", fusion.merge_name, fusion.MERGE_NAME_SQL, False),
    ("merge_category", fusion.merge_category, fusion.MERGE_CATEGORY_SQL, False),
    ("merge_phone", fusion.merge_phone, fusion.MERGE_PHONE_SQL, False),
    ("merge_location", fusion.merge_location, fusion.MERGE_LOCATION_SQL, False),
    ("score_breakdown", fusion.score_breakdown, fusion.SCORE_BREAKDOWN_SQL, False),
    ("entity_presence_counts", fusion.entity_presence_counts, fusion.ENTITY_PRESENCE_SQL, False),
    ("single_source_companies", fusion.single_source_companies, fusion.SINGLE_SOURCE_SQL, False),
    ("score_distribution", fusion.score_distribution, fusion.SCORE_DISTRIBUTION_SQL, False),
    ("golden_summary_by_country", fusion.golden_summary_by_country, fusion.GOLDEN_SUMMARY_BY_COUNTRY_SQL, False),
    ("top_companies_per_country", fusion.top_companies_per_country, fusion.TOP_COMPANIES_PER_COUNTRY_SQL, False),
    ("source_coverage_by_country", fusion.source_coverage_by_country, fusion.SOURCE_COVERAGE_BY_COUNTRY_SQL, False),
    ("entity_split_candidates", fusion.entity_split_candidates, fusion.ENTITY_SPLIT_CANDIDATES_SQL, False),
    ("valid_social_rows", feeds.valid_social_rows, feeds.VALID_SOCIAL_ROWS_SQL, False),
    ("valid_places_rows", feeds.valid_places_rows, feeds.VALID_PLACES_ROWS_SQL, False),
    ("valid_website_rows", feeds.valid_website_rows, feeds.VALID_WEBSITE_ROWS_SQL, False),
    ("domain_rejects", feeds.domain_rejects, feeds.DOMAIN_REJECTS_SQL, False),
    ("domain_validity_summary", feeds.domain_validity_summary, feeds.DOMAIN_VALIDITY_SUMMARY_SQL, False),
    ("places_domain_frequency", feeds.places_domain_frequency, feeds.PLACES_DOMAIN_FREQUENCY_SQL, False),
    ("places_unique_domain_rows", feeds.places_unique_domain_rows, feeds.PLACES_UNIQUE_DOMAIN_ROWS_SQL, False),
    ("places_shared_domain_rows", feeds.places_shared_domain_rows, feeds.PLACES_SHARED_DOMAIN_ROWS_SQL, False),
    ("feed_key_uniqueness", feeds.feed_key_uniqueness, feeds.FEED_KEY_UNIQUENESS_SQL, False),
    ("company_name_keys", feeds.company_name_keys, feeds.COMPANY_NAME_KEYS_SQL, False),
    ("platform_domains", feeds.platform_domains, feeds.PLATFORM_DOMAINS_SQL, False),
    ("category_key_tokens", feeds.category_key_tokens, feeds.CATEGORY_KEY_TOKENS_SQL, False),
    ("category_vocabulary", feeds.category_vocabulary, feeds.CATEGORY_VOCABULARY_SQL, False),
    ("phone_keys", feeds.phone_keys, feeds.PHONE_KEYS_SQL, False),
    ("phone_format_profile", feeds.phone_format_profile, feeds.PHONE_FORMAT_PROFILE_SQL, False),
    ("location_keys", feeds.location_keys, feeds.LOCATION_KEYS_SQL, False),
    ("country_region_pairs", feeds.country_region_pairs, feeds.COUNTRY_REGION_PAIRS_SQL, False),
    ("duplicate_feed_rows", feeds.duplicate_feed_rows, feeds.DUPLICATE_FEED_ROWS_SQL, False),
    ("distinct_places_rows", feeds.distinct_places_rows, feeds.DISTINCT_PLACES_ROWS_SQL, False),
    ("apply_feed_updates", updates.apply_feed_updates, updates.CURRENT_STATE_SQL, False),
    ("update_lateness", updates.update_lateness, updates.UPDATE_LATENESS_SQL, False),
    ("duplicate_update_deliveries", updates.duplicate_update_deliveries, updates.DUPLICATE_DELIVERIES_SQL, False),
    ("most_edited_domains", updates.most_edited_domains, updates.MOST_EDITED_SQL, True),
    ("update_volume_by_hour_batch", updates.update_volume_by_hour_batch, updates.HOURLY_VOLUME_SQL, False),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, query, sql, ordered):
    data_dir = data_root() / scale
    con = duckdb_over(str(data_dir))
    assert_same_rows(spark_rows(query(spark, str(data_dir))), sql_rows(con, sql), ordered=ordered)
