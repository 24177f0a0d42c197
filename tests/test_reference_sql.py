"""Every query against its reference SQL, run in DuckDB over the same tables.

Run on the smallest scale and on the odd copy of the tables, which holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, duckdb_for, spark_rows
from tradelake.operators import analysis_sql, dimensions_sql, facets_sql, facts_sql, profiling_sql, quality_sql, search_sql
from tradelake.plans import jobs

CASES = {
    "build_trade": facts_sql.BUILD_TRADE_SQL,
    "merchandise_trade": facts_sql.MERCHANDISE_TRADE_SQL,
    "services_trade": facts_sql.SERVICES_TRADE_SQL,
    "trade_series": facts_sql.TRADE_SERIES_SQL,
    "project_merchandise": facts_sql.PROJECT_MERCHANDISE_SQL,
    "project_services": facts_sql.PROJECT_SERVICES_SQL,
    "filter_service_slices": facts_sql.FILTER_SERVICE_SLICES_SQL,
    "load_warehouse_quarantine": facts_sql.LOAD_WAREHOUSE_QUARANTINE_SQL,
    "write_clustered_trade": facts_sql.BUILD_TRADE_SQL,
    "build_economies": dimensions_sql.BUILD_ECONOMIES_SQL,
    "build_indicators": dimensions_sql.BUILD_INDICATORS_SQL,
    "build_products": dimensions_sql.BUILD_PRODUCTS_SQL,
    "project_economy_roles": dimensions_sql.PROJECT_ECONOMY_ROLES_SQL,
    "dedup_economies_by_role": dimensions_sql.DEDUP_ECONOMIES_BY_ROLE_SQL,
    "merge_economy_roles": dimensions_sql.MERGE_ECONOMY_ROLES_SQL,
    "flag_region_group": dimensions_sql.FLAG_REGION_GROUP_SQL,
    "economy_directory": dimensions_sql.ECONOMY_DIRECTORY_SQL,
    "distinct_indicators": dimensions_sql.DISTINCT_INDICATORS_SQL,
    "distinct_products": dimensions_sql.DISTINCT_PRODUCTS_SQL,
    "list_reporters": dimensions_sql.LIST_REPORTERS_SQL,
    "list_partners": dimensions_sql.LIST_PARTNERS_SQL,
    "list_products": dimensions_sql.LIST_PRODUCTS_SQL,
    "catalog_economies": dimensions_sql.CATALOG_ECONOMIES_SQL,
    "catalog_indicators": dimensions_sql.CATALOG_INDICATORS_SQL,
    "catalog_products": dimensions_sql.CATALOG_PRODUCTS_SQL,
    "filter_economy_type": dimensions_sql.FILTER_ECONOMY_TYPE_SQL,
    "scan_table": dimensions_sql.BUILD_ECONOMIES_SQL,
    "partners_of": facets_sql.PARTNERS_OF_SQL,
    "indicators_of": facets_sql.INDICATORS_OF_SQL,
    "products_of": facets_sql.PRODUCTS_OF_SQL,
    "products_of_indicator": facets_sql.PRODUCTS_OF_INDICATOR_SQL,
    "reporters_of": facets_sql.REPORTERS_OF_SQL,
    "facet_refresh": facets_sql.FACET_REFRESH_SQL,
    "year_bounds": facets_sql.YEAR_BOUNDS_SQL,
    "year_options": facets_sql.YEAR_OPTIONS_SQL,
    "fact_row_count": facets_sql.FACT_ROW_COUNT_SQL,
    "series_gaps": facets_sql.SERIES_GAPS_SQL,
    "reporters_by_type": facets_sql.REPORTERS_BY_TYPE_SQL,
    "lookup_labels": facets_sql.LOOKUP_LABELS_SQL,
    "comparative_advantage": analysis_sql.COMPARATIVE_ADVANTAGE_SQL,
    "supply_dependence": analysis_sql.SUPPLY_DEPENDENCE_SQL,
    "trend_growth": analysis_sql.TREND_GROWTH_SQL,
    "find_suspect_values": analysis_sql.FIND_SUSPECT_VALUES_SQL,
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_foreign_keys": quality_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_domains": quality_sql.CHECK_DOMAINS_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "load_warehouse": quality_sql.LOAD_WAREHOUSE_SQL,
    "cardinality_profile": profiling_sql.CARDINALITY_PROFILE_SQL,
    "iso_code_domain": profiling_sql.ISO_CODE_DOMAIN_SQL,
    "bilateral_total_pairs": profiling_sql.BILATERAL_TOTAL_PAIRS_SQL,
    "economy_code_count": profiling_sql.ECONOMY_CODE_COUNT_SQL,
    "partners_never_reporting": profiling_sql.PARTNERS_NEVER_REPORTING_SQL,
    "service_only_reporters": profiling_sql.SERVICE_ONLY_REPORTERS_SQL,
    "unknown_reporter_codes": profiling_sql.UNKNOWN_REPORTER_CODES_SQL,
    "feed_reconciliation_report": profiling_sql.FEED_RECONCILIATION_REPORT_SQL,
    "normalize_codes": profiling_sql.NORMALIZE_CODES_SQL,
    "parse_values": profiling_sql.PARSE_VALUES_SQL,
    "find_value_outliers": profiling_sql.FIND_VALUE_OUTLIERS_SQL,
    "retype_columns": profiling_sql.RETYPE_COLUMNS_SQL,
    "scan_merchandise": profiling_sql.SCAN_MERCHANDISE_SQL,
    "scan_services": profiling_sql.SCAN_SERVICES_SQL,
    "tokenize_requests": search_sql.TOKENIZE_REQUESTS_SQL,
    "match_economy": search_sql.MATCH_ECONOMY_SQL,
    "match_indicator": search_sql.MATCH_INDICATOR_SQL,
    "match_product": search_sql.MATCH_PRODUCT_SQL,
    "resolve_requests": search_sql.RESOLVE_REQUESTS_SQL,
    "request_year_range": search_sql.REQUEST_YEAR_RANGE_SQL,
    "complete_requests": search_sql.COMPLETE_REQUESTS_SQL,
    "search_batch": search_sql.SEARCH_BATCH_SQL,
    "search_stored_warehouse": search_sql.SEARCH_STORED_WAREHOUSE_SQL,
    "search_batch_json": search_sql.SEARCH_BATCH_JSON_SQL,
    "stream_search_requests": search_sql.SEARCH_BATCH_SQL,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_folder, odd_folder):
    return small_folder if request.param == "small" else odd_folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(duckdb_for(folder), CASES[name])
    problem = diff(got, want)
    assert not problem, f"{name} on {folder}:\n{problem}"
