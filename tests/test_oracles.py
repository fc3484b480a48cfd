"""Queries against DuckDB SQL that states the same result, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import activity, cdc, cube, journeys, orders, reports, search
from tests.compare import assert_same, duckdb_rows

CASES = [
    (activity.visit_funnel, activity.VISIT_FUNNEL_SQL),
    (reports.daily_report_revisions, reports.DAILY_REPORT_REVISIONS_SQL),
    (journeys.search_outcomes, journeys.SEARCH_OUTCOMES_SQL),
    (journeys.product_funnel, journeys.PRODUCT_FUNNEL_SQL),
    (journeys.products_bought_together, journeys.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (cube.sales_cube, cube.SALES_CUBE_SQL),
    (activity.daily_active_devices, activity.DAILY_ACTIVE_DEVICES_SQL),
    (activity.entry_page_counts, activity.ENTRY_PAGE_COUNTS_SQL),
    (activity.dau_total, activity.DAU_TOTAL_SQL),
    (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    (activity.new_devices, activity.NEW_DEVICES_SQL),
    (activity.device_first_seen, activity.DEVICE_FIRST_SEEN_SQL),
    (activity.dau_daily_series, activity.DAU_DAILY_SERIES_SQL),
    (activity.page_log_parse, activity.PAGE_LOG_PARSE_SQL),
    (activity.page_log_rejects, activity.PAGE_LOG_REJECTS_SQL),
    (activity.entry_pages, activity.ENTRY_PAGES_SQL),
    (activity.first_visits_by_arrival, activity.FIRST_VISITS_BY_ARRIVAL_SQL),
    (activity.dau_hourly_all_days, activity.DAU_HOURLY_ALL_DAYS_SQL),
    (activity.dau_vs_yesterday, activity.DAU_VS_YESTERDAY_SQL),
    (activity.dau_read_day, activity.DAU_READ_DAY_SQL),
    (activity.realtime_total, activity.REALTIME_TOTAL_SQL),
    (cdc.cdc_parse, cdc.CDC_PARSE_SQL),
    (cdc.cdc_rejects, cdc.CDC_REJECTS_SQL),
    (cdc.cdc_change_rows, cdc.CDC_CHANGE_ROWS_SQL),
    (cdc.cdc_route, cdc.CDC_ROUTE_SQL),
    (cdc.dim_change_rows, cdc.DIM_CHANGE_ROWS_SQL),
    (cdc.dim_user_current, cdc.DIM_USER_CURRENT_SQL),
    (cdc.dim_user_current_with_deletes, cdc.DIM_USER_CURRENT_WITH_DELETES_SQL),
    (cdc.cdc_table_counts, cdc.CDC_TABLE_COUNTS_SQL),
    (cdc.dim_rowkey, cdc.DIM_ROWKEY_SQL),
    (orders.order_headers, orders.ORDER_HEADERS_SQL),
    (orders.order_pairs_within_window, orders.ORDER_PAIRS_WITHIN_WINDOW_SQL),
    (orders.order_status_current, orders.ORDER_STATUS_CURRENT_SQL),
    (orders.order_lines, orders.ORDER_LINES_SQL),
    (orders.order_join_backfill, orders.ORDER_JOIN_BACKFILL_SQL),
    (orders.unmatched_lines, orders.UNMATCHED_LINES_SQL),
    (orders.order_match_states, orders.ORDER_MATCH_STATES_SQL),
    (cdc.dim_province_current, cdc.DIM_PROVINCE_CURRENT_SQL),
    (orders.user_age, orders.USER_AGE_SQL),
    (orders.order_enrich_user, orders.ORDER_ENRICH_USER_SQL),
    (orders.order_enrich_province, orders.ORDER_ENRICH_PROVINCE_SQL),
    (orders.order_wide_build, orders.ORDER_WIDE_BUILD_SQL),
    (orders.order_wide_day, orders.ORDER_WIDE_DAY_SQL),
    (orders.order_wide_dim_gaps, orders.ORDER_WIDE_DIM_GAPS_SQL),
    (search.keyword_match_any, search.KEYWORD_MATCH_ANY_SQL),
    (search.sale_detail, search.SALE_DETAIL_SQL),
    (search.shares_compat, search.SHARES_COMPAT_SQL),
    (search.keyword_match_all, search.KEYWORD_MATCH_ALL_SQL),
    (search.amount_by_age, search.AMOUNT_BY_AGE_SQL),
    (search.amount_by_gender, search.AMOUNT_BY_GENDER_SQL),
    (search.age_band_share, search.AGE_BAND_SHARE_SQL),
    (search.gender_share, search.GENDER_SHARE_SQL),
    (search.top_age_buckets, search.TOP_AGE_BUCKETS_SQL),
    (search.match_total, search.MATCH_TOTAL_SQL),
    (search.search_page, search.SEARCH_PAGE_SQL),
    (search.relevance_rank, search.RELEVANCE_RANK_SQL),
    (search.keyword_tokens, search.KEYWORD_TOKENS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(query(spark, odd), duckdb_rows(odd, sql))
