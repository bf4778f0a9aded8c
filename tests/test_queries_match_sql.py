"""Test each built-in query against an independent reference implementation in DuckDB SQL."""

import pytest

from farewatch.plans.collect import queries as collect
from farewatch.plans.collect import sql as collect_sql
from farewatch.plans.datasets import queries as datasets
from farewatch.plans.datasets import sql as datasets_sql
from farewatch.plans.extract import queries as extract
from farewatch.plans.extract import sql as extract_sql
from farewatch.plans.history import queries as history
from farewatch.plans.history import sql as history_sql
from farewatch.plans.ingest import queries as ingest
from farewatch.plans.ingest import sql as ingest_sql
from farewatch.plans.market import queries as market
from farewatch.plans.market import sql as market_sql
from farewatch.streaming import queries as live
from farewatch.streaming import sql as live_sql
from tests.support import assert_matches_sql, get_sample_tables_dir

SQL_BY_QUERY = {
    extract.capture_lines: extract_sql.CAPTURE_LINES,
    extract.tagged_lines: extract_sql.TAGGED_LINES,
    extract.paired_offers: extract_sql.PAIRED_OFFERS,
    extract.flight_headers: extract_sql.FLIGHT_HEADERS,
    extract.capture_errors: extract_sql.CAPTURE_ERRORS,
    extract.ranked_offers: extract_sql.RANKED_OFFERS,
    extract.rejected_offers: extract_sql.REJECTED_OFFERS,
    extract.capture_outcomes: extract_sql.CAPTURE_OUTCOMES,
    extract.repeated_captures: extract_sql.REPEATED_CAPTURES,
    extract.unlisted_seller_candidates: extract_sql.UNLISTED_SELLER_CANDIDATES,
    extract.suggested_sellers: extract_sql.SUGGESTED_SELLERS,
    collect.collect_new_uploads: collect_sql.FETCH_LIST,
    collect.pull_metrics: collect_sql.DAILY_PULL_METRICS,
    collect.upload_to_ingest_lag: collect_sql.INGEST_LAG,
    ingest.pending_captures: ingest_sql.PENDING_CAPTURES,
    ingest.upsert_file_ledger: ingest_sql.UPSERTED_LEDGER,
    ingest.ingest_cycle: ingest_sql.OFFERS_AFTER_RUN,
    ingest.ingest_cycle_error_log: ingest_sql.ERRORS_AFTER_RUN,
    ingest.ingest_delta_snapshot: ingest_sql.DELTA_SNAPSHOT,
    ingest.ingest_backlog_in_batches: ingest_sql.BACKLOG_RUN_TOTALS,
    ingest.error_log_after_backlog: ingest_sql.ERRORS_AFTER_BACKLOG,
    ingest.backfill_new_sellers: ingest_sql.BACKFILLED_OFFERS,
    ingest.collect_extract_publish: ingest_sql.OFFERS_OF_NEW_UPLOADS,
    ingest.append_reports_to_history: ingest_sql.SHEET_OFFERS,
    ingest.flag_errors_with_offers: ingest_sql.FLAGGED_ERRORS,
    ingest.publish_offers: ingest_sql.PUBLISHED_OFFERS,
    ingest.export_run_report: ingest_sql.REPORTED_OFFERS,
    datasets.file_catalog: datasets_sql.FILE_CATALOG,
    datasets.sync_data_mirror: datasets_sql.MIRROR_PLAN,
    datasets.infer_column_types: datasets_sql.COLUMN_TYPES,
    datasets.promote_text_columns: datasets_sql.CONVERTED_CELLS,
    history.dedupe_keep_last: history_sql.LAST_ROW_PER_FILE_AND_SELLER,
    history.stable_sort_offers: history_sql.SORTED_OFFERS,
    history.replace_reprocessed_files: history_sql.CURRENT_OFFERS,
    history.reextraction_diff: history_sql.REEXTRACTION_DIFF,
    history.category_totals: history_sql.TOTALS_BY_FILE,
    history.top_category_counts: history_sql.TOP_CATEGORY_COUNTS,
    history.top_category_sums: history_sql.TOP_CATEGORY_SUMS,
    history.history_quality_audit: history_sql.RUN_AUDIT,
    history.price_outliers: history_sql.PRICE_OUTLIERS,
    history.run_metrics: history_sql.RUN_METRICS,
    history.error_rate_by_route: history_sql.ERROR_RATE_BY_ROUTE,
    history.open_capture_failures: history_sql.OPEN_FAILURES,
    history.seller_presence_drift: history_sql.SELLER_PRESENCE_DRIFT,
    history.monitoring_gaps: history_sql.MONITORING_GAPS,
    market.best_offer_per_search: market_sql.BEST_OFFER_PER_SEARCH,
    market.seller_rank_share: market_sql.SELLER_RANK_SHARE,
    market.seller_head_to_head: market_sql.SELLER_HEAD_TO_HEAD,
    market.airline_vs_agencies: market_sql.AIRLINE_VS_AGENCIES,
    market.advance_purchase_curve: market_sql.ADVANCE_PURCHASE_CURVE,
    market.daily_route_fares: market_sql.DAILY_ROUTE_FARES,
    market.fare_periods: market_sql.FARE_PERIODS,
    market.price_leadership: market_sql.PRICE_LEADERSHIP,
    market.fare_rollup: market_sql.FARE_ROLLUP,
    market.cheapest_round_trips: market_sql.CHEAPEST_ROUND_TRIPS,
    live.stream_store_error_flags: live_sql.ERROR_FLAGS_AFTER_RUN,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query):
    tables_dir = get_sample_tables_dir("sf0.001")
    assert_matches_sql(query(spark, tables_dir), SQL_BY_QUERY[query], tables_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, odd_tables, as_if_large, query
):
    assert (
        assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
        > 0
    )
