"""Test that every query with an exact, deterministic result matches its DuckDB reference SQL."""

import pytest

from tests.comparison import assert_matches_sql
from tillstream.queries import (
    bronze,
    bronze_sql,
    dashboard,
    dashboard_sql,
    gold,
    gold_sql,
    monitors,
    monitors_sql,
    pipelines,
    pipelines_sql,
    quality,
    quality_sql,
    revisions,
    revisions_sql,
    sales,
    sales_sql,
    silver,
    silver_sql,
)

REFERENCE_SQL = {
    bronze.bronze_ingest: bronze_sql.BRONZE_AS_TEXT,
    bronze.bronze_inferred_load: bronze_sql.INFERRED_COLUMNS,
    bronze.setup_declared_bronze: bronze_sql.BRONZE_WITH_DECLARED_TYPES,
    bronze.bronze_corrupt_lines: bronze_sql.CORRUPT_LINES,
    bronze.bronze_schema_evolution: bronze_sql.COLUMN_HISTORY,
    bronze.bronze_type_drift: bronze_sql.TYPE_MISMATCHES_BY_DAY,
    bronze.landing_schema_inference: bronze_sql.INFERRED_FIELD_TYPES,
    bronze.bronze_latest_ingested: bronze_sql.LATEST_ROWS,
    bronze.landing_feed_gaps: bronze_sql.FEED_GAPS,
    bronze.redelivered_files: bronze_sql.DUPLICATE_FILES,
    bronze.source_file_lineage: bronze_sql.FILE_LINEAGE,
    bronze.redelivery_file_groups: bronze_sql.LINKED_FILE_GROUPS,
    silver.silver_typed: silver_sql.TYPED_ROWS,
    silver.silver_orders: silver_sql.ACCEPTED_ORDERS,
    silver.silver_quarantine: silver_sql.QUARANTINED_ROWS,
    silver.declarative_silver_orders: silver_sql.ORDERS_MEETING_EXPECTATIONS,
    silver.declarative_expectation_metrics: silver_sql.EXPECTATION_COUNTS,
    silver.quarantine_repair_merge: silver_sql.REPAIRED_ORDERS,
    quality.bronze_column_profile: quality_sql.COLUMN_PROFILE,
    quality.silver_cast_failures: quality_sql.CAST_FAILURES,
    quality.quarantine_reason_summary: quality_sql.REASON_SUMMARY,
    quality.quarantine_resolution: quality_sql.REJECTION_RESOLUTIONS,
    quality.conflicting_copies: quality_sql.DUPLICATE_CONFLICTS,
    quality.variant_disagreements: quality_sql.DEDUP_ORDERING_DIFFERENCES,
    quality.rule_change_impact: quality_sql.STRICTER_RULE_EFFECTS,
    quality.amount_mismatch_check: quality_sql.AMOUNT_PROBLEMS,
    gold.gold_revenue_by_category_5min: gold_sql.REVENUE_WINDOWS,
    gold.gold_orders_by_region: gold_sql.REGION_TOTALS,
    gold.gold_top_products: gold_sql.PRODUCT_TOTALS,
    gold.gold_revenue_late_cutoff: gold_sql.REVENUE_WITHOUT_LATE_ORDERS,
    gold.gold_revenue_closed_windows: gold_sql.CLOSED_WINDOWS,
    gold.gold_product_update_log: gold_sql.PRODUCT_UPDATES,
    gold.gold_late_backfill: gold_sql.BACKFILLED_WINDOWS,
    gold.gold_reconciliation: gold_sql.RECONCILIATION,
    gold.lateness_allowance_study: gold_sql.WATERMARK_LOSSES,
    pipelines.medallion_end_to_end: pipelines_sql.GOLD_FROM_FILES,
    pipelines.declarative_end_to_end: pipelines_sql.DECLARED_GOLD_FROM_FILES,
    pipelines.declarative_inferred_types: pipelines_sql.PRODUCTS_WITHOUT_TYPE_MISMATCHES,
    pipelines.type_drift_recovery: pipelines_sql.RECOVERED_ORDERS,
    pipelines.medallion_separate_jobs: pipelines_sql.TABLE_SIZES_BY_JOB,
    pipelines.silver_schema_evolution: pipelines_sql.LATER_FIELD_USE,
    pipelines.bronze_replay_rebuild: pipelines_sql.GOLD_FROM_BRONZE,
    pipelines.medallion_scheduled_runs: pipelines_sql.TABLE_SIZES_BY_DAY,
    pipelines.medallion_restart_after_stop: pipelines_sql.FINAL_TABLE_SIZES,
    pipelines.medallion_always_on: pipelines_sql.REGIONS_FROM_FILES,
    dashboard.dashboard_revenue_over_time: dashboard_sql.REVENUE_NEWEST_FIRST,
    dashboard.dashboard_top_ten_products: dashboard_sql.TOP_TEN_PRODUCTS,
    dashboard.dashboard_orders_by_region: dashboard_sql.REGIONS_BY_REVENUE,
    dashboard.dashboard_orders_last_5_min: dashboard_sql.RECENT_ORDER_COUNT,
    dashboard.dashboard_quarantined_records: dashboard_sql.QUARANTINED_ROW_COUNT,
    revisions.orders_keyed_upsert: revisions_sql.UPSERTED_ORDERS,
    revisions.orders_set_back: revisions_sql.OUTDATED_ORDERS,
    revisions.orders_time_travel: revisions_sql.STATUS_TOTALS_BY_DAY,
    revisions.upsert_into_new_table: revisions_sql.MERGE_LOG,
    revisions.stream_gold_with_revisions: revisions_sql.REVISED_REGION_TOTALS,
    monitors.stream_orders_last_5_min: monitors_sql.TRAILING_ORDERS,
    monitors.stream_quarantine_rate: monitors_sql.QUARANTINE_RATE,
    monitors.stream_hourly_top_products: monitors_sql.HOURLY_TOP_PRODUCTS,
    monitors.stream_double_submits: monitors_sql.DOUBLE_SUBMITS,
    monitors.stream_customer_sessions: monitors_sql.CUSTOMER_SESSIONS,
    sales.revenue_rollup_local_time: sales_sql.LOCAL_ROLLUP,
    sales.revenue_series_filled: sales_sql.GAP_FILLED_SERIES,
    sales.order_rate_spikes: sales_sql.RATE_SPIKES,
    sales.top_products_per_region: sales_sql.REGIONAL_BEST_SELLERS,
    sales.revenue_cube: sales_sql.SALES_CUBE,
    sales.product_category_conflicts: sales_sql.CATEGORY_CONFLICTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
