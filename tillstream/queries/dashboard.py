"""Dashboard queries, each run against a table built from the recorded orders."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.quality import filter_rejected_rows, cast_order_fields
from tillstream.operators.spans import time_span
from tillstream.operators.totals import (
    product_totals,
    region_totals,
    revenue_by_category,
)
from tillstream.operators.unions import union_by_name
from tillstream.plans import dashboard
from tillstream.plans.medallion import medallion
from tillstream.queries.pipelines import FAST_TRIGGER_INTERVALS
from tillstream.queries.recorded import CLEAN_ORDERS, ORDER_FILES, RAW_ORDERS, sandbox
from tillstream.schemas import (
    PRODUCT_KEYS,
    TOP_PRODUCTS,
    QUARANTINE,
    REGION_KEYS,
    ORDERS_BY_REGION,
    REVENUE,
    REVENUE_KEYS,
    SILVER,
)


def dashboard_revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category for the line chart, newest window first."""
    with sandbox(spark, data_dir) as env:
        totals_df = revenue_by_category(env.recorded(CLEAN_ORDERS))
        env.namespace.keyed_table(REVENUE, REVENUE_KEYS).create_from(totals_df)
        return dashboard.revenue_over_time(env.namespace)


def dashboard_top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for the bar chart."""
    with sandbox(spark, data_dir) as env:
        totals_df = product_totals(env.recorded(CLEAN_ORDERS))
        env.namespace.keyed_table(TOP_PRODUCTS, PRODUCT_KEYS).create_from(totals_df)
        return dashboard.top_products(env.namespace)


def dashboard_orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by region for the map, highest revenue first."""
    with sandbox(spark, data_dir) as env:
        totals_df = region_totals(env.recorded(CLEAN_ORDERS))
        env.namespace.keyed_table(ORDERS_BY_REGION, REGION_KEYS).create_from(totals_df)
        return dashboard.orders_by_region(env.namespace)


def dashboard_orders_last_5_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liveness metric as of the time the last recorded order was ingested."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        _, last_ingest_ts = time_span(env.namespace.read(SILVER), "_ingest_ts")
        return dashboard.orders_last_5_min(env.namespace, now=last_ingest_ts)


def dashboard_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows, as a data quality metric."""
    with sandbox(spark, data_dir) as env:
        rejected_df = filter_rejected_rows(cast_order_fields(env.recorded(RAW_ORDERS)))
        env.namespace.append_table(QUARANTINE).create_from(rejected_df)
        return dashboard.quarantined_records(env.namespace)


def dashboard_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five panels while the streams are writing, and return the rows of every refresh.

    One refresh runs while each batch of files is being processed, so it may or may not include
    that batch. A final refresh includes all the data.
    """
    with sandbox(spark, data_dir) as env:
        _, last_landed_at = time_span(env.recorded(ORDER_FILES), "landed_at")
        refreshes = dashboard.iter_refreshes(
            env.namespace, every_seconds=0, now=last_landed_at
        )
        refresh_numbers = []
        with medallion(env.site).start(FAST_TRIGGER_INTERVALS) as streams:
            for _ in env.in_batches(ORDER_FILES):
                streams.queries[0].processAllAvailable()
                refresh_numbers.append(next(refreshes))
            streams.catch_up()
            refresh_numbers.append(next(refreshes))
        return union_by_name(
            dashboard.read_panel_snapshot(env.namespace, number)
            for number in refresh_numbers
        )
