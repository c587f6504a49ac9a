"""Queries that build the Gold tables from Silver and measure the impact of late data."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.totals import PRODUCT_INPUT, REGION_INPUT, REVENUE_INPUT
from tillstream.plans.repairs import backfill_revenue, reconcile_gold
from tillstream.queries.recorded import (
    CLEAN_ORDERS,
    Sandbox,
    process_batches,
    recorded,
    sandbox,
)
from tillstream.reports import lateness
from tillstream.schemas import (
    PRODUCT_KEYS,
    TOP_PRODUCTS,
    ORDERS_BY_REGION,
    REVENUE,
    SILVER,
)
from tillstream.streaming import gold
from tillstream.streaming.runner import await_streams


def gold_revenue_by_category_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute revenue per category, processing all of Silver as one backlog."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        await_streams(gold.start_revenue(env.namespace, env.once))
        return gold.read_gold(env.namespace, REVENUE)


def gold_orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running order counts and revenue per region, upserted over several batches."""
    with sandbox(spark, data_dir) as env:
        batches = env.in_batches(CLEAN_ORDERS, SILVER, REGION_INPUT)
        process_batches(batches, gold.start_regions(env.namespace, env.standing))
        return gold.read_gold(env.namespace, ORDERS_BY_REGION)


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue and units sold for every product, upserted over several batches."""
    with sandbox(spark, data_dir) as env:
        batches = env.in_batches(CLEAN_ORDERS, SILVER, PRODUCT_INPUT)
        process_batches(batches, gold.start_products(env.namespace, env.standing))
        return gold.read_gold(env.namespace, TOP_PRODUCTS)


def gold_revenue_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute revenue after daily runs, excluding orders dropped by the watermark."""
    with sandbox(spark, data_dir) as env:
        _run_revenue_daily(env)
        return gold.read_gold(env.namespace, REVENUE)


def gold_revenue_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized revenue windows, each appended once."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        await_streams(gold.start_closed_windows(env.namespace, env.once))
        return env.namespace.read(gold.CLOSED_WINDOWS)


def gold_product_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative totals of the products updated on each ingestion day."""
    with sandbox(spark, data_dir) as env:
        days = env.day_by_day(CLEAN_ORDERS, SILVER, [*PRODUCT_INPUT, "_ingest_ts"])
        process_batches(days, gold.start_product_updates(env.namespace, env.standing))
        updates_df = env.namespace.read(gold.PRODUCT_UPDATES)
        return updates_df.select(
            "batch_day", *PRODUCT_KEYS, "total_revenue", "total_units_sold"
        )


def gold_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """After daily runs, backfill the windows that missed late orders; return the corrections."""
    with sandbox(spark, data_dir) as env:
        _run_revenue_daily(env)
        return backfill_revenue(env.namespace)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """After daily runs, reconcile each Gold table's totals against Silver."""
    with sandbox(spark, data_dir) as env:
        columns = [*PRODUCT_INPUT, "region", "order_timestamp"]
        for _ in env.day_by_day(CLEAN_ORDERS, SILVER, columns):
            await_streams(*gold.start_gold(env.namespace, env.once))
        gold.create_gold(env.namespace)
        return reconcile_gold(env.namespace)


def lateness_allowance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and revenue each watermark delay would drop with a 5-minute trigger."""
    return lateness.watermark_losses(recorded(spark, data_dir, CLEAN_ORDERS))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the lag between order time and ingestion time."""
    return lateness.lag_quantiles(recorded(spark, data_dir, CLEAN_ORDERS))


def _run_revenue_daily(env: Sandbox) -> None:
    for _ in env.day_by_day(CLEAN_ORDERS, SILVER, REVENUE_INPUT):
        await_streams(gold.start_revenue(env.namespace, env.once))
