"""Queries for the streaming monitoring tables maintained alongside Gold."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.double_submits import DOUBLE_SUBMIT_INPUT
from tillstream.operators.sessions import SESSION_INPUT
from tillstream.operators.sketches import frequent_values
from tillstream.operators.totals import PRODUCT_INPUT
from tillstream.plans.pipeline import StreamStarter
from tillstream.queries.recorded import (
    CLEAN_ORDERS,
    RAW_ORDERS,
    Sandbox,
    process_batches,
    sandbox,
)
from tillstream.schemas import BRONZE, SILVER
from tillstream.streaming import customers, monitors
from tillstream.streaming.runner import await_streams


def stream_orders_last_5_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals over a five-minute window that slides every minute."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        await_streams(monitors.start_trailing_orders(env.namespace, env.once))
        return env.namespace.read(monitors.TRAILING_ORDERS)


def stream_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine rate and rule failure counts per five-minute ingestion window."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        await_streams(monitors.start_quarantine_rate(env.namespace, env.once))
        return env.namespace.read(monitors.QUARANTINE_RATE)


def stream_hourly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per hour, re-ranked after every batch."""
    with sandbox(spark, data_dir) as env:
        _run_with_silver_batches(
            env, monitors.start_hourly_top_products, "order_timestamp", *PRODUCT_INPUT
        )
        return env.namespace.read(monitors.HOURLY_TOP_PRODUCTS)


def stream_double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within ten minutes after a matching order with a different ID."""
    with sandbox(spark, data_dir) as env:
        _run_with_silver_batches(
            env, customers.start_double_submits, *DOUBLE_SUBMIT_INPUT
        )
        return env.namespace.read(customers.DOUBLE_SUBMITS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps over thirty minutes."""
    with sandbox(spark, data_dir) as env:
        _run_with_silver_batches(env, customers.start_sessions, *SESSION_INPUT)
        return env.namespace.read(customers.SESSIONS)


def approx_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region and overall, without storing their names."""
    with sandbox(spark, data_dir) as env:
        _run_with_silver_batches(
            env, monitors.start_customer_estimates, "region", "customer_name"
        )
        return env.namespace.read(monitors.CUSTOMER_ESTIMATES)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers with at least 1% of all orders, using a fixed-size sketch."""
    with sandbox(spark, data_dir) as env:
        _run_with_silver_batches(
            env, monitors.start_frequent_values, *monitors.WATCHED_COLUMNS
        )
        return frequent_values(env.namespace.read(monitors.FREQUENT_VALUES))


def _run_with_silver_batches(env: Sandbox, start: StreamStarter, *columns: str) -> None:
    """Run a stream while replaying the given Silver ``columns`` in several batches."""
    batches = env.in_batches(CLEAN_ORDERS, SILVER, columns)
    process_batches(batches, start(env.namespace, env.standing))
