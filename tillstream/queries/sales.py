"""Sales drill-down queries and models trained on sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.cancellation import score_last_day
from tillstream.models.forecast import forecast_last_day
from tillstream.models.segments import segment_customers
from tillstream.models.unusual_orders import score_orders
from tillstream.operators.totals import revenue_by_category
from tillstream.queries.recorded import CLEAN_ORDERS, recorded
from tillstream.reports import sales


def revenue_rollup_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute revenue to hours and days in the shop's time zone."""
    return sales.local_rollup(revenue_by_category(_orders(spark, data_dir)))


def revenue_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled five-minute series per category and day, with a running total."""
    return sales.gap_filled_series(revenue_by_category(_orders(spark, data_dir)))


def order_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where a category's order count reaches three times its prior-hour mean."""
    return sales.rate_spikes(revenue_by_category(_orders(spark, data_dir)))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each region."""
    return sales.regional_best_sellers(_orders(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of region, category, payment method and status."""
    return sales.sales_cube(_orders(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names whose Gold totals are split across multiple categories."""
    return sales.category_conflicts(_orders(spark, data_dir))


def revenue_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last ingestion day's hourly revenue per category from the preceding days."""
    return forecast_last_day(_orders(spark, data_dir))


def cancellation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order from the last ingestion day."""
    return score_last_day(_orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(_orders(spark, data_dir))


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order from its price, quantity and timing."""
    return score_orders(_orders(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return recorded(spark, data_dir, CLEAN_ORDERS)
