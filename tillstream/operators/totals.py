"""The three Gold aggregates. Each takes Silver orders as a batch or as a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, timestamp_seconds, window

from tillstream.functions.times import MINUTE, period_start, add_seconds
from tillstream.schemas import PRODUCT_KEYS

WINDOW_SECONDS = 5 * MINUTE
LATENESS_SECONDS = 10 * MINUTE

# The order columns that each aggregate reads.
REVENUE_INPUT = ("order_timestamp", "category", "total_amount")
REGION_INPUT = ("region", "total_amount")
PRODUCT_INPUT = (*PRODUCT_KEYS, "quantity", "total_amount")


def revenue_by_category(
    orders: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return revenue and order count per category and five-minute event-time window.

    On a stream, a window closes once an order ``lateness_seconds`` past its end has been seen.
    Orders with a null timestamp are excluded.
    """
    events_df = orders.where(col("order_timestamp").isNotNull()).select(
        period_start("order_timestamp", WINDOW_SECONDS).alias("window_start"),
        "category",
        "total_amount",
        # Clamp to the epoch (the initial watermark), or older orders are late even on a first run.
        greatest("order_timestamp", timestamp_seconds(lit(0))).alias("clock"),
    )
    if orders.isStreaming:
        grouped = events_df.withWatermark(
            "clock", f"{lateness_seconds} seconds"
        ).groupBy(
            window("clock", f"{WINDOW_SECONDS} seconds"), "window_start", "category"
        )
    else:
        grouped = events_df.groupBy("window_start", "category")
    totals = grouped.agg(
        F.sum("total_amount").alias("revenue"), count("*").alias("order_count")
    )
    window_end = add_seconds("window_start", WINDOW_SECONDS).alias("window_end")
    return totals.select(
        "window_start", window_end, "category", "revenue", "order_count"
    )


def region_totals(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per region, including all late-arriving orders."""
    return orders.groupBy("region").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("total_revenue")
    )


def product_totals(
    orders: DataFrame, within: Sequence[Column | str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return revenue and units sold per product and category.

    ``within`` adds grouping columns, and ``also`` adds aggregates.
    """
    return orders.groupBy(*within, *PRODUCT_KEYS).agg(
        F.sum("total_amount").alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
        *also,
    )
