"""Sessionization of each customer's orders by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillstream.functions.times import MINUTE, period_number, seconds_between

SESSION_INPUT = ("customer_name", "order_timestamp", "total_amount")
SESSION_GAP_SECONDS = 30 * MINUTE


def build_partial_sessions(
    orders: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate orders to one row per customer and time bucket of ``gap_seconds``.

    A customer's orders in the same bucket always share a session. The number of rows per customer
    is bounded by the time range, regardless of order volume.
    """
    return (
        orders.groupBy(
            "customer_name", period_number("order_timestamp", gap_seconds).alias("slot")
        )
        .agg(
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("revenue"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame,
    partial_sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Merge new ``partial_sessions`` into existing ``sessions`` and return only the changes.

    The result contains every new or extended session, plus every existing session that was merged
    into an earlier one, flagged as ``absorbed``.
    """
    combined_df = sessions.withColumn("is_new", lit(False)).unionByName(
        partial_sessions.withColumn("is_new", lit(True))
    )
    customer_window = Window.partitionBy("customer_name").orderBy(
        "first_order", "is_new"
    )
    prev_end = F.max("last_order").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = coalesce(
        seconds_between(prev_end, "first_order") > gap_seconds, lit(True)
    )
    session_start = F.max(when(col("opens"), col("first_order"))).over(customer_window)
    session_window = Window.partitionBy("customer_name", "start")
    merged_df = (
        combined_df.withColumn("opens", starts_session)
        .withColumn("start", session_start)
        .withColumns(
            {
                "last_order": F.max("last_order").over(session_window),
                "order_count": F.sum("order_count").over(session_window),
                "revenue": F.sum("revenue").over(session_window),
                "changed": col("opens") & bool_or("is_new").over(session_window),
                "absorbed": ~col("is_new") & (col("first_order") > col("start")),
            }
        )
    )
    return merged_df.where(col("changed") | col("absorbed")).select(
        *partial_sessions.columns, "absorbed"
    )
