"""Reconcile tables against their sources, and backfill or repair records the streams skipped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    rint,
    try_divide,
    when,
)

from tillstream.functions.times import period_start
from tillstream.operators.dedup import arrival_order, first_per_key
from tillstream.operators.joins import join_on_keys
from tillstream.operators.quality import ORDER_RULES, holds, passes_rules, type_bronze
from tillstream.operators.totals import WINDOW_SECONDS, revenue_by_category
from tillstream.operators.unions import union_by_name
from tillstream.schemas import (
    BRONZE,
    TOP_PRODUCTS,
    ORDERS_BY_REGION,
    REVENUE,
    REVENUE_KEYS,
    SILVER,
)
from tillstream.session import materialize
from tillstream.streaming.silver import repairs_table
from tillstream.tables import Namespace

# Maximum deviation of total_amount / unit_price from an integer for it to count as a quantity.
_QUANTITY_TOLERANCE = 1e-6


def reconcile_gold(
    namespace: Namespace,
    silver: str = SILVER,
    revenue: str = REVENUE,
    regions: str = ORDERS_BY_REGION,
    products: str = TOP_PRODUCTS,
) -> DataFrame:
    """Compare each Gold table's order count and revenue with Silver's.

    For the products table, the count is units sold instead of orders.
    """

    def aggregate_gold(table: str, count_col: str, revenue_col: str) -> DataFrame:
        return namespace.read(table).agg(
            lit(table).alias("gold_table"),
            F.sum(count_col).alias("gold_count"),
            F.sum(revenue_col).alias("gold_revenue"),
        )

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0)).alias(col_name)

    silver_totals_df = (
        namespace.read(silver)
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("silver_revenue"),
        )
        .withColumn("gold_table", explode(lit([revenue, regions, products])))
        .withColumn(
            "silver_count",
            when(col("gold_table") == products, col("units")).otherwise(col("orders")),
        )
    )
    totals_dfs = [
        aggregate_gold(revenue, "order_count", "revenue"),
        aggregate_gold(regions, "order_count", "total_revenue"),
        aggregate_gold(products, "total_units_sold", "total_revenue"),
        silver_totals_df,
    ]
    return (
        union_by_name(totals_dfs)
        .groupBy("gold_table")
        .agg(
            sum_or_zero("gold_count"),
            sum_or_zero("silver_count"),
            F.sum("gold_revenue").alias("gold_revenue"),
            F.sum("silver_revenue").alias("silver_revenue"),
        )
        .withColumn("agrees", col("gold_count") == col("silver_count"))
    )


def backfill_revenue(
    namespace: Namespace,
    source: str = SILVER,
    target: str = REVENUE,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Backfill revenue windows with missing orders, and return their old and new values.

    The stream never rewrites a closed window, so corrections persist. ``since`` limits the backfill
    to windows from that time on, and ``until`` to those that have ended by then. Run this only
    while the stream is stopped.
    """

    def filter_time_range(df: DataFrame, time_col: str) -> DataFrame:
        if since is not None:
            df = df.where(col(time_col) >= period_start(lit(since), WINDOW_SECONDS))
        if until is not None:
            df = df.where(col(time_col) < period_start(lit(until), WINDOW_SECONDS))
        return df

    recomputed_df = revenue_by_category(
        filter_time_range(namespace.read(source), "order_timestamp")
    )
    table = namespace.keyed_table(target, REVENUE_KEYS)
    table.create(recomputed_df.schema)
    renames = {"order_count": "old_order_count", "revenue": "old_revenue"}
    existing_df = (
        filter_time_range(table.read(), "window_start")
        .drop("window_end")
        .withColumnsRenamed(renames)
    )
    corrections_df = materialize(
        join_on_keys(recomputed_df, existing_df, REVENUE_KEYS, "left")
        .fillna({"old_order_count": 0})
        .where(col("order_count") != col("old_order_count"))
    )
    table.write(corrections_df.select(*recomputed_df.columns))
    return corrections_df.select(*REVENUE_KEYS, *renames.values(), *renames)


def with_derived_quantity(bronze_df: DataFrame) -> DataFrame:
    """Return typed, corrected rows whose only validation failure is a derivable quantity.

    The quantity is derived as ``total_amount / unit_price``. ``raw_quantity`` preserves the
    original value as a string.
    """
    other_rules = {
        name: rule for name, rule in ORDER_RULES.items() if name != "quantity"
    }
    ratio = try_divide("total_amount", "unit_price")
    derived_quantity = rint(ratio).try_cast("int")
    return (
        type_bronze(
            bronze_df.withColumn("raw_quantity", col("quantity").cast("string"))
        )
        .where(~holds(ORDER_RULES["quantity"]) & passes_rules(other_rules))
        .where((col("unit_price") > 0) & (derived_quantity > 0))
        .where(F.abs(ratio - derived_quantity) <= _QUANTITY_TOLERANCE)
        .withColumn("quantity", derived_quantity)
    )


def queue_quantity_repairs(
    namespace: Namespace, bronze: str = BRONZE, silver: str = SILVER
) -> DataFrame:
    """Queue the first repairable row of each order missing from Silver, and return the new rows.

    The Silver stream inserts them in its next batch. This keeps Silver to a single writer and adds
    the IDs to its deduplication state, so a corrected record sent later does not create a duplicate.
    """
    bronze_df = namespace.read(bronze)
    repaired_df = first_per_key(
        with_derived_quantity(bronze_df), ["order_id"], arrival_order(bronze_df)
    )
    queue_name = repairs_table(silver, namespace.edition(silver))
    queue = namespace.append_table(queue_name, "Quarantined orders, repaired.")
    queue.create(repaired_df.schema)
    known_ids_df = (
        namespace.read(silver).select("order_id").union(queue.read().select("order_id"))
    )
    commit = queue.write(repaired_df.join(known_ids_df, "order_id", "left_anti"))
    return queue.rows_added_by(commit) if commit else repaired_df.limit(0)
