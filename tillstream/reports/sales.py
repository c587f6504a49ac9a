"""Dashboard drill-down reports. Time-series reports take five-minute Gold revenue as input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    grouping_id,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    add_seconds,
    utc_day,
)
from tillstream.operators.joins import join_on_keys, with_group_totals
from tillstream.operators.ranking import best_sellers_first, top_per_group
from tillstream.operators.totals import WINDOW_SECONDS, product_totals
from tillstream.schemas import PRODUCT_KEYS

# The shop's time zone is UTC+05:30, with no daylight saving time.
SHOP_UTC_OFFSET = 5 * HOUR + 30 * MINUTE

FILTER_COLUMNS = ("region", "category", "payment_method", "order_status")


def local_rollup(windows_df: DataFrame, utc_offset: int = SHOP_UTC_OFFSET) -> DataFrame:
    """Roll up revenue windows to local hours and days, ``utc_offset`` seconds ahead of UTC."""
    if utc_offset % WINDOW_SECONDS:
        raise ValueError("local hours must begin on a window boundary")
    period_starts = create_map(
        lit("hour"),
        period_start("window_start", HOUR, utc_offset),
        lit("day"),
        period_start("window_start", DAY, utc_offset),
    )
    return (
        windows_df.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("revenue").alias("revenue"), F.sum("order_count").alias("order_count")
        )
    )


def gap_filled_series(windows_df: DataFrame) -> DataFrame:
    """Zero-fill missing windows on days when a category had sales and add a running daily total."""
    dated_df = windows_df.withColumn("day", period_start("window_start", DAY))
    offsets = explode(sequence(lit(0), lit(DAY - 1), lit(WINDOW_SECONDS)))
    time_spine_df = (
        dated_df.select("day", "category")
        .distinct()
        .withColumn("offset", offsets)
        .select(
            "day",
            "category",
            add_seconds("day", col("offset")).alias("window_start"),
            lit(0).alias("order_count"),
            lit(0.0).alias("revenue"),
        )
    )
    running_total_window = Window.partitionBy("day", "category").orderBy("window_start")
    return (
        time_spine_df.unionByName(dated_df.select(*time_spine_df.columns))
        .repartition("day", "category")
        .groupBy("day", "window_start", "category")
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
        .withColumn("day_revenue", F.sum("revenue").over(running_total_window))
        .drop("day")
    )


def rate_spikes(
    windows_df: DataFrame, factor: int = 3, min_orders: int = 3
) -> DataFrame:
    """Return windows whose order count reaches ``factor`` times the category's prior-hour mean."""
    prior_hour_window = (
        Window.partitionBy("category")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    order_count = col("order_count")
    prior_count = col("previous_hour_orders")
    return (
        windows_df.select("window_start", "category", "order_count", "revenue")
        .withColumn(
            "previous_hour_orders",
            coalesce(F.sum(order_count).over(prior_hour_window), lit(0)),
        )
        .where(
            (order_count >= min_orders)
            & (order_count * (HOUR // WINDOW_SECONDS) >= factor * prior_count)
        )
    )


def daily_totals(orders_df: DataFrame) -> DataFrame:
    """Return order count, revenue, and first and last order timestamps per UTC day."""
    return orders_df.groupBy(utc_day("order_timestamp").alias("order_date")).agg(
        count("*").alias("order_count"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )


def regional_best_sellers(orders_df: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products per region, with their share of regional revenue."""
    product_totals_df = product_totals(orders_df, within=["region"])
    region_totals_df = product_totals_df.groupBy("region").agg(
        F.sum("total_revenue").alias("region_revenue")
    )
    top_products_df = top_per_group(
        product_totals_df, ["region"], best_sellers_first(), places
    )
    return join_on_keys(top_products_df, region_totals_df, ["region"]).select(
        "region",
        "place",
        *product_totals_df.columns[1:],
        try_divide("total_revenue", "region_revenue").alias("share"),
    )


def sales_cube(orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, units and revenue over every grouping set of the filter columns.

    ``rolled_up`` is the grouping ID: one bit set per rolled-up column, first column most significant.
    """
    # Pre-aggregate to the finest grain so the cube's 16x expansion applies to totals, not orders.
    base_totals_df = orders_df.groupBy(*FILTER_COLUMNS).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    measures = ("order_count", "units", "revenue")
    return (
        base_totals_df.cube(*FILTER_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rolled_up", *FILTER_COLUMNS, *measures)
    )


def category_conflicts(orders_df: DataFrame) -> DataFrame:
    """Return sales for product names in multiple categories, with each one's most common category."""
    product_totals_df = (
        orders_df.where(col("product_name").isNotNull())
        .groupBy(*PRODUCT_KEYS)
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )
    category = col("category")
    sort_key = when(category.isNotNull(), struct(-col("order_count"), category))
    product_aggs = {"kinds": count("*"), "main_category": min_by(category, sort_key)}
    return (
        with_group_totals(
            product_totals_df, ["product_name"], product_aggs, spread_by="category"
        )
        .where(col("kinds") > 1)
        .drop("kinds")
    )
