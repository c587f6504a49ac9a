"""Forecast next-day hourly revenue per category as daily orders x hourly share x order value."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    timestamp_seconds,
    when,
)

from tillstream.functions.casts import is_finite
from tillstream.functions.times import DAY, HOUR, period_number, utc_hour_of_day
from tillstream.operators.joins import join_on_keys
from tillstream.session import materialize

# Weight of a day's order volume relative to the following day.
_DAILY_DECAY = 0.35
# An hour is a flash-sale spike above this multiple of its median orders, plus Poisson noise.
_SPIKE_FACTOR = 1.3
# Order count at which a category's hourly seasonality weighs as much as the shop-wide profile.
_SEASONALITY_PRIOR_ORDERS = 2000
# Below this expected order count, an hour most likely has no orders. Subtracting it shifts the
# forecast from the mean towards the median, which has lower absolute error.
_MEDIAN_SHIFT = math.log(2)


def forecast_last_day(orders: DataFrame) -> DataFrame:
    """Forecast the latest ingestion day from orders placed before it, alongside actual revenue."""
    amount = col("total_amount")
    hourly = materialize(
        orders.groupBy(
            "category",
            period_number("order_timestamp", DAY).alias("day"),
            utc_hour_of_day("order_timestamp").alias("hour"),
        ).agg(
            count("*").alias("orders"),
            F.sum(amount).alias("revenue"),
            F.sum(when(is_finite(amount), amount).otherwise(0)).alias("finite_revenue"),
            F.max("_ingest_ts").alias("loaded_at"),
        )
    )
    target_day = hourly.agg(period_number(F.max("loaded_at"), DAY)).first()[0] or 0
    day = col("day")
    actuals = (
        hourly.where(day.between(target_day - 1, target_day))
        .groupBy("category", "hour")
        .agg(
            F.sum(when(day == target_day, col("revenue"))).alias("actual"),
            F.sum(when(day < target_day, col("revenue"))).alias("previous"),
        )
    )
    forecast = _hourly_forecast(hourly.where(day < target_day))
    hour_start = timestamp_seconds(col("hour").cast("long") * HOUR + target_day * DAY)
    return join_on_keys(forecast, actuals, ["category", "hour"], "left").select(
        hour_start.alias("hour_start"),
        "category",
        coalesce("actual", lit(0.0)).alias("actual_revenue"),
        coalesce("previous", lit(0.0)).alias("previous_day_revenue"),
        "forecast_revenue",
    )


def _hourly_forecast(history: DataFrame) -> DataFrame:
    """Compute ``forecast_revenue`` for all 24 hours of each category in the hourly ``history``."""
    weights = materialize(_hour_weights(history))
    capped_history = history.join(weights, ["day", "hour"]).withColumn(
        "calm_orders", col("orders") * col("calm_share")
    )
    shop_profile = weights.groupBy("hour").agg(F.sum("shop_share").alias("shop_share"))
    category_profile = capped_history.groupBy("category", "hour").agg(
        F.sum("calm_orders").alias("hour_orders")
    )
    # The weighted median of the daily means is robust to a single outlier amount.
    order_value = percentile(col("finite_revenue") / col("orders"), 0.5, col("orders"))
    category_stats = (
        capped_history.groupBy("category", "day", "day_weight")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "calm_orders", "finite_revenue")
            )
        )
        .groupBy("category")
        .agg(
            F.sum("calm_orders").alias("all_orders"),
            F.sum(col("calm_orders") * col("day_weight")).alias("daily_orders"),
            order_value.alias("order_value"),
        )
    )
    category_hours = category_stats.withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    )
    hourly_share = (
        col("hour_orders") + _SEASONALITY_PRIOR_ORDERS * col("shop_share")
    ) / (col("all_orders") + _SEASONALITY_PRIOR_ORDERS)
    forecast_orders = greatest(
        col("daily_orders") * hourly_share - _MEDIAN_SHIFT, lit(0.0)
    )
    revenue = forecast_orders * col("order_value")
    valid_revenue = when(is_finite(revenue) & (revenue > 0), revenue).otherwise(0.0)
    return (
        join_on_keys(category_hours, category_profile, ["category", "hour"], "left")
        .join(shop_profile, "hour", "left")
        .fillna(0.0, ["hour_orders", "shop_share"])
        .select("category", "hour", valid_revenue.alias("forecast_revenue"))
    )


def _hour_weights(history: DataFrame) -> DataFrame:
    """Return one row of weights per hour of history, regardless of order volume.

    ``calm_share`` scales flash-sale spikes down to the normal range for that time of day,
    ``day_weight`` favours recent days, and ``shop_share`` is the hour's share of all capped orders.
    """
    orders = col("orders")
    median = col("usual")
    global_window = Window.partitionBy()
    day_window = Window.partitionBy("day")
    hour_window = Window.partitionBy("hour")
    recency = F.pow(lit(_DAILY_DECAY), F.max("day").over(global_window) - col("day"))
    total_recency = F.sum(col("recency") / col("hours")).over(global_window)
    return (
        history.groupBy("day", "hour")
        .agg(F.sum(orders).alias("orders"))
        .withColumns(
            {
                "volume": F.sum(orders).over(day_window),
                "hours": count("*").over(day_window),
            }
        )
        # Weight by daily volume so outlier dates with very few orders do not skew the median.
        .withColumn("usual", percentile(orders, 0.5, col("volume")).over(hour_window))
        .withColumn("calm", least(orders, _SPIKE_FACTOR * median + 2 * sqrt(median)))
        .withColumn("recency", recency)
        .select(
            "day",
            "hour",
            (col("calm") / orders).alias("calm_share"),
            (col("calm") / F.sum("calm").over(global_window)).alias("shop_share"),
            (col("recency") / total_recency).alias("day_weight"),
        )
    )
