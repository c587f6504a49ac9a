"""Reports on ingestion lag and late orders dropped under different watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    percentile_approx,
)

from tillstream.functions.times import MINUTE, period_start, seconds_between, utc_day
from tillstream.operators.ranking import with_preceding_max
from tillstream.operators.totals import LATENESS_SECONDS, WINDOW_SECONDS
from tillstream.operators.unions import union_by_name, with_placeholder_rows
from tillstream.session import materialize

WATERMARK_DELAY_MINUTES = (0, 5, 10, 30, 60, 1440)

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Limits the relative rank error of each estimate to 1/10,000.
_QUANTILE_ACCURACY = 10_000


def watermark_losses(
    orders_df: DataFrame,
    delay_minutes: Sequence[int] = WATERMARK_DELAY_MINUTES,
    trigger_interval_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Simulate revenue stream data loss for each watermark delay at the given trigger interval."""
    # Scan the orders once; all later steps use one row per micro-batch and window.
    batch_windows_df = materialize(
        orders_df.groupBy(
            period_start("_ingest_ts", trigger_interval_seconds).alias("run"),
            period_start("order_timestamp", WINDOW_SECONDS).alias("window_start"),
        ).agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.max("order_timestamp").alias("newest"),
        )
    )
    batch_max_df = batch_windows_df.groupBy("run").agg(F.max("newest").alias("newest"))
    preceding_max_df = with_preceding_max(
        batch_max_df, "run", "newest", "seen_before"
    ).drop("newest")
    seconds_past_window_end = (
        seconds_between("window_start", "seen_before") - WINDOW_SECONDS
    )
    dropped_df = (
        batch_windows_df.join(preceding_max_df, "run")
        .withColumn("allowance_minutes", explode(lit(list(delay_minutes))))
        .where(seconds_past_window_end >= col("allowance_minutes") * MINUTE)
    )
    return (
        with_placeholder_rows(dropped_df, "allowance_minutes", delay_minutes)
        .groupBy("allowance_minutes")
        .agg(
            coalesce(F.sum("orders"), lit(0)).alias("dropped_orders"),
            coalesce(F.sum("revenue"), lit(0.0)).alias("dropped_revenue"),
            count_distinct("window_start").alias("affected_windows"),
        )
    )


def lag_quantiles(orders_df: DataFrame) -> DataFrame:
    """Summarize order-to-ingestion lag in seconds, per ingestion day and overall (null day)."""
    lags_df = orders_df.select(
        utc_day("_ingest_ts").alias("ingest_day"),
        seconds_between("order_timestamp", "_ingest_ts").alias("lag"),
    )
    lag_aggs = [
        count("*").alias("order_count"),
        count_if(col("lag") > LATENESS_SECONDS).alias("over_10_min"),
        F.max("lag").alias("max_lag"),
        percentile_approx("lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "q"
        ),
    ]
    return (
        union_by_name(
            [lags_df.groupBy("ingest_day").agg(*lag_aggs), lags_df.agg(*lag_aggs)]
        )
        .withColumns({name: col("q")[index] for index, name in enumerate(_QUANTILES)})
        .drop("q")
    )
