"""Price, quantity and timing anomaly scores for orders that pass validation.

The baseline is the median and the 5th to 95th percentile range, which are robust to outliers. A
score is a robust z-score: the distance from the median, in standard deviations of a normal
distribution with that range. Each side has its own scale because delays and quantities are skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillstream.functions.times import seconds_between, utc_hour_of_day
from tillstream.operators.joins import join_on_keys
from tillstream.session import materialize

ANOMALY_THRESHOLD = 4.0

# The 95th percentile and the interquartile range (IQR) of a standard normal distribution.
_P95_Z_SCORE = 1.645
_NORMAL_IQR = 1.349
# Minimum standard deviation (log scale), so a constant baseline does not cause extreme scores.
_MIN_DEVIATION = {"price": 0.1, "units": 0.4, "delay": 0.5}
# Products with fewer priced orders than this fall back to their category's price baseline.
_MIN_PRODUCT_ORDERS = 5
# Below this many orders, outliers determine the 5th and 95th percentiles, so the IQR is used.
_MIN_RANGE_ORDERS = 40
_LARGEST_AMOUNT = 1e300


def score_orders(orders: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each order's anomaly score per aspect, its maximum score and the top-scoring aspect.

    Listed and paid unit prices are compared within the product; quantities and ingestion delays
    within the category. The timing score also accounts for the rarity of the order's hour of day.
    """
    features_df = orders.withColumns(
        {
            "price": _signed_log(col("unit_price")),
            "paid": _signed_log(try_divide("total_amount", "quantity")),
            "units": _signed_log(col("quantity").cast("double")),
            "delay": _signed_log(seconds_between("order_timestamp", "_ingest_ts")),
            "hour": utc_hour_of_day("order_timestamp"),
        }
    )
    # Materialize the stats so Spark can broadcast them if small, or split skewed keys otherwise.
    product_stats = materialize(
        features_df.dropna(subset=["product_name", "price"])
        .groupBy("product_name")
        .agg(
            when(count("*") >= _MIN_PRODUCT_ORDERS, _robust_stats("price")).alias(
                "product_price"
            )
        )
    )
    category_stats = materialize(
        features_df.groupBy("category").agg(
            *(_robust_stats(name).alias(f"category_{name}") for name in _MIN_DEVIATION)
        )
    )
    joined_df = join_on_keys(features_df, category_stats, ["category"]).join(
        product_stats, "product_name", "left"
    )

    price_stats = coalesce("product_price", "category_price")
    aspects = {
        "price": greatest(
            _robust_z_score("price", price_stats), _robust_z_score("paid", price_stats)
        ),
        "quantity": _robust_z_score("units", col("category_units")),
        "timing": greatest(
            _robust_z_score("delay", col("category_delay")), _hour_rarity(features_df)
        ),
    }
    scores = {f"{name}_score": score for name, score in aspects.items()}
    max_score = greatest(*scores)
    main_aspect = coalesce(
        *(when(col(f"{name}_score") == max_score, name) for name in aspects)
    )
    return joined_df.withColumns(scores).select(
        "order_id",
        "product_name",
        "quantity",
        "unit_price",
        "total_amount",
        "order_timestamp",
        *scores,
        max_score.alias("score"),
        main_aspect.alias("main_aspect"),
        (max_score >= threshold).alias("unusual"),
    )


def _signed_log(value: Column) -> Column:
    """Clamp to a finite range and apply a signed log1p. NaN sorts highest, so maps to the max."""
    clamped = greatest(least(value, lit(_LARGEST_AMOUNT)), lit(-_LARGEST_AMOUNT))
    return when(value.isNotNull(), signum(clamped) * log1p(F.abs(clamped)))


def _robust_stats(col_name: str) -> Column:
    """Aggregate a column to its ``median`` and robust standard deviations ``below`` and ``above``."""
    quantiles = percentile_approx(col_name, [0.05, 0.25, 0.5, 0.75, 0.95], 1000)
    p05, p25, median, p75, p95 = (quantiles[i] for i in range(5))
    iqr_stddev = (p75 - p25) / _NORMAL_IQR

    def stddev(tail_distance: Column) -> Column:
        tail_stddev = when(
            count(col_name) >= _MIN_RANGE_ORDERS, tail_distance / _P95_Z_SCORE
        )
        return greatest(
            tail_stddev.otherwise(iqr_stddev), lit(_MIN_DEVIATION[col_name])
        )

    below = stddev(median - p05).alias("below")
    above = stddev(p95 - median).alias("above")
    return struct(median.alias("median"), below, above)


def _robust_z_score(col_name: str, stats: Column) -> Column:
    deviation = col(col_name) - stats["median"]
    return greatest(deviation / stats["above"], -deviation / stats["below"], lit(0.0))


def _hour_rarity(df: DataFrame) -> Column:
    """Return the z-score whose normal density-to-peak ratio equals the hour's count-to-peak ratio."""
    hourly_counts = dict(df.groupBy("hour").count().collect())
    peak = max(hourly_counts.values(), default=1)
    peak_ratio = lit([peak / hourly_counts.get(hour, 1) for hour in range(24)])[
        col("hour")
    ]
    return sqrt(2 * log(peak_ratio))
