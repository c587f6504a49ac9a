"""Predict order cancellation probability with logistic regression."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, create_map, exp, lit, log, when

from tillstream.functions.casts import is_finite
from tillstream.functions.times import DAY, period_start
from tillstream.models.points import quantize, weighted_points
from tillstream.operators.joins import join_on_keys
from tillstream.operators.spans import time_span
from tillstream.session import materialize

_CATEGORICAL_FEATURES = ("payment_method", "category", "region", "customer_name")
_NUMERIC_FEATURES = ("total_amount", "unit_price", "quantity")

# Minimum share of orders for a categorical value to get its own effect. This also caps the
# model at 200 values per feature, regardless of cardinality.
_MIN_SHARE = 0.005
# Pseudo-count that smooths each value's cancellation rate towards the overall rate.
_PRIOR_ORDERS = 100
_RIDGE_PENALTY = 10.0
# Numeric features are binned on a log scale, with each bin spanning about 20%.
_LOG_BIN_WIDTH = 0.2


def score_last_day(orders: DataFrame) -> DataFrame:
    """Score the orders from the latest ingestion day, training only on those ingested earlier.

    ``baseline_risk``, for comparison, is the cancellation rate of the order's payment method.
    """
    labelled = orders.withColumn("cancelled", col("order_status") == "CANCELLED")
    _, last_ingest_ts = time_span(orders, "_ingest_ts")
    is_last_day = col("_ingest_ts") >= period_start(last_ingest_ts, DAY)
    train_df = labelled.where(~is_last_day & col("cancelled").isNotNull())
    train_df = train_df.withColumn("label", col("cancelled").cast("double"))

    base_rate, risk = fit_risk_model(train_df)
    # Materialize so Spark knows the size when choosing between a broadcast and a shuffle join.
    method_rates = materialize(
        train_df.groupBy("payment_method").agg(avg("label").alias("rate"))
    )
    return join_on_keys(
        labelled.where(is_last_day), method_rates, ["payment_method"], "left"
    ).select(
        "order_id",
        "cancelled",
        coalesce("rate", lit(base_rate)).alias("baseline_risk"),
        risk.alias("risk"),
    )


def fit_risk_model(train_df: DataFrame) -> tuple[float, Column]:
    """Fit the model and return the mean of the 0/1 ``label`` and a probability expression."""
    count, base_rate, *means = train_df.agg(
        F.count("*"),
        avg("label"),
        *(avg(_quantize_log_feature(name)) for name in _NUMERIC_FEATURES),
    ).first()
    if base_rate in (None, 0.0, 1.0):
        return base_rate or 0.0, lit(base_rate or 0.0)

    centred = [
        _quantize_log_feature(name) - (mean or 0.0)
        for name, mean in zip(_NUMERIC_FEATURES, means)
    ]
    # Impute null or unseen values with zero, which represents an average order.
    features = [
        coalesce(f, lit(0.0))
        for f in (*_fit_categorical_effects(train_df, count, base_rate), *centred)
    ]
    regression = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY / count, maxIter=50, tol=1e-5
    )
    model = regression.fit(weighted_points(train_df, features, also=["label"]))
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(feature * weight for feature, weight in zip(features, weights))
        + model.intercept
    )
    return base_rate, 1 / (1 + exp(-log_odds))


def _fit_categorical_effects(
    train_df: DataFrame, total_orders: int, base_rate: float
) -> list[Column]:
    """Target-encode each categorical feature as a smoothed shift in cancellation log-odds."""
    common_values = (
        train_df.unpivot("label", list(_CATEGORICAL_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(F.count("*").alias("orders"), F.sum("label"))
        .where(col("value").isNotNull() & (col("orders") >= _MIN_SHARE * total_orders))
        .collect()
    )
    map_entries: dict[str, list[Column]] = {}
    for feature, value, num_orders, num_cancelled in sorted(common_values):
        smoothed_rate = (num_cancelled + _PRIOR_ORDERS * base_rate) / (
            num_orders + _PRIOR_ORDERS
        )
        effect = _log_odds(smoothed_rate) - _log_odds(base_rate)
        map_entries.setdefault(feature, []).extend([lit(value), lit(effect)])
    return [create_map(*pairs)[col(feature)] for feature, pairs in map_entries.items()]


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _quantize_log_feature(name: str) -> Column:
    value = col(name).cast("double")
    return when(is_finite(value) & (value > 0), quantize(log(value), _LOG_BIN_WIDTH))
