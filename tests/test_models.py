"""Tests that the models beat simple baselines on held-out orders without target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import made_up
from tests.comparison import assert_matches_sql
from tests.helpers import for_query, rows
from tests.made_up import timestamp_at, clean
from tillstream.functions.times import DAY, period_start
from tillstream.models.cancellation import score_last_day
from tillstream.models.forecast import forecast_last_day
from tillstream.models.segments import segment_customers
from tillstream.models.unusual_orders import score_orders
from tillstream.operators.spans import time_span
from tillstream.queries import sales, sales_sql
from tillstream.queries.recorded import CLEAN_ORDERS, recorded


@pytest.fixture
def orders(spark, recorded_dir):
    return recorded(spark, recorded_dir, CLEAN_ORDERS)


def change_on_last_day(orders_df, timestamp_col, target_col, value):
    last_day_start = period_start(time_span(orders_df, "_ingest_ts")[1], DAY)
    updated_col = when(col(timestamp_col) >= last_day_start, value).otherwise(
        col(target_col)
    )
    return orders_df.withColumn(target_col, updated_col)


def area_under_roc(scored_pdf, score_col):
    positives, negatives = (
        scored_pdf[scored_pdf.cancelled == label][score_col].to_numpy()
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


@for_query(sales.revenue_forecast_hourly)
def test_forecast_is_finite_and_non_negative_for_every_category_and_hour(
    result, data_dir
):
    assert_matches_sql(
        result.drop_columns("forecast_revenue"), sales_sql.LAST_DAY_HOURS, data_dir
    )
    assert all(0 <= value < np.inf for value in result["forecast_revenue"].to_pylist())


def test_forecast_beats_previous_day_baseline_without_target_leakage(orders):
    forecast_pdf = forecast_last_day(orders).toPandas()
    errors = forecast_pdf[["forecast_revenue", "previous_day_revenue"]].sub(
        forecast_pdf.actual_revenue, axis=0
    )
    assert errors.forecast_revenue.abs().sum() < errors.previous_day_revenue.abs().sum()

    perturbed_df = change_on_last_day(orders, "order_timestamp", "total_amount", 1e9)
    perturbed_forecast = rows(forecast_last_day(perturbed_df), "forecast_revenue")
    assert perturbed_forecast == pytest.approx(sorted(forecast_pdf.forecast_revenue))


@for_query(sales.cancellation_risk_scores)
def test_every_new_order_has_cancellation_probability(result, data_dir):
    assert_matches_sql(result.drop_columns("risk"), sales_sql.BASELINE_RISKS, data_dir)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def test_cancellation_model_beats_baseline_without_target_leakage(orders):
    scored_pdf = score_last_day(orders).toPandas()
    assert area_under_roc(scored_pdf, "risk") > area_under_roc(
        scored_pdf, "baseline_risk"
    )

    perturbed_df = change_on_last_day(orders, "_ingest_ts", "order_status", "CANCELLED")
    perturbed_risks = dict(rows(score_last_day(perturbed_df), "order_id", "risk"))
    assert perturbed_risks == pytest.approx(
        dict(zip(scored_pdf.order_id, scored_pdf.risk))
    )


@for_query(sales.customer_segments)
def test_assigns_segment_to_every_customer(result, data_dir):
    assert_matches_sql(result.drop_columns("segment"), sales_sql.CUSTOMER_RFM, data_dir)
    assert set(result["segment"].to_pylist()) == set(
        range(5) if result.num_rows else []
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(orders):
    segments_pdf = segment_customers(orders).toPandas()
    features = [
        np.log1p(segments_pdf.order_count),
        np.log1p(segments_pdf.spend.clip(0)),
        segments_pdf.recency_days,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.6 * (points**2).sum()
    )


def test_finds_five_segments_in_imbalanced_data(spark):
    amounts = [1.0] * 300 + [2.0, 3.0, 4.0, 5.0]
    orders = [
        clean(str(n), customer_name=str(n), total_amount=a)
        for n, a in enumerate(amounts)
    ]
    segments_df = segment_customers(
        made_up.make_dataframe(spark, orders, made_up.CLEAN_SCHEMA)
    )
    assert set(rows(segments_df, "spend", "segment")) == {
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    }


@for_query(sales.unusual_order_scores)
def test_every_order_has_finite_anomaly_score(result, data_dir):
    assert_matches_sql(
        result.select(["order_id"]), "SELECT order_id FROM clean_orders", data_dir
    )
    assert all(0 <= score < np.inf for score in result["score"].to_pylist())


def test_flags_only_injected_anomalies(spark):
    def make_order(order_id, price=5.0, quantity=2, **overrides):
        amounts = {
            "unit_price": price,
            "quantity": quantity,
            "total_amount": price * quantity,
        }
        return clean(order_id, **amounts, **overrides)

    normal_orders = [
        make_order(f"kettle {n}", 5 + n % 7 / 10, 1 + n % 4) for n in range(200)
    ]
    normal_orders += [
        make_order(f"oven {n}", 500.0 + n, product_name="Oven") for n in range(50)
    ]
    anomalies = [make_order("price", 500.0), make_order("quantity", quantity=90)]
    anomalies += [make_order("timing", _ingest_ts=timestamp_at(2000))]
    scored_df = score_orders(
        made_up.make_dataframe(spark, normal_orders + anomalies, made_up.CLEAN_SCHEMA)
    )
    assert rows(scored_df.where("unusual"), "order_id", "main_aspect") == [
        (aspect, aspect) for aspect in ("price", "quantity", "timing")
    ]
