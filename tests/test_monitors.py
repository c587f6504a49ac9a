"""Tests for the streaming monitor tables with out-of-order data and replayed batches."""

from functools import partial
from pathlib import Path

import pytest

from tests import made_up
from tests.helpers import append_bronze, append_silver, rows, run_with_replay
from tests.made_up import timestamp_at, clean, raw
from tillstream.operators.sketches import frequent_values
from tillstream.operators.spans import overlaps_time_ranges
from tillstream.schemas import SILVER
from tillstream.session import CHECKPOINT_DIR
from tillstream.streaming import customers, monitors


@pytest.fixture
def after(namespace, once):
    def run(start_stream, table, *batches):
        for batch in batches:
            append_silver(namespace, *batch)
            run_with_replay(start_stream, namespace, once, table)
        return namespace.read(table)

    return run


def test_late_order_merges_two_sessions(after):
    first_batch = [
        clean("1", 10),
        clean("2", 70),
        clean("3", 100.01),
        clean("4", 40, customer_name="Bo"),
    ]
    late_batch = [clean("bridge", 40), clean("earlier", 0, total_amount=None)]
    assert rows(
        after(customers.start_sessions, customers.SESSIONS, first_batch, late_batch)
    ) == [
        ("Ada", timestamp_at(0), timestamp_at(70), 4, 30.0),
        ("Ada", timestamp_at(100.01), timestamp_at(100.01), 1, 10.0),
        ("Bo", timestamp_at(40), timestamp_at(40), 1, 10.0),
    ]


def test_late_order_updates_double_submit_predecessor(after):
    first_batch = [
        clean("a", 1),
        clean("c", 11),
        clean("e", 40),
        clean("other", 2, quantity=3),
    ]
    late_batch = [clean("b", 9), clean("d", 30), clean("f", 50.01)]
    flagged_df = after(
        customers.start_double_submits,
        customers.DOUBLE_SUBMITS,
        first_batch,
        late_batch,
    )
    assert rows(flagged_df, "order_id", "previous_order_id", "gap_seconds") == [
        ("b", "a", 480.0),
        ("c", "b", 120.0),
        ("e", "d", 600.0),
    ]


def test_batch_cleans_up_temporary_directories(spark, after):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    paths_before = set(checkpoint_dir.iterdir())
    flagged_df = after(
        customers.start_double_submits, customers.DOUBLE_SUBMITS, map(clean, "ab")
    )
    assert rows(flagged_df, "order_id") == ["b"]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_single_late_order_does_not_widen_history_scan(spark, namespace, plan_of):
    append_silver(
        namespace, *(clean(str(minute), minute) for minute in range(0, 3000, 10))
    )
    batch_df = made_up.make_dataframe(
        spark, [clean("old", 15), clean("new", 2990)], made_up.CLEAN_SCHEMA
    )
    history_df = namespace.read(SILVER).where(
        overlaps_time_ranges(batch_df, *["order_timestamp"] * 3, 600)
    )
    assert rows(history_df, "order_id") == ["10", "20", "2980", "2990"]
    assert "Or(And(GreaterThanOrEqual(order_timestamp" in plan_of(history_df)


def test_unranked_product_can_enter_top_n(after):
    def make_sales(**amounts):
        return [
            clean(name, product_name=name, total_amount=n)
            for name, n in amounts.items()
        ]

    start_stream = partial(monitors.start_hourly_top_products, places=2)
    ranking_df = after(
        start_stream,
        monitors.HOURLY_TOP_PRODUCTS,
        make_sales(a=9.0, b=8.0, c=7.0),
        make_sales(c=3.0),
    )
    assert rows(ranking_df, "place", "product_name", "total_revenue") == [
        (1, "c", 10),
        (2, "a", 9),
    ]


def test_trailing_windows_include_arbitrarily_late_orders(after):
    batches = [clean("1", 0), clean("2", 9000)], [clean("3", 4)]
    windows_df = after(
        monitors.start_trailing_orders, monitors.TRAILING_ORDERS, *batches
    )
    assert sum(rows(windows_df, "order_count")) == 15
    assert rows(windows_df.where("order_count = 2"), "window_start") == [
        timestamp_at(0)
    ]


def test_counts_distinct_customers_across_regions_and_batches(after):
    batches = [clean("1"), clean("2", customer_name="")], [
        clean("3"),
        clean("4", region=None),
    ]
    estimates_df = after(
        monitors.start_customer_estimates, monitors.CUSTOMER_ESTIMATES, *batches
    )
    assert rows(estimates_df) == [
        ("all", None, 4, 2),
        ("region", None, 1, 1),
        ("region", "Coast", 3, 2),
    ]


def test_frequent_values_count_replayed_batch_once(after):
    batches = [clean("1"), clean("2", product_name=None)], [clean("3")]
    summary_df = after(
        monitors.start_frequent_values, monitors.FREQUENT_VALUES, *batches
    )
    assert rows(frequent_values(summary_df)) == [
        ("customer_name", "Ada", 3, 3),
        ("product_name", "Kettle", 2, 3),
    ]


def test_updates_window_quarantine_rate_across_batches(namespace, once):
    for batch in (
        [raw(1, None, quantity=0)],
        [raw(2, "a"), raw(3, "a"), raw(4, "a", 4.9)],
    ):
        append_bronze(namespace, *batch)
        run_with_replay(
            monitors.start_quarantine_rate, namespace, once, monitors.QUARANTINE_RATE
        )
    assert rows(namespace.read(monitors.QUARANTINE_RATE)) == [
        (timestamp_at(0), 4, 1, 0, 1, 0, 1, 0.25)
    ]
