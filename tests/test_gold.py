"""Tests for Gold tables across micro-batches, restarts and late-arriving data."""

from tests.helpers import append_silver, rows, run_with_replay
from tests.made_up import timestamp_at, clean
from tillstream.plans.repairs import backfill_revenue, reconcile_gold
from tillstream.schemas import TOP_PRODUCTS, ORDERS_BY_REGION, REVENUE
from tillstream.streaming import gold
from tillstream.streaming.progress import PROGRESS, recording_progress
from tillstream.streaming.runner import await_streams


def test_running_totals_count_late_and_replayed_orders_once(namespace, once):
    append_silver(
        namespace, clean("1", 9000, region=None), clean("2", 9000, total_amount=None)
    )
    await_streams(
        gold.start_regions(namespace, once), gold.start_products(namespace, once)
    )
    append_silver(namespace, clean("3", 0, region=None, category=None))
    run_with_replay(gold.start_regions, namespace, once, ORDERS_BY_REGION)
    run_with_replay(gold.start_products, namespace, once, TOP_PRODUCTS)
    assert rows(namespace.read(ORDERS_BY_REGION)) == [
        (None, 2, 20.0),
        ("Coast", 1, None),
    ]
    assert rows(namespace.read(TOP_PRODUCTS)) == [
        ("Kettle", None, 10.0, 2),
        ("Kettle", "Kitchen", 10.0, 4),
    ]


def test_window_closes_at_watermark_and_backfill_recovers_late_orders(namespace, once):
    def get_window_counts():
        return rows(namespace.read(REVENUE), "window_start", "order_count")

    def get_mismatched_tables():
        return rows(reconcile_gold(namespace).where("NOT agrees"), "gold_table")

    append_silver(namespace, clean("1", 9), clean("2", 20))
    await_streams(*gold.start_gold(namespace, once))
    append_silver(
        namespace, clean("missed", 0), clean("closed", 9.99), clean("in time", 10)
    )
    with recording_progress(namespace):
        await_streams(*gold.start_gold(namespace, once))
    assert get_window_counts() == [
        (timestamp_at(5), 1),
        (timestamp_at(10), 1),
        (timestamp_at(20), 1),
    ]
    assert get_mismatched_tables() == [REVENUE]
    assert dict(rows(namespace.read(PROGRESS), "target", "late_groups"))[REVENUE] == 2

    assert rows(backfill_revenue(namespace, since=timestamp_at(7))) == [
        (timestamp_at(5), "Kitchen", 1, 10.0, 2, 20.0)
    ]
    assert rows(backfill_revenue(namespace)) == [
        (timestamp_at(0), "Kitchen", 0, None, 1, 10.0)
    ]
    assert backfill_revenue(namespace).isEmpty()

    append_silver(namespace, clean("3", 21))
    await_streams(*gold.start_gold(namespace, once))
    assert get_window_counts() == [
        (timestamp_at(0), 1),
        (timestamp_at(5), 2),
        (timestamp_at(10), 1),
        (timestamp_at(20), 2),
    ]
    assert get_mismatched_tables() == []


def test_open_windows_persist_across_restarts_and_are_appended_once(namespace, once):
    append_silver(namespace, clean("1", 0), clean("2", 6), clean("3", 15))
    await_streams(gold.start_closed_windows(namespace, once))
    assert rows(namespace.read(gold.CLOSED_WINDOWS), "window_start") == [
        timestamp_at(0)
    ]

    append_silver(namespace, clean("too late", 1), clean("4", 7), clean("5", 29))
    run_with_replay(gold.start_closed_windows, namespace, once, gold.CLOSED_WINDOWS)
    closed_windows_df = namespace.read(gold.CLOSED_WINDOWS)
    assert rows(closed_windows_df, "window_start", "order_count") == [
        (timestamp_at(0), 1),
        (timestamp_at(5), 2),
    ]


def test_update_log_has_cumulative_totals_for_updated_products_only(namespace, once):
    append_silver(namespace, clean("1"), clean("2", product_name="Pan"))
    await_streams(gold.start_product_updates(namespace, once))
    append_silver(namespace, clean("3"))
    run_with_replay(gold.start_product_updates, namespace, once, gold.PRODUCT_UPDATES)
    updates_df = namespace.read(gold.PRODUCT_UPDATES)
    assert rows(updates_df, "batch_id", "product_name", "total_revenue") == [
        (0, "Kettle", 10.0),
        (0, "Pan", 10.0),
        (1, "Kettle", 20.0),
    ]
