"""Tests for dashboard row ordering, current-time handling and refreshes."""

import time
from datetime import UTC, datetime

import pytest

from tests.comparison import query_rows
from tests.helpers import append_bronze, append_silver, for_query, rows
from tests.made_up import timestamp_at, clean, raw
from tillstream.plans import dashboard
from tillstream.plans.compaction import compact_by_day
from tillstream.plans.medallion import build_pipeline_from_bronze
from tillstream.queries.dashboard import dashboard_live_refresh
from tillstream.queries.pipelines_sql import REGIONS_FROM_FILES
from tillstream.tables import Namespace


def test_panels_are_sorted_and_refresh_at_configured_interval(site, namespace):
    amounts = {"a": None, "c": 5.001, "b": 5.0, "d": 9.0}
    orders = [
        raw(i, name, 5 * i, product_name=name, region=name, total_amount=amount)
        for i, (name, amount) in enumerate(amounts.items())
    ]
    append_bronze(namespace, *orders)
    build_pipeline_from_bronze(site).run_once()
    panels = dashboard.build_panels(namespace)
    assert {name: panel.toArrow()[0].to_pylist() for name, panel in panels.items()} == {
        "revenue_over_time": [
            timestamp_at(15),
            timestamp_at(10),
            timestamp_at(5),
            timestamp_at(0),
        ],
        "top_products": ["d", "b", "c", "a"],
        "orders_by_region": ["d", "c", "b", "a"],
        "orders_last_5_min": [0],
        "quarantined_records": [0],
    }

    start_time = time.monotonic()
    refreshes = dashboard.iter_refreshes(namespace, every_seconds=3)
    assert (
        rows(dashboard.read_panel_snapshot(namespace, next(refreshes)), "refresh_no")
        == [0] * 14
    )
    assert (
        rows(dashboard.read_panel_snapshot(namespace, next(refreshes)), "refresh_no")
        == [1] * 14
    )
    assert time.monotonic() - start_time >= 3
    assert rows(dashboard.read_panel_snapshot(namespace), "refresh_no") == [1] * 14
    assert "revenue_over_time" not in rows(namespace.read(dashboard.PANELS), "panel")
    assert len(namespace.stored_table(dashboard.PANELS).superseded_folders()) == 1


def test_sql_from_another_catalog_reads_latest_data_after_many_upserts(
    spark, site, namespace
):
    append_bronze(namespace, raw(1, "a"), raw(2, None))
    build_pipeline_from_bronze(site).run_once()
    reader = Namespace(spark, f"{namespace.name}_reader", namespace.root).create()
    for table in map(namespace.stored_table, site.tables.gold):
        snapshot_df = table.read()
        for _ in range(40 if table.keys == ("region",) else 16):
            table.write(snapshot_df)
    compact_by_day(namespace)
    append_bronze(namespace, raw(3, "b"), raw(4, None))
    build_pipeline_from_bronze(site).run_once()

    for name in site.tables[1:]:
        assert rows(spark.sql(f"FROM {reader.qualified(name)}")) == rows(
            namespace.read(name)
        )
    assert rows(spark.table(reader.qualified(site.tables.regions))) == [
        ("Coast", 2, 20.0)
    ]


def test_orders_last_5_min_uses_current_time_unless_overridden(namespace):
    recent_order = clean("3", order_timestamp=datetime.now(UTC))
    append_silver(namespace, clean("1", 4.99), clean("2", 5), recent_order)
    assert rows(dashboard.orders_last_5_min(namespace)) == [1]
    assert rows(dashboard.orders_last_5_min(namespace, now=timestamp_at(10))) == [2]


@for_query(dashboard_live_refresh)
def test_live_refresh_counts_are_monotonic_and_reach_final_totals(result, data_dir):
    counts_per_refresh_sql = """
        SELECT coalesce(sum(order_count) FILTER (panel = 'orders_by_region'), 0),
               sum(quarantined_records)
        FROM result GROUP BY refresh_no ORDER BY refresh_no
    """
    order_counts, quarantine_counts = map(
        list, zip(*query_rows(counts_per_refresh_sql, data_dir, result))
    )
    assert order_counts == sorted(order_counts)
    assert quarantine_counts == sorted(quarantine_counts)

    latest_regions_sql = """
        SELECT region, order_count, total_revenue FROM result
        WHERE panel = 'orders_by_region' AND refresh_no = (SELECT max(refresh_no) FROM result)
        ORDER BY region
    """
    expected = query_rows(f"{REGIONS_FROM_FILES} ORDER BY region", data_dir, result)
    assert query_rows(latest_regions_sql, data_dir, result) == [
        pytest.approx(row) for row in expected
    ]
