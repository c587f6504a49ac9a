"""Test physical plan properties that matter at scale but are not noticeable on small datasets."""

import re
from itertools import pairwise

import pytest

from tests import made_up
from tests.helpers import append_silver, rows
from tests.made_up import timestamp_at, clean, to_json_lines, raw, make_raw_order
from tillstream.plans import dashboard
from tillstream.queries import bronze, gold, pipelines, quality, sales, silver
from tillstream.session import overridden


@pytest.mark.parametrize(
    "report",
    [
        bronze.source_file_lineage,
        bronze.landing_feed_gaps,
        gold.approx_ingest_lag_quantiles,
        quality.bronze_column_profile,
        quality.conflicting_copies,
        quality.quarantine_reason_summary,
        quality.quarantine_resolution,
        quality.silver_cast_failures,
        quality.variant_disagreements,
        sales.revenue_series_filled,
        sales.product_category_conflicts,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_wide_columns(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(report(spark, awkward_dir))
    for forbidden in ("Python", "Cartesian", "NestedLoop", "gift_note", "body"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "report", [sales.top_products_per_region, quality.quarantine_review_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(report(spark, awkward_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_skewed_ids_are_partially_aggregated_before_every_shuffle(
    spark, awkward_dir, capsys
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        quality.conflicting_copies(spark, awkward_dir).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        child for line, child in pairwise(plan_lines) if "Exchange" in line
    ]
    assert shuffle_inputs and all("partial_" in line for line in shuffle_inputs)
    assert not any("Join" in line for line in plan_lines)


def test_latest_ingested_query_avoids_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(bronze.bronze_latest_ingested(spark, awkward_dir))


def test_recent_order_count_pushes_down_timestamp_filter(namespace, plan_of):
    append_silver(namespace, clean("1"))
    plan = plan_of(dashboard.orders_last_5_min(namespace))
    assert "GreaterThanOrEqual(order_timestamp" in plan
    assert "ReadSchema: struct<order_timestamp:timestamp>" in plan


def test_small_upsert_does_not_rewrite_or_shuffle_large_table(
    spark, namespace, plan_of
):
    table = namespace.keyed_table("numbers", ["id"])
    table.write(spark.range(100_000))
    files_before = set(table.read().inputFiles())
    table.write(spark.range(3))
    assert files_before < set(table.read().inputFiles())
    assert "BroadcastHashJoin LeftAnti" in plan_of(table.read())


def test_separate_jobs_size_report_scans_each_appended_batch_once(
    spark, tmp_path, plan_of
):
    # One synthetic file per day: nulls and a corrupt line, an empty file, then duplicate orders.
    bodies = [
        to_json_lines(make_raw_order("1", total_amount=None), make_raw_order(None))
        + "{cut",
        "",
        to_json_lines(
            make_raw_order("1"), make_raw_order("2", region=None), make_raw_order("2")
        ),
    ]
    files = [
        {
            "file_name": f"{day}.json",
            "landed_at": timestamp_at(day * 24 * 60),
            "body": body,
        }
        for day, body in enumerate(bodies)
    ]
    made_up.make_dataframe(spark, files, made_up.FILES_SCHEMA).write.parquet(
        f"{tmp_path}/order_files.parquet"
    )
    sizes_df = pipelines.medallion_separate_jobs(spark, str(tmp_path))
    scans = re.findall(
        r"Location: .*/(?:landed|accepted|rejected)/.*", plan_of(sizes_df)
    )
    assert scans and len(scans) == len(set(scans))

    actual = {(day, job): tuple(metrics) for day, job, *metrics in rows(sizes_df)}
    days = [file["landed_at"].date() for file in files]
    assert [[actual[day, job] for job in pipelines.LAYERS] for day in days] == [
        [(3, 0, 0, 0, 0), (3, 2, 1, 0, 0), (3, 2, 1, 1, 0)],
        [(3, 2, 1, 1, 0), (3, 2, 1, 1, 0), (3, 2, 1, 1, 0)],
        [(6, 2, 1, 1, 0), (6, 2, 2, 1, 0), (6, 2, 2, 2, 10)],
    ]


@pytest.mark.parametrize(
    "total_amount, expected", [(15, [(3, "b", 3, None)]), (None, [])]
)
def test_repaired_orders_are_returned_without_full_silver_scan(
    spark, tmp_path, total_amount, expected
):
    invalid_fields = {"quantity": None, "total_amount": total_amount}
    orders = [raw(1, "a")]
    orders += [
        raw(n, key, **invalid_fields)
        for n, key in enumerate(["a", "b", "b", None], start=2)
    ]
    made_up.make_dataframe(spark, orders, made_up.RAW_SCHEMA).write.parquet(
        f"{tmp_path}/raw_orders.parquet"
    )
    repaired_df = silver.quarantine_repair_merge(spark, str(tmp_path))
    assert (
        rows(repaired_df, "ingest_no", "order_id", "quantity", "raw_quantity")
        == expected
    )
    scanned_df = spark.read.schema("order_id string").parquet(*repaired_df.inputFiles())
    assert "a" not in rows(scanned_df)
