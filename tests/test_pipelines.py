"""End-to-end tests for scheduled runs, retries, always-on streams, rebuilds and declared datasets."""

import time
from contextlib import closing
from dataclasses import replace
from graphlib import CycleError
from itertools import islice

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql
from tests.helpers import append_bronze, write_landing_file, for_query, rows
from tests.made_up import to_json_lines, raw, make_raw_order
from tillstream.operators.quality import ORDER_RULES
from tillstream.plans import repairs
from tillstream.plans.declarative import Dataset, declarative, order_datasets
from tillstream.plans.medallion import (
    MONITORS,
    build_pipeline_from_bronze,
    medallion,
    rebuild,
)
from tillstream.plans.repairs import queue_quantity_repairs
from tillstream.plans.type_drift import recover_drifted_values
from tillstream.queries.drill import FailOnce
from tillstream.queries.pipelines import stream_progress_metrics
from tillstream.queries.pipelines_sql import STREAM_INPUTS
from tillstream.schemas import (
    BRONZE,
    TOP_PRODUCTS,
    QUARANTINE,
    ORDERS_BY_REGION,
    REVENUE,
    SILVER,
)
from tillstream.session import materialize, overridden
from tillstream.streaming.customers import DOUBLE_SUBMITS, SESSIONS
from tillstream.streaming.gold import CLOSED_WINDOWS
from tillstream.streaming.monitors import FREQUENT_VALUES, HOURLY_TOP_PRODUCTS
from tillstream.streaming.progress import PROGRESS, recording_progress


def get_table_heads(namespace):
    return {table.name: table.head() for table in namespace.tables()}


def fast_triggers(pipeline):
    return {layer.name: "100 milliseconds" for layer in pipeline.layers}


def test_runs_ingest_new_files_and_fields_and_are_idempotent(site, namespace):
    pipeline = medallion(site)
    write_landing_file(
        site,
        "a.json",
        to_json_lines(make_raw_order("1"), make_raw_order("2", quantity=-1)),
    )
    pipeline.run_once()
    write_landing_file(
        site,
        "b.json",
        to_json_lines(make_raw_order("1"), make_raw_order("3", coupon="x")),
    )
    pipeline.run_once()
    assert rows(namespace.read(SILVER), "order_id", "coupon") == [
        ("1", None),
        ("3", "x"),
    ]
    assert rows(namespace.read(QUARANTINE), "order_id") == ["2"]
    assert rows(namespace.read(ORDERS_BY_REGION)) == [("Coast", 2, 20.0)]

    heads_before = get_table_heads(namespace)
    pipeline.run_once()
    assert get_table_heads(namespace) == heads_before


def test_typed_bronze_feeds_downstream_layers(site, namespace):
    site.set_up(declare_bronze=True)
    write_landing_file(
        site,
        "a.json",
        to_json_lines(
            make_raw_order("1", tags=["x"], points=3), make_raw_order("2", quantity="2")
        ),
    )
    medallion(site, infer_types=True).run_once()
    silver_df = namespace.read(SILVER).selectExpr("order_id", "points", "to_json(tags)")
    assert rows(silver_df) == [("1", 3, '["x"]')]
    assert rows(namespace.read(QUARANTINE), "_rescued") == [[("quantity", "2")]]


def test_declared_datasets_persist_inferred_types_between_runs(site, namespace):
    pipeline = declarative(site, infer_types=True)
    write_landing_file(site, "a.json", to_json_lines(make_raw_order(7)))
    pipeline.run_once()
    write_landing_file(
        site,
        "b.json",
        to_json_lines(
            make_raw_order(8, total_amount="4"), make_raw_order(9, quantity=2.0)
        ),
    )
    pipeline.run_once()
    assert {("order_id", "bigint"), ("quantity", "bigint")} < set(
        namespace.read(BRONZE).dtypes
    )
    assert rows(namespace.read(SILVER), "order_id", "_rescued") == [
        ("7", None),
        ("8", [("total_amount", "4")]),
    ]
    assert rows(namespace.read(TOP_PRODUCTS)) == [("Kettle", "Kitchen", 10.0, 4)]


def test_type_drift_recovery_is_idempotent_and_pipeline_resumes(site, namespace):
    pipeline = medallion(site, infer_types=True)
    write_landing_file(
        site, "a.json", to_json_lines(make_raw_order("1", 600)), minute=0
    )
    pipeline.run_once()
    write_landing_file(
        site,
        "b.json",
        to_json_lines(
            make_raw_order("2", quantity="3"), make_raw_order("3", total_amount="4")
        ),
        minute=1,
    )
    pipeline.run_once()
    assert rows(namespace.read(ORDERS_BY_REGION)) == [("Coast", 2, 10.0)]

    assert recover_drifted_values(site) == ["quantity", "total_amount"]
    assert namespace.read(QUARANTINE).isEmpty()
    assert rows(namespace.read(REVENUE), "order_count", "revenue") == [
        (1, 10.0),
        (2, 14.0),
    ]
    heads_after_recovery = get_table_heads(namespace)
    assert recover_drifted_values(site) == []
    assert get_table_heads(namespace) == heads_after_recovery

    write_landing_file(
        site,
        "c.json",
        to_json_lines(make_raw_order("2"), make_raw_order("4", quantity="1")),
        minute=2,
    )
    pipeline.run_once()
    assert rows(namespace.read(BRONZE), "order_id") == ["1", "2", "2", "3", "4"]
    assert rows(namespace.read(TOP_PRODUCTS)) == [("Kettle", "Kitchen", 34.0, 8)]


def test_recovery_does_not_reaggregate_rebuilt_windows(
    site, namespace, monkeypatch, plan_of
):
    plans = []

    def materialize_spy(corrections_df):
        plans.append(plan_of(corrections_df))
        return materialize(corrections_df)

    monkeypatch.setattr(repairs, "materialize", materialize_spy)
    site.set_up(declare_bronze=True)
    drifted = make_raw_order("2", quantity="3", category=None)
    pre_epoch = make_raw_order("3", order_timestamp="1969-12-31T23:52:30Z")
    orders = (
        make_raw_order("1", 600),
        drifted,
        drifted,
        pre_epoch,
        make_raw_order(None, quantity="1"),
    )
    write_landing_file(site, "a.json", to_json_lines(*orders))
    medallion(site, infer_types=True).run_once()

    assert recover_drifted_values(site) == ["quantity"]
    assert rows(namespace.read(REVENUE), "order_count") == [1, 1, 1]
    (plan,) = plans
    assert "LessThan(order_timestamp" in plan and "LessThan(window_start" in plan


@pytest.mark.parametrize("layers", [["bronze"], ["bronze", "silver", "gold"]])
def test_recovery_without_drift_still_backfills_late_orders(site, namespace, layers):
    pipeline = medallion(site, infer_types=True)
    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1", 20)), minute=0)
    pipeline.run_once()
    write_landing_file(
        site,
        "b.json",
        to_json_lines(make_raw_order("late", 9.99), make_raw_order("in time", 10)),
        minute=1,
    )
    pipeline.only(*layers).run_once()
    assert recover_drifted_values(site) == []
    assert rows(namespace.read(REVENUE), "order_count") == [1, 1, 1]


def test_records_every_batch_regardless_of_progress_retention(spark, site, namespace):
    for minute in range(5):
        write_landing_file(
            site, f"{minute}.json", to_json_lines(make_raw_order("1")), minute
        )
    low_retention = overridden(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": 2}
    )
    with low_retention, recording_progress(namespace):
        medallion(site, max_batch_bytes=1).only("bronze").run_once()
    assert rows(namespace.read(PROGRESS), "batch_id", "input_rows") == [
        (n, 1) for n in range(5)
    ]


@for_query(stream_progress_metrics)
def test_progress_counts_each_input_row_once(result, data_dir):
    assert_matches_sql(result.select(["target", "input_rows"]), STREAM_INPUTS, data_dir)
    for stream in result.to_pylist():
        assert stream["rows_per_second"] * stream["seconds"] == pytest.approx(
            stream["input_rows"]
        )
        assert stream["batches"] > 0 or stream["input_rows"] == 0


def test_downstream_layers_do_not_start_when_retries_are_exhausted(site, namespace):
    attempts = []

    def always_fail(table, tag):
        attempts.append(tag.batch_id)
        raise OSError("storage is down")

    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
    with pytest.raises(StreamingQueryException, match="storage is down"):
        medallion(site).run_once(options=site.stream_options(after_write=always_fail))
    assert attempts == [0, 0, 0]
    assert rows(namespace.read(BRONZE), "order_id") == ["1"]
    assert not namespace.exists(SILVER)


def test_layer_is_stopped_on_timeout(spark, site):
    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
    slow_options = site.stream_options(after_write=lambda table, tag: time.sleep(2))
    with pytest.raises(TimeoutError):
        medallion(site).run_once(retries=0, timeout_seconds=1, options=slow_options)
    assert spark.streams.active == []


@pytest.mark.parametrize("variant", [medallion, declarative])
def test_always_on_streams_ingest_new_files_and_fields_and_resume(
    spark, site, namespace, variant
):
    pipeline = variant(site)
    with pipeline.start(fast_triggers(pipeline)) as streams:
        write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
        streams.catch_up()
        assert rows(namespace.read(ORDERS_BY_REGION), "order_count") == [1]
        write_landing_file(
            site,
            "later.json",
            to_json_lines(make_raw_order("3", coupon="x", region="Hills")),
        )
        streams.catch_up()
        assert rows(namespace.read(SILVER), "order_id", "coupon") == [
            ("1", None),
            ("3", "x"),
        ]
        assert all(stream["active"] for stream in streams.status())
    assert spark.streams.active == []

    write_landing_file(
        site, "b.json", to_json_lines(make_raw_order("1"), make_raw_order("2"))
    )
    resumed = pipeline.run_once()
    assert [stream["id"] for stream in resumed.status()] == [
        query.id for query in streams.queries
    ]
    assert rows(namespace.read(ORDERS_BY_REGION), "order_count") == [1, 2]


def test_serve_handles_schema_evolution_and_transient_failure(
    spark, site, namespace, monkeypatch
):
    pipeline = build_pipeline_from_bronze(site)
    append_bronze(namespace, raw(1, "a"))
    pipeline.run_once()
    bronze = namespace.append_table(BRONZE)
    silver = namespace.append_table(SILVER)
    with_coupon_df = bronze.read().withColumn("coupon", lit("x"))

    def fail_once(*args):
        monkeypatch.undo()
        raise OSError("storage is down")

    with closing(
        pipeline.serve(fast_triggers(pipeline), check_seconds=0)
    ) as health_checks:
        streams = next(health_checks)
        assert next(health_checks) is streams
        bronze.write(with_coupon_df)
        streams = next(health_checks)
        bronze.write(with_coupon_df.withColumn("order_id", lit("b")))
        streams.catch_up()

        monkeypatch.setattr(silver, "write", fail_once)
        append_bronze(namespace, raw(3, "c"))
        with pytest.raises(StreamingQueryException):
            streams.catch_up()
        next(health_checks).catch_up()
    assert rows(silver.read(), "order_id", "coupon") == [
        ("a", None),
        ("b", "x"),
        ("c", None),
    ]
    assert spark.streams.active == []


def test_serve_raises_when_retries_are_exhausted(spark, site, namespace):
    append_bronze(namespace, raw(1, "a"))
    pipeline = build_pipeline_from_bronze(
        site, {"faulty": "raise_error('cannot judge') IS NULL"}
    )
    with pytest.raises(StreamingQueryException, match="cannot judge"):
        list(islice(pipeline.serve(retries=1, check_seconds=0.5), 240))
    assert spark.streams.active == []


def test_rebuild_applies_new_rules_and_pipeline_resumes(site, namespace):
    append_bronze(
        namespace, raw(1, "a", region=None), raw(2, "b", region=None), raw(3, "c", 60)
    )
    build_pipeline_from_bronze(site, monitors=MONITORS).run_once()
    assert rows(namespace.read(DOUBLE_SUBMITS), "order_id") == ["b"]
    bronze_head = namespace.append_table(BRONZE).head()
    silver_snapshot_df = namespace.read(SILVER)

    stricter_rules = ORDER_RULES | {"region": "region IS NOT NULL"}
    for _ in range(2):
        rebuild(site, stricter_rules)
        assert rows(namespace.read(SILVER), "order_id") == ["c"]
        assert rows(namespace.read(QUARANTINE), "order_id") == ["a", "b"]
        assert rows(namespace.read(ORDERS_BY_REGION)) == [("Coast", 1, 10.0)]
        assert rows(namespace.read(REVENUE), "order_count") == [1]
    assert namespace.append_table(BRONZE).head() == bronze_head
    assert silver_snapshot_df.count() == 3

    append_bronze(namespace, raw(4, "a", 61, quantity=1), raw(5, "c", 61))
    build_pipeline_from_bronze(site, stricter_rules, monitors=MONITORS).run_once()
    assert rows(namespace.read(SILVER), "ingest_no") == [3, 4]
    assert rows(namespace.read(TOP_PRODUCTS), "total_units_sold") == [3]
    assert rows(namespace.read(HOURLY_TOP_PRODUCTS), "total_units_sold") == [3]
    assert rows(namespace.read(SESSIONS), "order_count") == [2]
    assert rows(namespace.read(FREQUENT_VALUES), "total_orders") == [2, 2]
    assert namespace.read(DOUBLE_SUBMITS).isEmpty()
    assert namespace.read(CLOSED_WINDOWS).isEmpty()


def test_rebuild_reads_only_bronze_and_ignores_queued_repairs(site, namespace):
    append_bronze(namespace, raw(1, "a", quantity="three", total_amount=15))
    build_pipeline_from_bronze(site).run_once()
    queue_quantity_repairs(namespace)
    append_bronze(namespace, raw(2, "a"))
    rebuild(site)
    assert rows(namespace.read(SILVER), "ingest_no") == [2]
    assert rows(namespace.read(ORDERS_BY_REGION)) == [("Coast", 1, 10.0)]


def test_declared_datasets_run_in_dependency_order(spark, site, namespace):
    write_landing_file(
        site,
        "a.json",
        to_json_lines(
            make_raw_order("1", order_timestamp=None),
            make_raw_order("2"),
            make_raw_order(None),
        ),
    )
    fail_once_options = site.stream_options(
        after_write=FailOnce([SILVER, TOP_PRODUCTS])
    )
    declarative(site, order_datasets()[::-1]).run_once(options=fail_once_options)
    assert rows(namespace.read(TOP_PRODUCTS), "total_revenue") == [20.0]
    assert rows(namespace.read(REVENUE), "revenue") == [10.0]
    assert not namespace.exists(QUARANTINE)
    for dataset in order_datasets():
        table = spark.catalog.getTable(namespace.qualified(dataset.name))
        assert table.description == dataset.comment


def test_invalid_definitions_are_rejected_before_execution(site):
    dataset = Dataset("a", "Reads b.", ["b"])
    with pytest.raises(CycleError):
        declarative(site, [dataset, replace(dataset, name="b", inputs=["a"])])
    with pytest.raises(ValueError, match="same name"):
        declarative(site, [dataset, dataset])
    with pytest.raises(ValueError, match="platinum"):
        medallion(site).start({"platinum": "1 second"})
