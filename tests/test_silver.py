"""Test both variants of the silver layer across micro-batches and restarts."""

import re
from functools import partial
from pathlib import Path

from pyspark import SparkFiles

from tests.helpers import append_bronze, rows, run_with_replay
from tests.made_up import raw
from tillstream.operators.dedup import StreamingDeduplicator
from tillstream.operators.quality import ORDER_EXPECTATIONS, cast_order_fields
from tillstream.plans.repairs import queue_quantity_repairs
from tillstream.schemas import BRONZE, QUARANTINE, SILVER
from tillstream.streaming.expectations import (
    summarize_expectations,
    expectations_table,
    start_validated_stream,
)
from tillstream.streaming.runner import await_streams
from tillstream.streaming.silver import start_accepted, start_quarantine


def test_dedup_keeps_first_valid_record(namespace, once):
    append_bronze(namespace, raw(2, "a"), raw(1, "a"), raw(3, "b", quantity=None))
    run_with_replay(start_accepted, namespace, once, SILVER)
    append_bronze(
        namespace, raw(4, "a", 100_000), raw(6, "b"), raw(5, "b"), raw(7, "A")
    )
    run_with_replay(start_accepted, namespace, once, SILVER)
    append_bronze(namespace, raw(8, "b"))
    await_streams(start_accepted(namespace, once))
    assert rows(namespace.read(SILVER), "ingest_no", "order_id") == [
        (1, "a"),
        (5, "b"),
        (7, "A"),
    ]


def test_id_count_prunes_columns_and_aggregates_before_shuffle(namespace, once, capsys):
    append_bronze(namespace, raw(1, "a"), raw(2, "a"))
    (query,) = await_streams(start_accepted(namespace, once)).queries
    query.explain()
    plan = capsys.readouterr().out

    scans = [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"Scan parquet \S+", plan)
    ]
    assert [len(scan) > 4 for scan in scans] == [True, False], plan
    assert scans[1] == {"order_id", "customer_name", "quantity", "order_timestamp"}
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan.partition("Exchange")[2]
    )


def test_state_stores_do_not_preallocate_disk_space(namespace, once):
    append_bronze(namespace, raw(1, "a"))
    await_streams(start_accepted(namespace, once))
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    allocated_bytes = [
        512 * file.stat().st_blocks for file in local_dir.rglob("MANIFEST-*")
    ]
    assert allocated_bytes and max(allocated_bytes) < 1 << 20


def test_every_invalid_record_is_quarantined_exactly_once(namespace, once):
    append_bronze(namespace, raw(1, "a"), raw(2, "b", quantity=None))
    await_streams(start_quarantine(namespace, once))
    append_bronze(namespace, raw(3, "b", quantity=-1, customer_name=None))
    run_with_replay(start_quarantine, namespace, once, QUARANTINE)
    assert rows(namespace.read(QUARANTINE), "ingest_no", "_reject_reasons") == [
        (2, ["quantity"]),
        (3, ["customer_name", "quantity"]),
    ]


def test_bounded_state_evicts_expired_ids_without_dropping_orders(
    spark, namespace, once
):
    start_stream = partial(start_accepted, remember_seconds=600)
    append_bronze(namespace, raw(1, "a", 9.9), raw(2, "b", 10))
    await_streams(start_stream(namespace, once))
    append_bronze(namespace, raw(3, "a", 19.8), raw(4, "b", 19.9), raw(5, "c", 500))
    run_with_replay(start_stream, namespace, once, SILVER)
    append_bronze(
        namespace, raw(6, "a", 501), raw(7, "c", 501), raw(8, "loaded long ago", 1)
    )
    await_streams(start_stream(namespace, once))

    assert rows(namespace.read(SILVER), "ingest_no") == [1, 2, 5, 6, 8]
    state_df = spark.read.format("statestore").load(f"{once.checkpoints}/{SILVER}/0")
    assert set(rows(state_df, "key.key")) == {"a", "c"}


def test_expectations_apply_after_dedup_and_count_replayed_batch_once(namespace, once):
    def start_stream(namespace, options):
        typed_df = cast_order_fields(namespace.stream(BRONZE))
        silver = namespace.append_table(SILVER)
        return start_validated_stream(
            namespace, options, typed_df, silver, ORDER_EXPECTATIONS, "order_id"
        )

    append_bronze(namespace, raw(1, "hidden", quantity=None), raw(2, None, quantity=0))
    await_streams(start_stream(namespace, once))
    append_bronze(
        namespace,
        raw(3, "hidden"),
        raw(4, None),
        raw(5, "timeless", order_timestamp="?"),
    )
    run_with_replay(start_stream, namespace, once, SILVER)

    assert rows(namespace.read(SILVER), "order_id") == ["timeless"]
    log_df = namespace.read(expectations_table(SILVER))
    assert rows(summarize_expectations(log_df, ORDER_EXPECTATIONS)) == [
        ("valid_customer", 3, 0, 2),
        ("valid_order_id", 2, 1, 2),
        ("valid_quantity", 1, 2, 2),
    ]


def test_repaired_order_is_inserted_once_and_later_duplicates_are_dropped(
    namespace, once
):
    append_bronze(
        namespace,
        raw(1, "fixable", quantity="three", total_amount=15),
        raw(2, "accepted", quantity=0, total_amount=15),
        raw(3, "accepted"),
        raw(4, "fraction", quantity=0, total_amount=12),
        raw(5, "refund", quantity=0, unit_price=-5, total_amount=-15),
    )
    await_streams(start_accepted(namespace, once))
    assert rows(queue_quantity_repairs(namespace), "raw_quantity") == ["three"]
    assert queue_quantity_repairs(namespace).isEmpty()
    await_streams(start_accepted(namespace, once))

    append_bronze(namespace, raw(6, "fixable"))
    await_streams(start_accepted(namespace, once))
    assert rows(namespace.read(SILVER), "order_id", "quantity") == [
        ("accepted", 2),
        ("fixable", 3),
    ]


def test_batch_is_materialized_once_before_concurrent_scans(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_computed.add(1)
        return row

    batch = [("a", (2,), None), ("a", (1,), None), ("a", None, 2), ("b", (3,), None)]
    batch += [("b", None, 1)]
    source_rdd = spark.sparkContext.parallelize(batch, 2).map(count_row)
    batch_df = spark.createDataFrame(
        source_rdd, "key string, row struct<no long>, seen long"
    )
    with StreamingDeduplicator("id", ["no"]).select(batch_df) as deduped_df:
        assert rows_computed.value == len(batch)
        assert rows(deduped_df) == [1, 3]
    assert rows_computed.value == len(batch)


def test_duplicate_keys_are_computed_once_per_batch(spark, capsys):
    batch = [(None, (2,), None), (None, (1,), None), (None, None, 2)]
    batch += [("twice", (3,), None), ("twice", (3,), None), ("twice", None, 2)]
    batch += [
        ("known", (4,), None),
        ("known", None, 2),
        ("", (5,), None),
        ("", None, 1),
    ]
    batch_df = spark.createDataFrame(
        batch, "key string, row struct<no long>, seen long"
    )
    with StreamingDeduplicator("id", ["no"]).select(batch_df) as deduped_df:
        assert sorted(seq_no for (seq_no,) in deduped_df.collect()) == [1, 3, 5]
        deduped_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("InMemoryTableScan") == 2
        and "ReusedExchange" in executed_plan
    )

    with StreamingDeduplicator("id", ["no"]).select(batch_df.limit(0)) as deduped_df:
        assert rows(deduped_df) == []
