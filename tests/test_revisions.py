"""Test upserts of revised orders and the resulting aggregate updates."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.helpers import append_silver, rows, run_with_replay
from tests.made_up import clean
from tillstream.streaming import revisions
from tillstream.streaming.revisions import CURRENT_ORDERS, REVISED_REGIONS, REVISIONS
from tillstream.streaming.runner import await_streams
from tillstream.tables import KeyedTable


@pytest.fixture
def revise(spark, namespace):
    def append_revisions(*records):
        df = made_up.make_dataframe(spark, list(records), made_up.REVISIONS_SCHEMA)
        namespace.append_table(REVISIONS).write(df)

    return append_revisions


@pytest.fixture
def fail_before_writing(monkeypatch, namespace, once):
    """Return a function that runs a two-table job and injects a failure between its writes."""

    def run(start_stream, table_name):
        def failing_write(table, *args, original_write=KeyedTable.write):
            if table.location.name == table_name and len(args) > 1:
                raise OSError("storage is down")
            return original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="down"
        ):
            patch.setattr(KeyedTable, "write", failing_write)
            await_streams(start_stream(namespace, once))

    return run


def test_upsert_keeps_latest_batch_and_logs_each_merge_once(
    namespace, once, revise, fail_before_writing
):
    start_stream = partial(revisions.start_upsert, merge_log="merges")
    revise(
        clean("a", revision_no=5), clean("a", revision_no=4), clean(None, revision_no=6)
    )
    run_with_replay(start_stream, namespace, once, CURRENT_ORDERS)
    revise(clean("a", revision_no=1, total_amount=None), clean("b", revision_no=2))
    revise(clean(None, revision_no=3))
    fail_before_writing(start_stream, CURRENT_ORDERS)
    await_streams(start_stream(namespace, once))

    current_df = namespace.read(CURRENT_ORDERS)
    assert rows(current_df, "order_id", "revision_no") == [
        (None, 3),
        ("a", 1),
        ("b", 2),
    ]
    assert rows(namespace.read("merges").drop("batch_day", "revenue_parts")) == [
        (3, 1, 2, 3, 20.0, 1),
        (3, 2, 0, 2, 20.0, 0),
    ]


def test_upsert_key_columns_are_configurable(namespace, once, revise):
    revise(
        *(clean("a", revision_no=n, region=region) for n, region in enumerate("xxy"))
    )
    await_streams(revisions.start_upsert(namespace, once, keys=["order_id", "region"]))
    assert rows(namespace.read(CURRENT_ORDERS), "revision_no") == [1, 2]


def test_revisions_move_orders_between_regions(
    namespace, once, revise, fail_before_writing
):
    start_stream = revisions.start_revised_regions
    append_silver(namespace, clean("a", region="Hills"), clean("b", total_amount=None))
    revise(
        clean("a", revision_no=5, order_status="CANCELLED"), clean(None, revision_no=6)
    )
    run_with_replay(start_stream, namespace, once, REVISED_REGIONS)
    assert rows(revisions.read_revised_regions(namespace)) == [("Coast", 2, 1, 10.0)]

    revise(
        clean("a", revision_no=7, region=None), clean("new", revision_no=1, region=None)
    )
    fail_before_writing(start_stream, f"{REVISED_REGIONS}_versions")
    revise(clean("a", revision_no=2, region="stale"))
    await_streams(start_stream(namespace, once))
    assert rows(revisions.read_revised_regions(namespace)) == [
        (None, 2, 0, 20.0),
        ("Coast", 1, 0, None),
    ]
