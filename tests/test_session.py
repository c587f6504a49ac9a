"""Test that jobs respect a caller-provided SparkSession's configuration and clean up afterwards."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import rows
from tillstream.queries.gold import gold_revenue_by_category_5min
from tillstream.schemas import ORDERS_BY_REGION, SILVER
from tillstream.session import (
    CHECKPOINT_DIR,
    SHUFFLE_PARTITIONS,
    materialize,
    overridden,
    create_scratch_folder,
    use_recommended_settings,
)
from tillstream.streaming.gold import start_regions
from tillstream.streaming.runner import (
    SOURCE_BYTES_PER_PARTITION,
    default_state_partitions,
    await_streams,
)
from tillstream.tables import Namespace


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_recommended_settings_do_not_override_user_config(spark):
    user_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    with use_recommended_settings(spark, {SHUFFLE_PARTITIONS: "999"}):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == user_partitions


def test_query_does_not_leak_config_streams_or_databases(spark, awkward_dir):
    session = spark.newSession()
    state_before = session.conf.getAll, session.catalog.listDatabases()
    result_df = gold_revenue_by_category_5min(session, awkward_dir)
    with pytest.raises(FileNotFoundError, match="missing"):
        gold_revenue_by_category_5min(session, f"{awkward_dir}/missing")
    assert (session.conf.getAll, session.catalog.listDatabases()) == state_before
    assert session.streams.active == []
    assert result_df.count() > 0


def test_small_state_uses_one_partition_per_core_on_cluster(
    spark, namespace, once, monkeypatch
):
    monkeypatch.setattr("tillstream.session._is_local", lambda _: False)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(SHUFFLE_PARTITIONS, 5 * cores)
    session_namespace = Namespace(session, namespace.name, namespace.root)
    orders_df = session.range(3).selectExpr("'Coast' AS region", "2D AS total_amount")
    session_namespace.append_table(SILVER).write(orders_df)
    await_streams(start_regions(session_namespace, once))
    assert rows(session_namespace.read(ORDERS_BY_REGION)) == [("Coast", 3, 6.0)]
    assert len(list(Path(once.checkpoints).rglob("1.delta*"))) == cores


def test_state_partitions_scale_with_source_size_up_to_shuffle_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [factor * cores * SOURCE_BYTES_PER_PARTITION for factor in (0, 2, 9)]
    with overridden(spark, {SHUFFLE_PARTITIONS: 5 * cores}):
        assert [default_state_partitions(spark, size) / cores for size in sizes] == [
            1,
            2,
            5,
        ]
