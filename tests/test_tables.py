"""Tests for stored tables: atomic and exactly-once writes, time travel, and the catalog."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, xxhash64

from tests import made_up
from tests.helpers import rows
from tillstream.streaming.runner import await_streams, start_stream
from tillstream.tables import DELETED, Namespace


@pytest.fixture
def pairs(spark):
    def make_df(*values):
        schema = pa.schema({"key": pa.string(), "n": pa.int32()})
        return made_up.make_dataframe(
            spark, [{"key": key, "n": n} for key, n in values], schema
        )

    return make_df


@pytest.fixture
def log(namespace):
    return namespace.append_table("things", "Some 'things'.")


@pytest.fixture
def keyed(namespace):
    return namespace.keyed_table("things", ["key"], "Some 'things'.")


@pytest.fixture(params=["log", "keyed"])
def table(request):
    return request.getfixturevalue(request.param)


def test_first_non_empty_write_creates_queryable_table(spark, namespace, table, pairs):
    assert table.write(pairs()) is None
    assert not namespace.exists("things")

    table.write(pairs(("a", 1)))
    assert rows(spark.sql(f"SELECT * FROM {namespace.name}.things")) == [("a", 1)]


def test_table_comment_is_preserved_after_first_write(spark, table, pairs):
    table.create("key string, n int")
    assert spark.table(table.name).dtypes == pairs().dtypes
    assert rows(spark.table(table.name)) == rows(table.read()) == []

    table.write(pairs(("a", 1)))
    table.create("other int")
    assert rows(spark.table(table.name)) == [("a", 1)]
    assert spark.catalog.getTable(table.name).description == "Some 'things'."


def test_keyed_table_rejects_incremental_reads(namespace, keyed, pairs):
    keyed.write(pairs(("a", 1)))
    with pytest.raises(ValueError, match="append-only"):
        namespace.read("things", since=1)


def test_failed_write_leaves_no_commit_or_files(spark, table, pairs, tmp_path):
    version_before = table.write(pairs(("a", 1)))
    files_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) key", "int(1 / (3 - id)) n"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert table.head() == version_before
    assert set(tmp_path.rglob("*")) == files_before


def test_snapshots_are_isolated_from_later_writes(namespace, table, pairs):
    first_version = table.write(pairs(("a", 1)))
    snapshot_df = namespace.read("things")
    table.write(pairs(("a", 2)))
    assert rows(snapshot_df) == rows(table.read(first_version.number)) == [("a", 1)]
    with pytest.raises(LookupError):
        table.read(99)


def test_append_allows_new_columns_but_rejects_type_changes(spark, log, pairs):
    log.write(pairs(("a", 1)))
    log.write(pairs(("b", 2)).withColumn("new", lit("x")))
    assert (
        rows(log.read())
        == rows(spark.table(log.name))
        == [("a", 1, None), ("b", 2, "x")]
    )
    with pytest.raises(TypeError, match="is int"):
        log.write(pairs(("c", 3)).withColumn("n", lit("three")))


def test_stream_reads_appends_exactly_once_across_rewrite(namespace, once, log, pairs):
    sink = namespace.append_table("copy")
    log.write(pairs(("a", 1)))
    await_streams(start_stream(namespace.stream("things"), sink, once))
    unread_version = log.write(pairs(("b", 2)))
    log.rewrite(unread_version, log.read().withColumn("part", lit(0)), "part")
    log.write(pairs(("c", 3)))
    await_streams(start_stream(namespace.stream("things"), sink, once))
    assert rows(sink.read(), "key") == rows(log.read(), "key") == ["a", "b", "c"]


def test_upsert_handles_updates_inserts_deletes_and_null_keys(spark, keyed, pairs):
    keyed.write(pairs((None, 1), ("a", 1), ("b", 1), ("gone", 1)))
    keyed.write(pairs((None, 2), ("a", None), ("c", 2)))
    keyed.write(pairs((None, 3), ("gone", 0)).withColumn(DELETED, col("n") == 0))
    expected = [(None, 3), ("a", None), ("b", 1), ("c", 2)]
    assert rows(keyed.read()) == rows(spark.table(keyed.name)) == expected
    assert rows(keyed.lookup(pairs((None, 0), ("gone", 0)).select("key"))) == [
        (None, 3)
    ]

    keyed.compact()
    assert rows(keyed.read()) == rows(spark.table(keyed.name)) == expected


def test_small_merges_and_lookups_avoid_full_table_scan(
    spark, namespace, monkeypatch, plan_of
):
    monkeypatch.setattr("tillstream.tables.keyed.SMALL_BYTES", 10_000)
    monkeypatch.setattr("tillstream.tables.keyed.MERGE_AFTER_UPSERTS", 2)
    table = namespace.keyed_table("numbers", ["id"])
    table.write(spark.range(0, 100_000, 1, 1).withColumn("n", xxhash64("id")))
    reader = Namespace(spark, f"{namespace.name}_reader", namespace.root).create()
    (base_file,) = (
        Path(uri.removeprefix("file:")) for uri in table.read().inputFiles()
    )
    content = base_file.read_bytes()

    # Corrupt the base file but keep its footer, so any merge that scans its rows fails.
    base_file.write_bytes(content[-20_000:].rjust(len(content)))
    for row_id in range(7):
        update_df = spark.range(row_id, row_id + 1, 1, 1).withColumn("n", -col("id"))
        table.write(update_df.withColumn(DELETED, col("id") == 1))
        assert len(table.read().inputFiles()) <= 3
    base_file.write_bytes(content)

    views = (spark.table(ns.qualified("numbers")) for ns in (namespace, reader))
    for df in (table.read(), *views):
        assert df.count() == 99_999
        assert rows(df.where("id < 7")) == [(n, -n) for n in range(7) if n != 1]
    assert "BroadcastHashJoin LeftAnti" in plan_of(spark.table(table.name))
    assert table.read(1).count() == 100_000
    assert not any(
        str(base_file).startswith(f[len("file:") :]) for f in table.superseded_folders()
    )

    matched_df = table.lookup(spark.range(1, 3))
    assert rows(matched_df) == [(2, -2)]
    assert "In(id, [" in plan_of(matched_df)


def test_keyed_table_rejects_incompatible_writes_and_streaming(namespace, keyed, pairs):
    keyed.write(pairs(("a", 1)))
    with pytest.raises(TypeError):
        keyed.write(pairs(("a", 1)).drop("n"))
    with pytest.raises(ValueError, match="keyed by"):
        namespace.keyed_table("things", ["n"]).write(pairs(("a", 1)))
    with pytest.raises(ValueError, match="keyed by"):
        namespace.append_table("things").write(pairs(("a", 1)))
    with pytest.raises(ValueError, match="stream"):
        namespace.stream("things")


def test_new_catalog_registers_existing_tables_unless_dropped(
    spark, namespace, table, pairs
):
    table.write(pairs(("a", 1)))
    spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
    Namespace(spark, namespace.name, namespace.root).create("Back again.")
    assert spark.catalog.getDatabase(namespace.name).description == "Back again."
    assert rows(spark.table(table.name)) == [("a", 1)]

    spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
    Namespace(spark, namespace.name, namespace.root).drop()
    assert namespace.create().tables() == []
    assert not namespace.exists("things")


def test_drop_rejects_database_at_different_location(spark, namespace, tmp_path):
    with pytest.raises(ValueError, match="not this namespace"):
        Namespace(spark, namespace.name, tmp_path / "elsewhere").drop()
    assert spark.catalog.databaseExists(namespace.name)


def test_table_names_reject_sql_injection_and_path_traversal(namespace):
    for name in ("x; DROP TABLE y", "../x"):
        with pytest.raises(ValueError):
            namespace.append_table(name)
