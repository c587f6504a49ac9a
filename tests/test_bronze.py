"""Tests for Bronze ingestion from the landing folder. All corrupt lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnotnull, to_json

from tests import made_up
from tests.helpers import write_landing_file, rows, run_with_replay
from tests.made_up import to_json_lines, make_raw_order
from tillstream.folders import Folder
from tillstream.queries.bronze import bronze_ingest
from tillstream.schemas import BRONZE, SILVER
from tillstream.session import overridden
from tillstream.sources.replay import land_files
from tillstream.sources.schema_store import SchemaStore
from tillstream.streaming.bronze import get_corrupt_lines, start_bronze
from tillstream.streaming.runner import await_streams
from tillstream.streaming.silver import start_accepted


@pytest.fixture
def load(site, once):
    def run(**settings):
        await_streams(
            start_bronze(
                site.namespace, once, site.landing, site.schema_location, **settings
            )
        )
        return site.namespace.read(BRONZE)

    return run


def test_ingests_each_file_once_with_lineage(site, load):
    duplicate_orders = '\r\n{"order_id": "1", "unit_price": 10.50}\r\n{"order_id": "1"}'
    write_landing_file(site, "a.json", duplicate_orders, minute=5)
    load()
    write_landing_file(
        site,
        "sub folder/b%20.json",
        to_json_lines(make_raw_order("2")),
        minute=-100_000,
    )
    load()
    bronze_df = load()
    assert rows(
        bronze_df, "_source_file", "_line_no", "_landed_at", "order_id", "unit_price"
    ) == [
        ("a.json", 2, made_up.timestamp_at(5), "1", "10.50"),
        ("a.json", 3, made_up.timestamp_at(5), "1", None),
        ("sub folder/b%20.json", 1, made_up.timestamp_at(-100_000), "2", "5.0"),
    ]
    assert None not in rows(bronze_df, "_ingest_ts")


def test_batch_replay_is_idempotent(site, namespace, once):
    def start_stream(namespace, options):
        return start_bronze(namespace, options, site.landing, site.schema_location)

    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1", coupon="x")))
    run_with_replay(start_stream, namespace, once, BRONZE)
    assert rows(namespace.read(BRONZE), "order_id", "coupon") == [("1", "x")]


def test_ingests_backlog_in_batches_oldest_first(site, namespace, load):
    for minute, name in enumerate("cab"):
        write_landing_file(
            site, f"{name}.json", to_json_lines(make_raw_order(name)), minute
        )
    ingested_rows = rows(load(max_batch_bytes=1), "_ingest_ts", "order_id")
    assert [order_id for _, order_id in ingested_rows] == ["c", "a", "b"]


def test_whole_split_gzipped_and_packed_files_parse_identically(spark, site, load):
    body = "".join(f'{{"order_id": "{i}"}}\r\n\n{{"cut": {i}\n' for i in range(90))
    body = f"\ufeff{body}"
    write_landing_file(site, "whole.json", body)
    Path(site.landing, "zipped.json.gz").write_bytes(gzip.compress(body.encode()))
    load()
    write_landing_file(site, "split [1+1] é.json", body + " " * 50)
    packed_files = [
        {"file_name": "packed.json", "landed_at": made_up.timestamp_at(0), "body": body}
    ]
    land_files(
        made_up.make_dataframe(spark, packed_files, made_up.FILES_SCHEMA),
        Folder(spark, site.landing),
        True,
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        bronze_df = load()

    for name in ("whole.json", "zipped.json.gz", "split [1+1] é.json", "packed.json"):
        file_df = bronze_df.where(col("_source_file") == name)
        assert file_df.count() == 180
        assert rows(file_df.dropna(subset="order_id"), "_line_no", "order_id") == [
            (3 * i + 1, str(i)) for i in range(90)
        ]
        assert rows(get_corrupt_lines(file_df), "line_no", "raw_line") == [
            (3 * i + 3, f'{{"cut": {i}') for i in range(90)
        ]


@pytest.mark.parametrize(
    "forms", [(False, False), (True, True), (False, True), (True, False)]
)
def test_packed_and_unpacked_files_preserve_order_and_deduplicate_by_name(
    spark, site, once, load, forms
):
    files = [
        {
            "file_name": name,
            "landed_at": made_up.timestamp_at(n),
            "body": to_json_lines(make_raw_order("1", quantity=n)),
        }
        for n, name in enumerate(["z.json.gz", "_odd name", "a.json"], 1)
    ]
    for packed in forms:
        land_files(
            made_up.make_dataframe(spark, files, made_up.FILES_SCHEMA),
            Folder(spark, site.landing),
            packed,
        )
    assert Path(site.landing, "a.json").exists() != forms[0]
    assert rows(load(), "quantity", "_landed_at", "_source_file") == [
        (str(n), made_up.timestamp_at(n), file["file_name"])
        for n, file in enumerate(files, 1)
    ]
    await_streams(start_accepted(site.namespace, once))
    assert rows(site.namespace.read(SILVER), "quantity") == [1]


def test_lists_only_date_subfolders_matching_glob(site, load):
    for day in "123":
        write_landing_file(
            site, f"2024-03-0{day}/a.json", to_json_lines(make_raw_order(day))
        )
    assert rows(load(subfolders="2024-03-0[12]"), "order_id") == ["1", "2"]
    assert rows(load(subfolders="2024-03-0[23]"), "order_id") == ["1", "2", "3"]


def test_schema_evolution_adds_columns_and_schema_version(spark, site, load):
    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
    load()
    write_landing_file(
        site,
        "b.json",
        to_json_lines(
            make_raw_order("2", gift={"wrap": True}, REGION="x", _line_no="y")
        ),
    )
    assert rows(
        load(), "order_id", "gift", "region", "REGION_2", "_line_no", "_line_no_2"
    ) == [
        ("1", None, "Coast", None, 1, None),
        ("2", '{"wrap": true}', "Coast", "x", 1, "y"),
    ]
    schema_store = SchemaStore(Folder(spark, site.schema_location))
    assert [
        len(schema_store.fields(version)) for version in schema_store.versions()
    ] == [11, 14]


def test_catalog_supports_special_characters_in_column_names(spark, site, load):
    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
    load()
    field_names = ["a.b", "c` d", "e,f;g", "${java.home}", "'", "\\"]
    write_landing_file(site, "b.json", to_json_lines(dict.fromkeys(field_names, "x")))
    assert set(field_names) < set(load().columns)
    assert rows(spark.table(site.namespace.qualified(BRONZE))) == rows(load())


def test_preserves_inferred_types_and_rescues_type_mismatches(site, load):
    write_landing_file(
        site, "a.json", '{"n": 1, "x": 1.5, "flag": true, "tags": [1], "text": "1"}'
    )
    expected_types = {
        "n": "bigint",
        "x": "double",
        "flag": "boolean",
        "tags": "variant",
        "text": "string",
    }
    assert expected_types.items() <= set(load(declared={}, infer_types=True).dtypes)

    write_landing_file(
        site, "b.json", '{"n": 2.50, "x": 2, "flag": "true", "tags": "[2]", "text": 2}'
    )
    bronze_df = load(infer_types=True).withColumn("tags", to_json("tags"))
    assert rows(bronze_df, "text", "n", "x", "flag", "tags", "_rescued") == [
        ("1", 1, 1.5, True, "[1]", None),
        (
            "2",
            None,
            2.0,
            None,
            None,
            [("flag", "true"), ("n", "2.50"), ("tags", "[2]")],
        ),
    ]


def test_object_column_accepts_any_object_and_rescues_arrays(site, load):
    write_landing_file(site, "a.json", '{"n": 1, "to": {}}')
    load(declared={}, infer_types=True)
    write_landing_file(
        site, "b.json", '{"n": 2, "to": {"a": 1, "a": 1e400}}\n{"n": 3, "to": [1.10]}'
    )
    bronze_df = load(infer_types=True).withColumn("to", isnotnull("to"))
    assert rows(bronze_df, "n", "to", "_rescued") == [
        (1, True, None),
        (2, True, None),
        (3, False, [("to", "[1.10]")]),
    ]


def test_creates_column_for_every_field_in_wide_record(spark, site, load):
    fields = {f"f{i}": i for i in range(2000)} | {"order_id": "last"}
    write_landing_file(site, "a.json", to_json_lines(fields))
    bronze_df = load(declared={})
    assert fields.keys() < set(bronze_df.columns)
    assert rows(bronze_df, "f1999", "order_id", "_rescued") == [("1999", "last", None)]
    assert len(SchemaStore(Folder(spark, site.schema_location)).fields()) == 2001


def test_setup_after_teardown_resets_state(site, load):
    write_landing_file(site, "a.json", to_json_lines(make_raw_order("1")))
    load()
    site.tear_down()
    site.set_up(declare_bronze=True)
    bronze_df = site.namespace.read(BRONZE)
    assert bronze_df.isEmpty() and ("quantity", "int") in bronze_df.dtypes
    assert rows(load(), "order_id", "quantity") == [("1", 2)]


def test_preserves_declared_types_across_ingestion_and_repeated_setup(site, load):
    site.set_up(declare_bronze=True)
    write_landing_file(
        site,
        "a.json",
        to_json_lines(
            make_raw_order("1"), make_raw_order("2", quantity="2", unit_price=3)
        ),
    )
    load()
    site.set_up(declare_bronze=True)
    assert rows(load(), "order_id", "quantity", "unit_price", "_rescued") == [
        ("1", 2, 5.0, None),
        ("2", None, 3.0, [("quantity", "2")]),
    ]


def test_ingests_recorded_backlog_without_materializing_each_file(
    spark, tmp_path, monkeypatch
):
    files = [
        {
            "file_name": f"{n}.json",
            "landed_at": made_up.timestamp_at(n),
            "body": to_json_lines(make_raw_order(str(n))),
        }
        for n in range(100, 600)
    ]
    made_up.make_dataframe(spark, files, made_up.FILES_SCHEMA).write.parquet(
        f"{tmp_path}/order_files.parquet"
    )
    monkeypatch.setattr(
        "tillstream.session._scratch_root", lambda _: f"{tmp_path}/scratch"
    )
    bronze_df = bronze_ingest(spark, str(tmp_path))
    expected = [(f"{n}.json", str(n)) for n in range(100, 600)]
    assert rows(bronze_df, "_source_file", "order_id") == expected
    assert len(list(Path(tmp_path, "scratch").rglob("*"))) < len(files)
