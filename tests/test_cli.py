"""End-to-end CLI tests covering the lifecycle of a site."""

import json

import pytest

from tests import made_up
from tests.made_up import to_json_lines, make_raw_order
from tillstream.cli import main
from tillstream.schemas import QUARANTINE, ORDERS_BY_REGION, SILVER


@pytest.fixture
def tillstream(spark, tmp_path, capsys):
    def run(command, *args):
        main(
            [command, str(tmp_path), *map(str, args), "--namespace", "from_cli"], spark
        )
        return capsys.readouterr().out.replace(" ", "")

    yield run
    run("tear-down")


def test_land_run_repair_and_rebuild_workflow(spark, tmp_path, tillstream):
    orders = to_json_lines(
        make_raw_order("1", 60), make_raw_order("2", 60, region=None)
    )
    archive = [
        {"file_name": "a.json", "landed_at": made_up.timestamp_at(60), "body": orders}
    ]
    made_up.make_dataframe(spark, archive, made_up.FILES_SCHEMA).write.parquet(
        str(tmp_path / "archive")
    )
    tillstream("set-up")
    tillstream("land", tmp_path / "archive")
    (tmp_path / "landing/bad.json").write_text(
        to_json_lines(make_raw_order("3", 0, quantity="two"))
    )
    tillstream("run")
    assert "|Coast|1|10.0|" in tillstream("dashboard")

    assert "|3|two|2|" in tillstream("repair")
    tillstream("compact")
    tillstream("run")
    assert "|Coast|2|20.0|" in tillstream("table", ORDERS_BY_REGION)
    assert "|Coast|1|10.0|" in tillstream("table", ORDERS_BY_REGION, "--version", 1)
    assert "false" in tillstream("reconcile")
    tillstream("backfill", "--since", "2024-02-28")
    assert "false" not in tillstream("reconcile")

    (tmp_path / "rules.json").write_text(json.dumps({"region": "region IS NOT NULL"}))
    preview = tillstream("rebuild", "--preview", "--rules", tmp_path / "rules.json")
    assert "|lost|region|1|10.0|NULL|" in preview
    tillstream("rebuild", "--rules", tmp_path / "rules.json")
    assert "[region]" in tillstream("table", QUARANTINE)
    assert f"{SILVER}/0000-" in tillstream("superseded")
    assert f"{SILVER}/0001-" not in tillstream("superseded")


def test_runs_each_layer_independently_with_custom_table_names(tmp_path, tillstream):
    def list_custom_tables():
        return {path.name for path in (tmp_path / "tables").glob("my_*")}

    tillstream("set-up")
    (tmp_path / "landing/a.json").write_text(
        to_json_lines(make_raw_order("1"), make_raw_order(None))
    )
    bronze_args = ("--bronze-table", "my_lines")
    silver_args = ("--silver-table", "my_orders")
    tillstream(
        "run", "--layers", "bronze", *bronze_args, "--schemas", tmp_path / "schemas"
    )
    assert list_custom_tables() == {"my_lines"} and (tmp_path / "schemas").exists()
    tillstream(
        "run",
        "--layers",
        "silver",
        *bronze_args,
        *silver_args,
        "--quarantine-table",
        "my_rejects",
    )
    assert list_custom_tables() == {"my_lines", "my_orders", "my_rejects"}
    tillstream("run", "--layers", "gold", *silver_args, "--regions-table", "my_regions")
    assert "|Coast|1|10.0|" in tillstream("table", "my_regions")


def test_recovers_values_after_type_drift(tmp_path, tillstream):
    tillstream("set-up", "--declare-bronze")
    (tmp_path / "landing/a.json").write_text(
        to_json_lines(make_raw_order("1", quantity="2"))
    )
    tillstream("run", "--layers", "bronze")
    assert tillstream("recover-types").startswith("quantity")
    assert "|Coast|1|10.0|" in tillstream("table", ORDERS_BY_REGION)


def test_declarative_mode_rejects_unsupported_options(tillstream):
    with pytest.raises(SystemExit, match="remember_seconds"):
        tillstream("run", "--declarative", "--remember-seconds", 60)


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        ["query", "bronze_latest_ingested", awkward_dir, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20
