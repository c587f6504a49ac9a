"""Run the order pipeline, maintenance tasks and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import closing, suppress
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream.folders import Folder
from tillstream.operators.quality import ORDER_RULES, Rules
from tillstream.plans import dashboard, repairs
from tillstream.plans.compaction import ORDER_TIME, TARGET_FILE_BYTES, compact_by_day
from tillstream.plans.declarative import declarative
from tillstream.plans.medallion import MONITORS, medallion, rebuild
from tillstream.plans.pipeline import MAX_RETRIES, Pipeline, PipelineLocations
from tillstream.plans.type_drift import recover_drifted_values
from tillstream.queries.index import all_queries
from tillstream.reports.quality import rule_change_effects
from tillstream.schemas import TableNames
from tillstream.session import build_session
from tillstream.sources.replay import land_files
from tillstream.streaming.progress import PROGRESS, recording_progress
from tillstream.tables import Namespace

_SILVER_OPTIONS = ("rules", "lateness_seconds", "remember_seconds")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(), args)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and the landing and checkpoint folders."""
    _build_site(spark, args).set_up(declare_bronze=args.declare_bronze)


def _land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write archived order files to the landing folder, skipping files that already exist."""
    landing = Folder(spark, _build_site(spark, args).landing)
    land_files(spark.read.parquet(args.archive), landing, args.packed)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new input through all or selected layers, then exit. Intended for scheduled runs."""
    pipeline = _build_pipeline(spark, args)
    with recording_progress(pipeline.site.namespace.create(), _progress_table(args)):
        pipeline.run_once(args.retries, args.timeout)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the layers continuously until interrupted, printing each stream's status every minute."""
    pipeline = _build_pipeline(spark, args)
    recorder = recording_progress(
        pipeline.site.namespace.create(), _progress_table(args)
    )
    health_checks = pipeline.serve(dict(args.pause), args.retries)
    with recorder, suppress(KeyboardInterrupt), closing(health_checks):
        for streams in health_checks:
            print(json.dumps(streams.status()), flush=True)


def _show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the five dashboard panels."""
    for name, df in dashboard.build_panels(
        _create_namespace(spark, args), names=_get_table_names(args)
    ).items():
        print(name)
        _show(df)


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Materialize the panels at a fixed interval until interrupted, for a front end to poll."""
    with suppress(KeyboardInterrupt):
        for number in dashboard.iter_refreshes(
            _create_namespace(spark, args), args.every, names=_get_table_names(args)
        ):
            print(f"stored refresh {number}", flush=True)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest or a specified version of a table."""
    namespace = _create_namespace(spark, args)
    if not (table := namespace.stored_table(args.name)):
        raise SystemExit(
            f"no such table; there are: {', '.join(namespace.location.children())}"
        )
    version = table.version(args.version)
    print(f"{table.name}, version {version.number}: {version.comment}")
    _show(table.read(version.number))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of the Silver, quarantine and Gold tables from Bronze."""
    if args.preview:
        bronze_df = _create_namespace(spark, args).read(args.bronze_table)
        _show(rule_change_effects(bronze_df, args.rules or ORDER_RULES))
    else:
        rebuild(
            _build_site(spark, args), **_get_provided_options(args, *_SILVER_OPTIONS)
        )


def _recover_types(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover values that did not match Bronze's inferred types and correct downstream tables."""
    locations = _build_site(spark, args)
    locations.set_up()
    for name in recover_drifted_values(
        locations, **_get_provided_options(args, *_SILVER_OPTIONS)
    ):
        print(f"{name} is text from now on")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact an append-only table into fewer files, organized by date."""
    table = args.table or args.silver_table
    compact_by_day(
        _create_namespace(spark, args),
        table,
        args.by,
        args.target_file_bytes,
        args.every_day,
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile Gold table totals against Silver."""
    _show(
        repairs.reconcile_gold(
            _create_namespace(spark, args),
            args.silver_table,
            *_get_table_names(args).gold,
        )
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill revenue windows that missed late-arriving orders."""
    tables = args.silver_table, args.revenue_table
    _show(repairs.backfill_revenue(_create_namespace(spark, args), *tables, args.since))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Queue quarantined orders whose quantity can be derived; the next run adds them to Silver."""
    tables = args.bronze_table, args.silver_table
    queued_df = repairs.queue_quantity_repairs(_create_namespace(spark, args), *tables)
    _show(queued_df.select("order_id", "raw_quantity", "quantity"))


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders referenced only by earlier table versions."""
    for table in _create_namespace(spark, args).tables():
        for folder in table.superseded_folders():
            print(folder)


def _teardown(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the namespace and its tables so the next set-up starts empty. No files are deleted."""
    _build_site(spark, args).tear_down()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job or report on a folder of historical data."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_site(spark: SparkSession, args: argparse.Namespace) -> PipelineLocations:
    namespace = Namespace(spark, args.namespace, f"{args.root}/tables")
    landing = args.landing or f"{args.root}/landing"
    checkpoints = args.checkpoints or f"{args.root}/checkpoints"
    return PipelineLocations(
        namespace,
        landing,
        checkpoints,
        args.state_partitions,
        _get_table_names(args),
        args.schemas,
    )


def _get_table_names(args: argparse.Namespace) -> TableNames:
    return TableNames(*(vars(args)[f"{role}_table"] for role in TableNames._fields))


def _progress_table(args: argparse.Namespace) -> str:
    """Return a per-job progress table name, since a table supports only one writer."""
    return "_".join([PROGRESS, *args.layers]).replace("+", "_")


def _create_namespace(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    return _build_site(spark, args).namespace.create()


def _build_pipeline(spark: SparkSession, args: argparse.Namespace) -> Pipeline:
    options = _get_provided_options(
        args,
        *_SILVER_OPTIONS,
        "monitors",
        "max_batch_bytes",
        "infer_types",
        "subfolders",
    )
    if args.declarative and (unsupported := options.keys() - {"infer_types"}):
        raise SystemExit(
            f"--declarative does not go with: {', '.join(sorted(unsupported))}"
        )
    pipeline = (declarative if args.declarative else medallion)(
        _build_site(spark, args), **options
    )
    return pipeline.only(*args.layers) if args.layers else pipeline


def _get_provided_options(args: argparse.Namespace, *names: str) -> dict[str, object]:
    return {name: vars(args)[name] for name in names if vars(args)[name] is not None}


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _load_rules(path: str) -> Rules:
    return ORDER_RULES | json.loads(Path(path).read_text())


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "root", help="folder for the tables and, by default, all other files"
    )
    common.add_argument(
        "--namespace", default="retail", help="catalog database of the tables"
    )
    common.add_argument("--landing", help="folder in which order files land")
    common.add_argument("--checkpoints", help="folder for stream checkpoints")
    common.add_argument(
        "--state-partitions", type=int, help="fixed at a stream's first run"
    )
    common.add_argument(
        "--schemas", help="folder for the remembered schema of the landed files"
    )
    for role, name in TableNames()._asdict().items():
        common.add_argument(
            f"--{role}-table", default=name, metavar="NAME", help=f"default: {name}"
        )

    silver_opts = argparse.ArgumentParser(add_help=False)
    silver_opts.add_argument(
        "--rules", type=_load_rules, help="JSON file of more SQL conditions, by name"
    )
    silver_opts.add_argument(
        "--lateness-seconds", type=int, help="keep revenue windows open so long"
    )
    silver_opts.add_argument(
        "--remember-seconds", type=int, help="forget order ids after this long"
    )

    pipeline_opts = argparse.ArgumentParser(
        add_help=False, parents=[common, silver_opts]
    )
    pipeline_opts.add_argument(
        "--layers", nargs="+", default=[], help="only these: bronze, silver, gold"
    )
    pipeline_opts.add_argument(
        "--subfolders", help="glob pattern of the dated landing folders to list"
    )
    pipeline_opts.add_argument(
        "--declarative", action="store_true", help="expectations, no quarantine"
    )
    pipeline_opts.add_argument(
        "--retries", type=int, default=MAX_RETRIES, help="before giving up"
    )
    pipeline_opts.add_argument(
        "--max-batch-bytes", type=int, help="load a backlog in batches of this size"
    )
    pipeline_opts.add_argument(
        "--infer-types", action="store_true", default=None, help="a typed Bronze"
    )
    pipeline_opts.add_argument(
        "--monitors", nargs="+", choices=MONITORS, help="further tables to keep"
    )

    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    setup_cmd = add_command("set-up", _setup, common)
    setup_cmd.add_argument(
        "--declare-bronze", action="store_true", help="with numeric columns"
    )
    land_cmd = add_command("land", _land_files, common)
    land_cmd.add_argument(
        "archive", help="Parquet with the columns file_name, landed_at and body"
    )
    land_cmd.add_argument(
        "--packed", action="store_true", help="as Parquet, which loads far faster"
    )
    run_cmd = add_command("run", _run, pipeline_opts)
    run_cmd.add_argument(
        "--timeout", type=float, help="seconds for one attempt at a layer"
    )
    serve_cmd = add_command("serve", _serve, pipeline_opts)
    serve_cmd.add_argument(
        "--pause", nargs=2, action="append", default=[], metavar=("LAYER", "TIME")
    )
    add_command("dashboard", _show_dashboard, common)
    refresh_cmd = add_command("refresh", _refresh_dashboard, common)
    refresh_cmd.add_argument(
        "--every", type=float, default=dashboard.REFRESH_SECONDS, help="seconds"
    )
    table_cmd = add_command("table", _table, common)
    table_cmd.add_argument("name")
    table_cmd.add_argument("--version", type=int, help="by default the newest")
    rebuild_cmd = add_command("rebuild", _rebuild, common, silver_opts)
    rebuild_cmd.add_argument(
        "--preview", action="store_true", help="only compare with the default rules"
    )
    add_command("recover-types", _recover_types, common, silver_opts)
    compact_cmd = add_command("compact", _compact, common)
    compact_cmd.add_argument("--table", help="by default Silver")
    compact_cmd.add_argument(
        "--by", default=ORDER_TIME, help="a timestamp; for Bronze, _ingest_ts"
    )
    compact_cmd.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)
    compact_cmd.add_argument(
        "--every-day", action="store_true", help="also days without new rows"
    )
    add_command("reconcile", _reconcile, common)
    backfill_cmd = add_command("backfill", _backfill, common)
    backfill_cmd.add_argument(
        "--since", type=_parse_timestamp, help="ISO-8601 time, by default in UTC"
    )
    add_command("repair", _repair, common)
    add_command("superseded", _list_superseded, common)
    add_command("tear-down", _teardown, common)
    query_cmd = add_command("query", _query)
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in all_queries().items()
    )
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_cmd.add_argument("data_dir", help="folder of recorded Parquet tables")
    query_cmd.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser
