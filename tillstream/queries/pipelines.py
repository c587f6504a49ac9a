"""End-to-end pipeline runs: one-off, scheduled, failure recovery, always-on and full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    last,
    lit,
    struct,
    zeroifnull,
)

from tillstream.folders import Folder
from tillstream.operators.unions import union_by_name
from tillstream.plans.declarative import declarative
from tillstream.plans.medallion import build_pipeline_from_bronze, medallion, rebuild
from tillstream.plans.pipeline import PipelineLocations
from tillstream.plans.type_drift import recover_drifted_values
from tillstream.queries.drill import FailOnce
from tillstream.queries.recorded import (
    DRIFTING_FILES,
    FAST_TRIGGER_INTERVAL,
    ORDER_FILES,
    RAW_ORDERS,
    sandbox,
)
from tillstream.reports.feed import column_history
from tillstream.schemas import (
    BRONZE,
    GOLD_SCHEMAS,
    ORDER_FIELDS,
    TOP_PRODUCTS,
    QUARANTINE,
    ORDERS_BY_REGION,
    REVENUE,
    SILVER,
    TableNames,
)
from tillstream.sources.schema_store import SchemaStore
from tillstream.streaming.gold import read_gold
from tillstream.streaming.progress import (
    PROGRESS,
    recording_progress,
    summarize_throughput,
)
from tillstream.tables import Namespace, empty_frame

LAYERS = ("bronze", "silver", "gold")
FAST_TRIGGER_INTERVALS = dict.fromkeys(LAYERS, FAST_TRIGGER_INTERVAL)

_RUN_SUMMARY_SCHEMA = (
    "run_day date, bronze_rows bigint, quarantine_rows bigint, silver_rows bigint, "
    "region_rows bigint, product_rows bigint, total_revenue double"
)
_JOB_SUMMARY_SCHEMA = (
    "run_day date, job string, bronze_rows bigint, quarantine_rows bigint, silver_rows bigint, "
    "gold_orders bigint, gold_revenue double"
)
_CUSTOM_TABLE_NAMES = TableNames(
    "landed", "accepted", "rejected", "by_window", "by_region", "by_product"
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline once on all landed files; return the unioned Gold tables."""
    with sandbox(spark, data_dir) as env:
        env.land_backlog()
        medallion(env.site).run_once()
        return _union_gold_tables(env.namespace)


def declarative_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative pipeline once on all landed files; return the unioned Gold tables."""
    with sandbox(spark, data_dir) as env:
        env.land_backlog()
        declarative(env.site).run_once()
        return _union_gold_tables(env.namespace)


def declarative_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative pipeline daily with inferred types; return the product totals."""
    with sandbox(spark, data_dir) as env:
        pipeline = declarative(env.site, infer_types=True)
        for _ in env.day_by_day(DRIFTING_FILES):
            pipeline.run_once()
        return read_gold(env.namespace, TOP_PRODUCTS)


def type_drift_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily with inferred types, then recover type-mismatched values; return changed orders."""
    with sandbox(spark, data_dir) as env:
        pipeline = medallion(env.site, infer_types=True)
        days = env.day_by_day(DRIFTING_FILES)
        # The first run creates the tables, even if no file ever lands.
        next(days, None)
        pipeline.run_once()
        for _ in days:
            pipeline.run_once()
        value_columns = ("quantity", "unit_price", "total_amount")
        before_df = env.namespace.read(SILVER).select(
            "order_id", struct(*value_columns).alias("old")
        )
        recover_drifted_values(env.site)
        after_df = env.namespace.read(SILVER).select("order_id", *value_columns)
        old_values = col("old")
        return (
            after_df.join(before_df, "order_id", "left")
            .where(~old_values.eqNullSafe(struct(*value_columns)))
            .select(
                "order_id",
                old_values.isNull().alias("added"),
                *value_columns,
                old_values["total_amount"].alias("old_total_amount"),
            )
        )


def bronze_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Bronze to rebuild all downstream tables; return the unioned Gold tables."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        rebuild(env.site)
        return _union_gold_tables(env.namespace)


def medallion_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per landing day; return row counts and revenue after each run."""
    with sandbox(spark, data_dir) as env:
        pipeline = medallion(env.site)
        summaries = [empty_frame(spark, _RUN_SUMMARY_SCHEMA)]
        for day in env.day_by_day(ORDER_FILES):
            pipeline.run_once()
            summaries.append(_run_summary(env.namespace, day))
        return union_by_name(summaries)


def medallion_separate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each layer as a separate daily job; return row counts and Gold totals after each job."""
    with sandbox(spark, data_dir) as env:
        change_dfs, previous_version_counts = [
            empty_frame(spark, _JOB_SUMMARY_SCHEMA)
        ], {}
        for day in env.day_by_day(ORDER_FILES):
            for job in LAYERS:
                # Simulate a new process: each job starts from names and locations only.
                namespace = Namespace(spark, env.namespace.name, env.namespace.root)
                checkpoint_dir = f"{env.site.checkpoints}/{job}"
                locations = PipelineLocations(
                    namespace, env.landing, checkpoint_dir, tables=_CUSTOM_TABLE_NAMES
                )
                medallion(locations).only(job).run_once()
                change_df = _get_table_changes(locations, previous_version_counts)
                change_dfs.append(
                    change_df.withColumns({"run_day": day, "job": lit(job)})
                )
                previous_version_counts = _version_counts(locations)
        return _sizes_by_job(union_by_name(change_dfs))


def medallion_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run in batches with one injected failure per layer; return table row counts and revenue."""
    with sandbox(spark, data_dir) as env:
        pipeline = medallion(env.site)
        failure_options = env.site.stream_options(
            after_write=FailOnce([BRONZE, SILVER, ORDERS_BY_REGION])
        )
        batches = env.in_batches(ORDER_FILES)
        next(batches, None)
        # Skip fault injection on the first run so that retries have a checkpoint to resume from.
        pipeline.run_once()
        for _ in batches:
            pipeline.run_once(options=failure_options)
        revenue_columns = {
            BRONZE: lit(None).cast("double"),
            QUARANTINE: "total_amount",
            SILVER: "total_amount",
            ORDERS_BY_REGION: "total_revenue",
            TOP_PRODUCTS: "total_revenue",
        }
        return union_by_name(
            env.namespace.read(table).agg(
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
                F.sum(revenue_column).alias("revenue"),
            )
            for table, revenue_column in revenue_columns.items()
        )


def medallion_always_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all layers running while files land; return the final region totals."""
    with sandbox(spark, data_dir) as env:
        with medallion(env.site).start(FAST_TRIGGER_INTERVALS) as streams:
            for _ in env.in_batches(ORDER_FILES):
                # Wait for Bronze only, so new files land while downstream layers are processing.
                streams.queries[0].processAllAvailable()
            streams.catch_up()
        return env.namespace.read(ORDERS_BY_REGION)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema mid-stream; return new columns' completeness in Silver and quarantine."""
    with sandbox(spark, data_dir) as env:
        trigger_intervals = dict.fromkeys(LAYERS[:2], FAST_TRIGGER_INTERVAL)
        with medallion(env.site).only(*trigger_intervals).start(
            trigger_intervals
        ) as streams:
            for _ in env.in_batches(ORDER_FILES):
                streams.catch_up()
        fields = SchemaStore(Folder(spark, env.site.schema_location)).fields()
        new_fields = [field for field in fields if field.name not in ORDER_FIELDS]
        return union_by_name(
            column_history(env.namespace.read(table), new_fields).select(
                lit(table).alias("table_name"),
                "column_name",
                "filled_rows",
                "null_rows",
            )
            for table in (SILVER, QUARANTINE)
        )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold; return each stream's input rows, batches, duration and throughput."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        with recording_progress(env.namespace):
            build_pipeline_from_bronze(env.site).run_once()
        return summarize_throughput(
            env.namespace.read(PROGRESS), [SILVER, QUARANTINE, *GOLD_SCHEMAS]
        )


def _union_gold_tables(namespace: Namespace) -> DataFrame:
    column_renames = {"total_revenue": "revenue", "total_units_sold": "units"}
    gold_df = union_by_name(
        namespace.read(name)
        .withColumnsRenamed(column_renames)
        .withColumn("gold_table", lit(name))
        for name in (REVENUE, ORDERS_BY_REGION, TOP_PRODUCTS)
    )
    key_columns = ("gold_table", "window_start", "category", "region", "product_name")
    return gold_df.select(*key_columns, "revenue", "order_count", "units")


def _version_counts(locations: PipelineLocations) -> dict[str, int]:
    """Return each existing table's version count, which is also its next version number."""
    tables = {name: locations.namespace.stored_table(name) for name in locations.tables}
    return {name: table.version().number + 1 for name, table in tables.items() if table}


def _get_table_changes(
    locations: PipelineLocations, previous_version_counts: dict[str, int]
) -> DataFrame:
    """Return a placeholder row plus rows for tables changed since ``previous_version_counts``.

    Summing them gives the number of rows added to each append-only table and the new region totals.
    """
    table_names = locations.tables
    one = lit(1).cast("long")
    measures = {
        table_names.bronze: [one.alias("bronze_rows")],
        table_names.quarantine: [one.alias("quarantine_rows")],
        table_names.silver: [one.alias("silver_rows")],
        table_names.regions: [
            col("order_count").alias("gold_orders"),
            col("total_revenue").alias("gold_revenue"),
        ],
    }
    change_dfs = [locations.namespace.spark.range(1, numPartitions=1).select()]
    version_counts = _version_counts(locations)
    for table, columns in measures.items():
        if version_counts.get(table) != previous_version_counts.get(table):
            start_version = (
                0
                if table == table_names.regions
                else previous_version_counts.get(table, 0)
            )
            change_dfs.append(
                locations.namespace.read(table, start_version).select(*columns)
            )
    return union_by_name(change_dfs)


def _sizes_by_job(changes_df: DataFrame) -> DataFrame:
    """Return cumulative row counts and the latest region totals after each job."""
    incremental_columns = ("bronze_rows", "quarantine_rows", "silver_rows")
    snapshot_columns = ("gold_orders", "gold_revenue")
    sum_exprs = (
        F.sum(name).alias(name) for name in incremental_columns + snapshot_columns
    )
    # The window is unpartitioned, but its input is only one row per job run.
    running_window = Window.orderBy(
        "run_day", array_position(lit(list(LAYERS)), col("job"))
    )
    return (
        changes_df.groupBy("run_day", "job")
        .agg(*sum_exprs)
        .select(
            "run_day",
            "job",
            *(
                zeroifnull(F.sum(name).over(running_window)).alias(name)
                for name in incremental_columns
            ),
            *(
                zeroifnull(last(name, ignorenulls=True).over(running_window)).alias(
                    name
                )
                for name in snapshot_columns
            ),
        )
    )


def _run_summary(namespace: Namespace, day: Column) -> DataFrame:
    """Return a one-row summary pinned to the current table versions, unaffected by later runs."""
    dfs_by_metric = {
        "bronze_rows": namespace.read(BRONZE).select(),
        "quarantine_rows": namespace.read(QUARANTINE).select(),
        "silver_rows": namespace.read(SILVER).select(),
        "region_rows": namespace.read(ORDERS_BY_REGION).select("total_revenue"),
        "product_rows": namespace.read(TOP_PRODUCTS).select(),
    }
    tagged_df = union_by_name(
        df.withColumn("counts_as", lit(name)) for name, df in dfs_by_metric.items()
    )
    return tagged_df.agg(
        day.alias("run_day"),
        *(count_if(col("counts_as") == name).alias(name) for name in dfs_by_metric),
        F.sum("total_revenue").alias("total_revenue"),
    )
