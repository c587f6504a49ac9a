"""Queries that modify stored tables: order revision upserts, time travel, and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstream.operators.unions import union_by_name
from tillstream.plans.compaction import compact_by_day, files_per_day
from tillstream.queries.recorded import (
    CLEAN_ORDERS,
    ORDER_REVISIONS,
    process_batches,
    recorded,
    sandbox,
)
from tillstream.reports.quality import outdated_orders
from tillstream.reports.sales import daily_totals
from tillstream.schemas import SILVER
from tillstream.streaming import revisions
from tillstream.streaming.revisions import REVISIONS
from tillstream.streaming.runner import StreamGroup, start_stream
from tillstream.tables import empty_frame

_MERGE_LOG = "orders_current_merges"


def orders_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ingestion day's revisions into the orders table and return its final state."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        orders_table = revisions.seed_orders(env.namespace)
        batch_days = env.day_by_day(ORDER_REVISIONS, REVISIONS)
        process_batches(
            batch_days,
            revisions.start_upsert(env.namespace, env.standing, skip_null_keys=True),
        )
        return orders_table.read()


def orders_set_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that daily upserts leave stale because an older revision arrived last."""
    return outdated_orders(recorded(spark, data_dir, ORDER_REVISIONS))


def orders_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use time travel to return order counts and revenue by status as of each daily upsert."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        orders_table = revisions.seed_orders(env.namespace)
        batch_days = env.day_by_day(ORDER_REVISIONS, REVISIONS)
        upsert_stream = revisions.start_upsert(
            env.namespace, env.standing, skip_null_keys=True
        )
        day_by_version = {}
        with StreamGroup([upsert_stream]) as streams:
            previous_version = orders_table.version()
            for day in batch_days:
                streams.catch_up()
                # No version is committed if all of a day's revisions have a null order ID.
                if (current_version := orders_table.version()) != previous_version:
                    day_by_version[current_version.number], previous_version = (
                        day,
                        current_version,
                    )

        snapshots = [
            empty_frame(
                spark, "batch_day date, order_status string, total_amount double"
            )
        ]
        snapshots += [
            orders_table.read(version).select(
                day.alias("batch_day"), "order_status", "total_amount"
            )
            for version, day in day_by_version.items()
        ]
        return (
            union_by_name(snapshots)
            .groupBy("batch_day", "order_status")
            .agg(
                count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
            )
        )


def upsert_into_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ingestion day's revisions into a new table and return per-merge metrics."""
    with sandbox(spark, data_dir) as env:
        batch_days = env.day_by_day(ORDER_REVISIONS, REVISIONS)
        process_batches(
            batch_days,
            revisions.start_upsert(env.namespace, env.standing, merge_log=_MERGE_LOG),
        )
        return env.namespace.read(_MERGE_LOG).drop("revenue_parts", "batch_id")


def stream_gold_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region totals over each order's latest version, updated as revisions stream in."""
    with sandbox(spark, data_dir) as env:
        env.attach(CLEAN_ORDERS, SILVER)
        batches = env.in_batches(ORDER_REVISIONS, REVISIONS, revisions.VERSION_COLUMNS)
        process_batches(
            batches, revisions.start_revised_regions(env.namespace, env.standing)
        )
        return revisions.read_revised_regions(env.namespace)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily batches to Silver, compact it, and return totals and file counts by order date."""
    with sandbox(spark, data_dir) as env:
        batch_days = env.day_by_day(CLEAN_ORDERS, CLEAN_ORDERS)
        source_df = env.namespace.stream(CLEAN_ORDERS)
        silver_table = env.namespace.append_table(SILVER)
        silver_table.create(source_df.schema)
        process_batches(
            batch_days,
            start_stream(source_df, silver_table, env.standing, silver_table.write),
        )

        files_before_df = files_per_day(silver_table.read()).select("day", "files")
        compact_by_day(env.namespace)
        files_after_df = files_per_day(silver_table.read()).select("day", "files")
        return (
            daily_totals(silver_table.read())
            .join(files_before_df.toDF("order_date", "files_before"), "order_date")
            .join(files_after_df.toDF("order_date", "files_after"), "order_date")
        )
