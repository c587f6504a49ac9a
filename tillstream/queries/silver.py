"""Queries that build Silver (standard and declarative) and the quarantine table from Bronze."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import MINUTE
from tillstream.operators.quality import ORDER_EXPECTATIONS, cast_order_fields
from tillstream.plans.repairs import queue_quantity_repairs
from tillstream.queries.recorded import (
    RAW_ORDERS,
    Sandbox,
    process_batches,
    recorded,
    sandbox,
)
from tillstream.reports.quality import deduplication_audit
from tillstream.schemas import BRONZE, ORDER_FIELDS, QUARANTINE, SILVER
from tillstream.streaming.expectations import (
    summarize_expectations,
    expectations_table,
    start_validated_stream,
)
from tillstream.streaming.runner import await_streams
from tillstream.streaming.silver import start_accepted, start_quarantine, start_silver

_DEDUP_TTL_SECONDS = 10 * MINUTE


def silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze rows after type casting, before validation and deduplication."""
    return cast_order_fields(recorded(spark, data_dir, RAW_ORDERS))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver and quarantine, and return the first valid record per order."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        await_streams(*start_silver(env.namespace, env.once))
        return env.namespace.read(SILVER)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into quarantine and return every rejected row with its rejection reasons."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        await_streams(start_quarantine(env.namespace, env.once))
        return env.namespace.read(QUARANTINE)


def silver_dedup_bounded_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver with a ten-minute deduplication TTL and report the late duplicates written."""
    with sandbox(spark, data_dir) as env:
        batches = env.in_batches(RAW_ORDERS, BRONZE)
        stream = start_accepted(
            env.namespace, env.standing, remember_seconds=_DEDUP_TTL_SECONDS
        )
        process_batches(batches, stream)
        return deduplication_audit(
            env.recorded(RAW_ORDERS), env.namespace.read(SILVER), _DEDUP_TTL_SECONDS
        )


def declarative_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build declarative Silver, keeping each order's first record if it meets the expectations."""
    with sandbox(spark, data_dir) as env:
        _deduplicate_and_validate(env)
        return env.namespace.read(SILVER)


def declarative_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build declarative Silver and return passed and failed row counts per expectation."""
    with sandbox(spark, data_dir) as env:
        _deduplicate_and_validate(env)
        metrics_df = env.namespace.read(expectations_table(SILVER))
        return summarize_expectations(metrics_df, ORDER_EXPECTATIONS)


def quarantine_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, then add and return the orders repaired by deriving quantity from amounts."""
    with sandbox(spark, data_dir) as env:
        env.attach(RAW_ORDERS, BRONZE)
        await_streams(start_accepted(env.namespace, env.once))
        base_version = env.namespace.append_table(SILVER).version()
        repairs_df = queue_quantity_repairs(env.namespace).select(
            "ingest_no", "raw_quantity"
        )
        await_streams(start_accepted(env.namespace, env.once))
        inserted_df = env.namespace.read(SILVER, since=base_version.number + 1).join(
            repairs_df, "ingest_no"
        )
        return inserted_df.select("ingest_no", *ORDER_FIELDS, "raw_quantity")


def _deduplicate_and_validate(env: Sandbox) -> None:
    env.attach(RAW_ORDERS, BRONZE)
    typed_df = cast_order_fields(env.namespace.stream(BRONZE))
    silver_table = env.namespace.append_table(SILVER)
    await_streams(
        start_validated_stream(
            env.namespace,
            env.once,
            typed_df,
            silver_table,
            ORDER_EXPECTATIONS,
            "order_id",
        )
    )
