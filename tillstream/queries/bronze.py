"""Bronze ingestion from the landing folder, and reports on the source feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_intersect, coalesce, lit, map_keys

from tillstream.folders import Folder
from tillstream.queries.recorded import (
    DRIFTING_FILES,
    ORDER_FILES,
    RAW_ORDERS,
    Sandbox,
    recorded,
    sandbox,
)
from tillstream.reports import feed
from tillstream.schemas import BRONZE, ORDER_FIELDS
from tillstream.session import materialize
from tillstream.sources.landing import split_lines
from tillstream.sources.parsing import infer_field_types
from tillstream.sources.replay import land_files
from tillstream.sources.schema_store import SchemaStore
from tillstream.streaming.bronze import get_corrupt_lines, create_bronze, start_bronze
from tillstream.streaming.runner import await_streams


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded files through a landing folder, and return Bronze as string columns."""
    with sandbox(spark, data_dir) as env:
        # The full history is a backlog, so pack the files to avoid listing and tracking each one.
        land_files(env.recorded(ORDER_FILES), env.landing, packed=True)
        _load_bronze(env)
        return env.namespace.read(BRONZE).select(*ORDER_FIELDS, "_source_file")


def setup_declared_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a Bronze table with numeric columns, and list each row's type mismatches."""
    with sandbox(spark, data_dir) as env:
        env.site.set_up(declare_bronze=True)
        env.land_backlog()
        _load_bronze(env)
        rescued = coalesce(map_keys("_rescued"), array())
        mismatches = array_intersect(lit(list(ORDER_FIELDS)), rescued).alias(
            "misfit_fields"
        )
        return env.namespace.read(BRONZE).select(
            *ORDER_FIELDS, "_source_file", mismatches
        )


def bronze_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files and return the corrupt lines, i.e. those that are not JSON objects."""
    with sandbox(spark, data_dir) as env:
        env.land_backlog()
        _load_bronze(env)
        return get_corrupt_lines(env.namespace.read(BRONZE))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily from an empty schema; report when each column was added and its completeness."""
    with sandbox(spark, data_dir) as env:
        create_bronze(env.namespace, types={})
        for _ in env.day_by_day(ORDER_FILES):
            _load_bronze(env)
        return _get_column_history(env).drop("column_type")


def bronze_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with type inference, and report each column's type and non-null count."""
    with sandbox(spark, data_dir) as env:
        env.land_backlog()
        _load_bronze(env, declared={}, infer_types=True)
        return _get_column_history(env).select(
            "column_name", "column_type", "filled_rows"
        )


def bronze_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily with type inference, and count values that do not match the inferred type."""
    with sandbox(spark, data_dir) as env:
        create_bronze(env.namespace, types={})
        for _ in env.day_by_day(DRIFTING_FILES):
            _load_bronze(env, infer_types=True)
        bronze_df = env.namespace.read(BRONZE)
        fields = _get_schema_store(env).fields()
        return feed.type_drift(bronze_df, fields, env.recorded(DRIFTING_FILES))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from all landed lines, and store the schema for later loads."""
    with sandbox(spark, data_dir) as env:
        field_types_df = materialize(
            infer_field_types(split_lines(env.recorded(ORDER_FILES)))
        )
        _get_schema_store(env).extend(field_types_df)
        return field_types_df


def bronze_latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested Bronze rows, newest first."""
    return feed.latest_rows(recorded(spark, data_dir, RAW_ORDERS))


def landing_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages: gaps of more than five minutes between files."""
    return feed.feed_gaps(recorded(spark, data_dir, ORDER_FILES))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content under a new name."""
    return feed.duplicate_files(recorded(spark, data_dir, ORDER_FILES))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, duplicate and quarantined rows from each source file."""
    return feed.file_lineage(recorded(spark, data_dir, RAW_ORDERS))


def redelivery_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files linked by shared orders. Each group must be reloaded or rolled back together."""
    return feed.linked_file_groups(recorded(spark, data_dir, RAW_ORDERS))


def _load_bronze(env: Sandbox, **settings: object) -> None:
    await_streams(
        start_bronze(
            env.namespace, env.once, env.landing, env.site.schema_location, **settings
        )
    )


def _get_column_history(env: Sandbox) -> DataFrame:
    return feed.column_history(
        env.namespace.read(BRONZE), _get_schema_store(env).fields()
    )


def _get_schema_store(env: Sandbox) -> SchemaStore:
    return SchemaStore(Folder(env.spark, env.site.schema_location))
