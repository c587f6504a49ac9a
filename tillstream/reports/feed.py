"""Order feed reports: outages, duplicate deliveries, schema drift and file lineage."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_contains_key,
    posexplode,
    sha2,
    struct,
    timestamp_micros,
    unhex,
)

from tillstream.functions.names import column
from tillstream.functions.times import MINUTE, period_start, seconds_between, utc_day
from tillstream.operators.components import find_connected_components
from tillstream.operators.dedup import (
    arrival_order,
    first_per_key,
    filter_duplicate_keys,
)
from tillstream.operators.joins import with_group_totals
from tillstream.operators.quality import (
    passes_rules,
    cast_order_fields,
    filter_valid_rows,
)
from tillstream.operators.ranking import with_preceding_max, rank_within_groups
from tillstream.operators.unions import union_by_name
from tillstream.session import materialize
from tillstream.sources.schema_store import Field


def latest_rows(bronze_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently ingested rows, newest first."""
    return bronze_df.orderBy(
        *map(desc, ("_ingest_ts", *arrival_order(bronze_df)))
    ).limit(limit)


def column_history(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each stored schema field's type, date added, and null and non-null counts in ``df``."""
    field_metadata = pa.table(
        {
            "position": pa.array(range(len(fields)), pa.int32()),
            "column_name": pa.array([field.name for field in fields], pa.string()),
            "column_type": pa.array(
                [field.column_type for field in fields], pa.string()
            ),
            "first_seen": pa.array(
                [field.first_seen_micros for field in fields], pa.int64()
            ),
            "schema_version": pa.array(
                [field.schema_version for field in fields], pa.int32()
            ),
        }
    )
    non_null_counts = array(*(count(column(field.column)) for field in fields)).cast(
        "array<bigint>"
    )
    counts_df = df.agg(
        non_null_counts.alias("filled"), count("*").alias("rows")
    ).select(posexplode("filled").alias("position", "filled_rows"), "rows")
    return counts_df.join(
        df.sparkSession.createDataFrame(field_metadata), "position"
    ).select(
        "column_name",
        "column_type",
        utc_day(timestamp_micros("first_seen")).alias("added_on"),
        "schema_version",
        "filled_rows",
        (col("rows") - col("filled_rows")).alias("null_rows"),
    )


def type_drift(
    bronze_df: DataFrame, fields: Sequence[Field], files_df: DataFrame
) -> DataFrame:
    """Count populated values and type mismatches per landing day and field known by that day.

    ``files_df`` supplies each file's ``landed_at``, because empty files produce no Bronze rows.
    """

    def build_field_stats(field: Field) -> Column:
        mismatch_count = count_if(map_contains_key("_rescued", field.name))
        first_seen_day = utc_day(
            timestamp_micros(lit(field.first_seen_micros).cast("long"))
        )
        value_count = count(column(field.column)) + mismatch_count
        return struct(
            first_seen_day,
            lit(field.name),
            lit(field.type),
            value_count,
            mismatch_count,
        )

    field_stats = array(*map(build_field_stats, fields)).cast(
        "array<struct<first_day date, field_name string, remembered_type string, "
        "filled_rows bigint, misfit_rows bigint>>"
    )
    return (
        union_by_name(
            [bronze_df, files_df.select(col("landed_at").alias("_landed_at"))]
        )
        .groupBy(utc_day("_landed_at").alias("run_day"))
        .agg(field_stats.alias("usages"))
        .select("run_day", inline("usages"))
        .where("first_day IS NULL OR first_day <= run_day")
        .drop("first_day")
    )


def feed_gaps(files_df: DataFrame, threshold_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return gaps between consecutive file arrivals that exceed ``threshold_seconds``."""
    # No such gap fits in a threshold-sized bucket, so only its first and last arrivals matter.
    buckets_df = files_df.groupBy(
        period_start("landed_at", threshold_seconds).alias("slot")
    ).agg(F.min("landed_at").alias("gap_end"), F.max("landed_at").alias("last_landing"))
    return (
        with_preceding_max(buckets_df, "slot", "last_landing", "gap_start")
        .select("gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(col("gap_seconds") > threshold_seconds)
    )


def duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's content, each with its original."""
    # Compare SHA-256 digests to shuffle 32 bytes per file instead of the full body.
    digest = unhex(sha2("body", 256)).alias("digest")
    digests_df = materialize(
        files_df.where(col("body") != "").select(digest, "landed_at", "file_name")
    )
    ranked_df = rank_within_groups(
        filter_duplicate_keys(digests_df, "digest"),
        ["digest"],
        ["landed_at", "file_name"],
    )
    return ranked_df.where(col("place") > 0).select(
        "file_name",
        col("leader.file_name").alias("original_file"),
        col("place").cast("int").alias("copy_no"),
        seconds_between("leader.landed_at", "landed_at").alias("delay_seconds"),
    )


def file_lineage(bronze_df: DataFrame) -> DataFrame:
    """Count accepted, duplicate and quarantined rows per source file."""
    typed_df = cast_order_fields(bronze_df)
    bronze_stats_df = typed_df.groupBy("_source_file").agg(
        F.min("_ingest_ts").alias("first_ingest_ts"),
        count("*").alias("bronze_rows"),
        count_if(passes_rules()).alias("valid_rows"),
    )
    sort_columns = arrival_order(bronze_df)
    required_columns = dict.fromkeys(
        ["order_id", "_source_file", "total_amount", *sort_columns]
    )
    silver_stats_df = (
        first_per_key(
            filter_valid_rows(typed_df).select(*required_columns),
            ["order_id"],
            sort_columns,
        )
        .groupBy("_source_file")
        .agg(count("*").alias("silver_rows"), F.sum("total_amount").alias("revenue"))
    )
    return (
        bronze_stats_df.join(silver_stats_df, "_source_file", "left")
        .fillna({"silver_rows": 0})
        .select(
            "_source_file",
            "first_ingest_ts",
            "bronze_rows",
            "silver_rows",
            (col("valid_rows") - col("silver_rows")).alias("duplicate_rows"),
            (col("bronze_rows") - col("valid_rows")).alias("quarantined_rows"),
            "revenue",
        )
    )


def linked_file_groups(bronze_df: DataFrame) -> DataFrame:
    """Group source files that share orders into connected components.

    Each file containing an order is linked to that order's *anchor*, its minimum file name. This
    yields the same components as linking all pairs, with only one edge per order and file.
    """
    order_files_df = bronze_df.select("order_id", "_source_file").dropna().distinct()
    anchor_agg = {"anchor": F.min("_source_file")}
    edges_df = materialize(
        with_group_totals(
            order_files_df, ["order_id"], anchor_agg, spread_by="_source_file"
        )
        .groupBy("_source_file", "anchor")
        .agg(count("*").alias("orders"))
    )
    components_df = find_connected_components(edges_df.select("_source_file", "anchor"))
    members_df = components_df.select(
        explode(array("node", "root")).alias("_source_file"),
        col("root").alias("group_file"),
    ).distinct()
    # Each order has exactly one anchor, so counting orders only there avoids double counting.
    anchor_counts_df = edges_df.where(col("_source_file") == col("anchor")).drop(
        "anchor"
    )
    size_aggs = {"group_files": count("*"), "group_orders": F.sum("orders")}
    member_counts_df = materialize(
        members_df.join(anchor_counts_df, "_source_file", "left")
    )
    return with_group_totals(
        member_counts_df, ["group_file"], size_aggs, "_source_file"
    ).drop("orders")
