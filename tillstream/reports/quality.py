"""Reports on data quality issues in incoming orders and how the pipeline handled them.

Bronze reports identify rows by ``ingest_no``, their arrival sequence number. If the Bronze table
lacks that column, a struct of landing time, file and line is used instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
    xxhash64,
)

from tillstream.functions.casts import is_finite
from tillstream.functions.times import seconds_between, utc_day
from tillstream.operators.dedup import arrival_order
from tillstream.operators.joins import with_group_totals
from tillstream.operators.quality import (
    FIELD_READERS,
    ORDER_EXPECTATIONS,
    ORDER_RULES,
    Rules,
    failed_rules,
    passes_rules,
    cast_order_fields,
    filter_valid_rows,
)
from tillstream.operators.ranking import top_per_group
from tillstream.operators.unions import union_by_name, with_placeholder_rows
from tillstream.schemas import ORDER_FIELDS

# Half of the minor currency unit.
_AMOUNT_TOLERANCE = 0.005


def column_profile(
    bronze_df: DataFrame, columns: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Return null, blank and exact distinct counts, maximum length and mode for each column."""
    unpivoted_df = bronze_df.select(
        *(col(name).cast("string") for name in columns)
    ).unpivot([], list(columns), "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("fewest"), value))
    )
    return (
        with_placeholder_rows(value_counts_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull() & (row_count > 0), row_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["fewest"], lit(0)).alias("top_rows"),
        )
    )


def cast_failures(bronze_df: DataFrame) -> DataFrame:
    """Return each raw value that casts to null, with its count and first occurrence."""
    failed_values = [
        when(cast_fn(col(name)).isNull(), col(name).cast("string")).alias(name)
        for name, cast_fn in FIELD_READERS.items()
    ]
    return (
        _with_ingest_no(bronze_df)
        .select("ingest_no", *failed_values)
        .unpivot("ingest_no", list(FIELD_READERS), "column_name", "raw_value")
        .where(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("ingest_no").alias("first_ingest_no"))
    )


def reason_summary(bronze_df: DataFrame) -> DataFrame:
    """Return rejected row count, daily share and amount per ingestion day and set of failed rules."""
    totals_df = (
        cast_order_fields(bronze_df)
        .groupBy(utc_day("_ingest_ts").alias("ingest_day"), _reject_reasons_column())
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("held_amount"))
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("ingest_day"))
    return totals_df.select(
        "ingest_day", "reasons", "row_count", share.alias("share"), "held_amount"
    ).where(col("reasons") != "")


def review_sample(
    bronze_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rejected rows per combination of failed rules.

    Rows are selected by a seeded hash of ``ingest_no``, so the sample is independent of input
    ordering and partitioning.
    """
    rejected_df = (
        cast_order_fields(_with_ingest_no(bronze_df))
        .where(~passes_rules())
        .select("ingest_no", _reject_reasons_column(), "order_id", "_source_file")
    )
    sample_hash = xxhash64(lit(seed).cast("long"), "ingest_no")
    group_sizes_df = rejected_df.groupBy("reasons").agg(count("*").alias("group_rows"))
    return (
        top_per_group(rejected_df, ["reasons"], [sample_hash, "ingest_no"], sample_size)
        .join(group_sizes_df, "reasons")
        .select("ingest_no", "reasons", "group_rows", "order_id", "_source_file")
    )


def rejection_resolutions(bronze_df: DataFrame) -> DataFrame:
    """For each order with a rejected row, report if a valid row arrived before, after or never."""
    typed_df = cast_order_fields(_with_ingest_no(bronze_df)).where(
        col("order_id").isNotNull()
    )
    valid_ingest_no = when(col("valid"), col("ingest_no"))
    rejected_ingest_no = when(~col("valid"), col("ingest_no"))
    orders_df = (
        typed_df.withColumn("valid", passes_rules())
        .groupBy("order_id")
        .agg(
            count(rejected_ingest_no).alias("quarantined_rows"),
            F.min(rejected_ingest_no).alias("first_bad_no"),
            F.min(valid_ingest_no).alias("accepted_no"),
            min_by("_ingest_ts", rejected_ingest_no).alias("rejected_at"),
            min_by("_ingest_ts", valid_ingest_no).alias("accepted_at"),
        )
        .where(col("quarantined_rows") > 0)
    )
    is_resent = col("accepted_no") > col("first_bad_no")
    return orders_df.withColumns(
        {
            "outcome": when(is_resent, "resent")
            .when(~is_resent, "already_accepted")
            .otherwise("open"),
            "wait_seconds": when(
                is_resent, seconds_between("rejected_at", "accepted_at")
            ),
        }
    ).drop("rejected_at", "accepted_at")


def duplicate_conflicts(bronze_df: DataFrame) -> DataFrame:
    """Return orders whose valid duplicates differ after casting, with the conflicting fields."""
    fields = sorted(set(ORDER_FIELDS) - {"order_id"})
    versions_df = (
        filter_valid_rows(cast_order_fields(_with_ingest_no(bronze_df)))
        .groupBy("order_id", *fields)
        .agg(count("*").alias("rows"), F.min("ingest_no").alias("ingest_no"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    differing_fields = array_compact(
        array(*(when(has_conflict(name), name) for name in fields))
    )
    return (
        versions_df.groupBy("order_id")
        .agg(
            F.sum("rows").alias("valid_rows"),
            count("*").alias("versions"),
            differing_fields.alias("differing_fields"),
            F.min("ingest_no").alias("kept_ingest_no"),
        )
        .where(col("versions") > 1)
    )


def deduplication_audit(
    bronze_df: DataFrame, silver_df: DataFrame, remember_seconds: int
) -> DataFrame:
    """Count each order's valid rows, duplicates arriving after the state TTL, and Silver rows.

    Deduplication state expires after ``remember_seconds``, so only those late duplicates can leak.
    """
    valid_df = filter_valid_rows(cast_order_fields(_with_ingest_no(bronze_df)))
    first_ingest_agg = {"first_load": F.min("_ingest_ts")}
    is_past_ttl = seconds_between("first_load", "_ingest_ts") >= remember_seconds
    candidates_df = with_group_totals(
        valid_df, ["order_id"], first_ingest_agg, spread_by="ingest_no"
    )
    return (
        union_by_name(
            [
                candidates_df.select("order_id", is_past_ttl.alias("is_far")),
                silver_df.select("order_id"),
            ]
        )
        .groupBy("order_id")
        .agg(
            count("is_far").alias("valid_rows"),
            count_if("is_far").alias("far_copies"),
            count_if(col("is_far").isNull()).alias("written_rows"),
        )
    )


def dedup_ordering_differences(bronze_df: DataFrame) -> DataFrame:
    """Return orders for which validating first and deduplicating first keep different rows."""
    typed_df = cast_order_fields(_with_ingest_no(bronze_df)).where(
        col("order_id").isNotNull()
    )
    first_row_passes = min_by(passes_rules(ORDER_EXPECTATIONS), "ingest_no")
    retained_df = typed_df.groupBy("order_id").agg(
        F.min(when(passes_rules(), col("ingest_no"))).alias("checked_no"),
        when(first_row_passes, F.min("ingest_no")).alias("declarative_no"),
    )
    validate_first_no = col("checked_no")
    dedup_first_no = col("declarative_no")
    difference_type = (
        when(dedup_first_no.isNull(), "only_checked")
        .when(validate_first_no.isNull(), "only_declarative")
        .otherwise("different_row")
    )
    return retained_df.where(~validate_first_no.eqNullSafe(dedup_first_no)).withColumn(
        "kind", difference_type
    )


def rule_change_effects(
    bronze_df: DataFrame, proposed_rules: Rules, current_rules: Rules = ORDER_RULES
) -> DataFrame:
    """Report how rebuilding Silver with ``proposed_rules`` would affect its orders and revenue.

    A changed order is ``lost``, ``gained``, or retained from a different record (``other_copy``).
    ``reasons`` lists the proposed rules that its current record fails.
    """
    evaluated_df = cast_order_fields(_with_ingest_no(bronze_df)).withColumns(
        {
            "now": when(passes_rules(current_rules), col("ingest_no")),
            "after": when(passes_rules(proposed_rules), col("ingest_no")),
        }
    )
    orders_df = evaluated_df.groupBy("order_id").agg(
        F.min("now").alias("now"),
        F.min("after").alias("after"),
        min_by(_reject_reasons_column(proposed_rules), "now").alias("reasons"),
        min_by("total_amount", "now").alias("amount_now"),
        min_by("total_amount", "after").alias("amount_after"),
    )
    current_no = col("now")
    proposed_no = col("after")
    change_type = (
        when(proposed_no.isNull(), "lost")
        .when(current_no.isNull(), "gained")
        .otherwise("other_copy")
    )
    return (
        orders_df.where(~current_no.eqNullSafe(proposed_no))
        .groupBy(change_type.alias("change"), "reasons")
        .agg(
            count("*").alias("orders"),
            F.sum("amount_now").alias("revenue_now"),
            F.sum("amount_after").alias("revenue_after"),
        )
    )


def outdated_orders(revisions_df: DataFrame) -> DataFrame:
    """Return orders that daily upserts leave stale because an older revision arrived last."""
    last_merged_revision = F.max(struct(utc_day("_ingest_ts"), "revision_no"))[
        "revision_no"
    ]
    return (
        revisions_df.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            last_merged_revision.alias("stored_revision_no"),
            F.max("revision_no").alias("newest_revision_no"),
        )
        .where("stored_revision_no < newest_revision_no")
    )


def amount_problems(orders_df: DataFrame) -> DataFrame:
    """Return accepted orders with missing amounts or a total other than quantity * unit price."""
    total = col("total_amount")
    expected_total = col("quantity") * col("unit_price")
    totals_match = is_finite(total) & (
        F.abs(total - expected_total) <= _AMOUNT_TOLERANCE
    )
    problem = (
        when(total.isNull(), "missing_total")
        .when(col("unit_price").isNull(), "missing_price")
        .when(~totals_match, "mismatch")
    )
    return orders_df.select(
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected_total.alias("expected_amount"),
        problem.alias("problem"),
        "_source_file",
    ).where(col("problem").isNotNull())


def _with_ingest_no(bronze_df: DataFrame) -> DataFrame:
    sort_columns = arrival_order(bronze_df)
    return (
        bronze_df
        if sort_columns == ("ingest_no",)
        else bronze_df.withColumn("ingest_no", struct(*sort_columns))
    )


def _reject_reasons_column(rules: Rules = ORDER_RULES) -> Column:
    return concat_ws(",", failed_rules(rules)).alias("reasons")
