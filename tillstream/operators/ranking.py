"""Skew-resistant ranking and running aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    spark_partition_id,
    struct,
)

from tillstream.functions.times import DAY, period_number
from tillstream.operators.joins import join_on_keys
from tillstream.session import cached, materialize


def best_sellers_first() -> list[Column]:
    """Return the sort order for product totals, rounded so floating-point error can't break ties."""
    return [
        F.round("total_revenue", 2).desc_nulls_last(),
        asc_nulls_last("product_name"),
        asc_nulls_last("category"),
    ]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into slices of roughly equal size and add the partition ID as ``_slice``.

    A window partitioned by group and slice never holds more than one task's share of the rows.
    """
    # Range bounds are sampled, so materialize the result to keep slices consistent across reads.
    with cached(df):
        partitioned_df = df.repartitionByRange(*order_by)
        return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 0-based row number within each group, and the group's ``leader``.

    ``leader`` is a struct of the first row's ``order_by`` columns. Rows are numbered within each
    slice, then offset by the group's row count in the preceding slices.
    """
    sliced_df = with_range_slices(df, [*keys, *order_by])
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min(struct(*order_by)).alias("leader"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(running_window) - col("_rows"),
                "leader": first("leader").over(running_window),
            }
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    ranked_df = _repartition_by_slice(sliced_df).withColumn("place", local_rank - 1)
    return (
        join_on_keys(ranked_df, offsets_df, [*keys, "_slice"])
        .withColumn("place", col("_before") + col("place"))
        .drop("_slice", "_rows", "_before")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns from the group's preceding row.

    The ``order_by`` values must be unique. The lag is computed within each slice; only a group's
    first row in a slice needs a value from an earlier slice.
    """
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys, "_slice")
    lagged_df = _repartition_by_slice(
        with_range_slices(df, [*keys, *order_by])
    ).withColumns(
        {
            "previous": lag(sort_key).over(slice_window.orderBy(*order_by)),
            "_tail": F.max(sort_key).over(slice_window),
        }
    )
    # A group's first row in each slice has a null lag, so those rows share a window partition.
    # Every other row gets its own.
    boundary_window = Window.partitionBy(*keys, "previous").orderBy("_slice")
    filled_df = lagged_df.withColumn(
        "previous", coalesce("previous", lag("_tail").over(boundary_window))
    )
    return filled_df.drop("_slice", "_tail")


def with_preceding_max(
    df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over all earlier rows.

    ``time_col`` must be a unique timestamp. Days are processed in parallel. Only one row per day
    is processed sequentially, to carry the running maximum across days.
    """
    dated_df = df.withColumn("_day", period_number(time_col, DAY))
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_df = (
        dated_df.groupBy("_day")
        .agg(F.max(value_col).alias("_day_max"))
        .select("_day", F.max("_day_max").over(prior_days_window).alias("_carried"))
    )
    day_window = (
        Window.partitionBy("_day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dated_df.join(prior_max_df, "_day")
        .withColumn(output_col, greatest("_carried", F.max(value_col).over(day_window)))
        .drop("_day", "_carried")
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Give each slice (one input file) its own partition; hash partitioning would be uneven."""
    return sliced_df.repartitionById(len(sliced_df.inputFiles()), "_slice")
