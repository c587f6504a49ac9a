"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, log2, pmod, xxhash64

from tillstream.functions.names import temp_column_name
from tillstream.session import materialize


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.where(col("doc_id").isNotNull())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column with the same name."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def join_skewed_groups(
    df: DataFrame, aggregates: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its per-group aggregates when the join keys may be heavily skewed.

    Spark only splits a skewed join if it shuffles both sides, and an aggregate is already
    partitioned by its keys, so the aggregate is materialized first.
    """
    return df.join(materialize(aggregates), keys, how)


def top_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows, each with a higher ``count`` than every excluded row.

    Counts are grouped into at most a thousand log-scale buckets. Whole buckets are selected in
    descending order while they fit within the limit, so no task has to sort all rows.
    """
    bucket = floor(16 * log2("count"))
    running_total, min_bucket = 0, math.inf
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += n_rows
        if running_total <= limit:
            min_bucket = bucket_id
    return counts.where(bucket >= min_bucket)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by a hash of their values."""
    sample_key = pmod(xxhash64(*df.columns), lit(1 << 52)) / (1 << 52)
    # Prefilter so that each task does not send a full sample to the task applying the final limit.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key, *df.columns).limit(size)
