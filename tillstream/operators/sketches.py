"""Fixed-size sketches for distinct customers (HyperLogLog) and frequent values (Misra-Gries)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.operators.ranking import top_per_group

# 2^14 registers: at most 16 kB per sketch, for a standard error of about 0.8%.
_HLL_PRECISION = 14

# Counts are underestimated by at most 1/801 of all rows, and never overestimated.
MAX_COUNTERS = 800

FREQUENT_VALUES_SCHEMA = (
    "column_name string, total_orders bigint, "
    "counters array<struct<key_value: string, orders: bigint>>"
)


def customers_by_region(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers, per region and overall (scope ``all``)."""
    # Hash the name first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_name"), _HLL_PRECISION)
    return (
        orders.rollup("region")
        .agg(
            when(grouping("region") == 1, "all").otherwise("region").alias("scope"),
            count("*").alias("order_count"),
            hll_sketch_estimate(sketch).alias("customers"),
        )
        .select("scope", "region", "order_count", "customers")
    )


def update_frequent_values(
    summary: DataFrame,
    orders: DataFrame,
    columns: Sequence[str],
    max_counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Merge ``orders`` into ``summary``, keeping one row per column of up to ``max_counters`` values.

    Exact batch counts are added to the counters. The largest evicted count is then subtracted
    from the rest, which preserves the error bound over any number of batches
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    unpivoted_df = orders.select(
        *(col(name).cast("string") for name in columns)
    ).unpivot([], list(columns), "column_name", "value")
    # Also count every row under a null sentinel key, which holds the total and always ranks first.
    sentinel = array(lit(None).cast("string"))
    key_value = explode(array_union(sentinel, array("value"))).alias("key_value")
    counts_df = (
        unpivoted_df.select(
            "column_name", key_value, lit(1).cast("long").alias("orders")
        )
        .union(summary.select("column_name", inline("counters")))
        .union(summary.select("column_name", sentinel[0], "total_orders"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("orders").alias("orders"))
    )
    eviction_rank = max_counters + 2
    order_by = [desc("orders"), asc_nulls_first("key_value")]
    rank = col("place")
    top_df = (
        top_per_group(counts_df, ["column_name"], order_by, eviction_rank)
        .groupBy("column_name")
        .agg(
            F.max("orders").alias("total_orders"),
            F.max(when(rank == eviction_rank, col("orders")).otherwise(0)).alias(
                "toll"
            ),
            collect_list(when(rank > 1, struct("key_value", "orders"))).alias(
                "counters"
            ),
        )
    )
    decremented = transform(
        "counters", lambda c: c.withField("orders", c["orders"] - col("toll"))
    )
    positive_counters = F.filter(decremented, lambda counter: counter["orders"] > 0)
    return top_df.select(
        "column_name", "total_orders", positive_counters.alias("counters")
    )


def frequent_values(
    summary: DataFrame, min_support: float = 0.01, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return all values that occur in at least a ``min_support`` fraction of orders.

    The result may include false positives within the sketch's error bound.
    """
    threshold = (min_support - 1 / (max_counters + 1)) * col("total_orders")
    return (
        summary.select("column_name", inline("counters"), "total_orders")
        .where(col("orders") >= threshold)
        .withColumnRenamed("orders", "estimated_orders")
    )
