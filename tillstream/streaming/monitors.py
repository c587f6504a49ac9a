"""Streaming monitoring tables alongside Gold for traffic, data quality and top products.

None of them uses a watermark, so late rows are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import HOUR, period_start
from tillstream.operators.quality import ORDER_RULES, holds, passes_rules, type_bronze
from tillstream.operators.ranking import best_sellers_first, top_per_group
from tillstream.operators.sketches import (
    FREQUENT_VALUES_SCHEMA,
    update_frequent_values,
    customers_by_region,
)
from tillstream.operators.spans import overlaps_time_ranges
from tillstream.operators.totals import WINDOW_SECONDS, product_totals
from tillstream.operators.unions import with_placeholder_rows
from tillstream.schemas import BRONZE, PRODUCT_KEYS, SILVER
from tillstream.session import cached
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    repartition_by_size,
    start_stream,
)
from tillstream.tables import BatchTag, Namespace, empty_frame

TRAILING_ORDERS = "orders_trailing_5min"
QUARANTINE_RATE = "quarantine_rate_5min"
HOURLY_TOP_PRODUCTS = "hourly_top_products"
CUSTOMER_ESTIMATES = "customers_by_region"
FREQUENT_VALUES = "frequent_values"

WATCHED_COLUMNS = ("product_name", "customer_name")

_FAILURE_COLUMNS = {
    "order_id": "bad_order_id",
    "customer_name": "bad_customer",
    "quantity": "bad_quantity",
    "order_timestamp": "bad_timestamp",
}


@renewable
def start_trailing_orders(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = TRAILING_ORDERS,
) -> StreamingQuery:
    """Upsert order count and revenue for five-minute windows that slide every minute."""
    orders, options = read_incremental(namespace, options, source, target)
    windows = (
        orders.groupBy(
            window("order_timestamp", f"{WINDOW_SECONDS} seconds", "1 minute")
        )
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
        .select("window.*", "order_count", "revenue")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    table = namespace.keyed_table(
        target, ["window_start"], "History of the liveness counter."
    )
    table.create(windows.schema)
    return start_stream(windows, table, options, settings=LARGE_STATE_SETTINGS)


@renewable
def start_quarantine_rate(
    namespace: Namespace,
    options: StreamOptions,
    source: str = BRONZE,
    target: str = QUARANTINE_RATE,
) -> StreamingQuery:
    """Upsert the number of Bronze rows failing each rule, per five-minute ingestion window."""
    failure_counts = [
        count_if(~holds(ORDER_RULES[rule])).alias(name)
        for rule, name in _FAILURE_COLUMNS.items()
    ]
    bronze, options = read_incremental(
        namespace, options, source, target, every_column=True
    )
    rates = (
        type_bronze(bronze)
        .groupBy(period_start("_ingest_ts", WINDOW_SECONDS).alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            *failure_counts,
            count_if(~passes_rules()).alias("quarantined_rows"),
        )
        .withColumn("quarantine_rate", col("quarantined_rows") / col("row_count"))
    )
    table = namespace.keyed_table(
        target, ["window_start"], "Rejected share of the loaded rows."
    )
    table.create(rates.schema)
    return start_stream(rates, table, options, settings=LARGE_STATE_SETTINGS)


@renewable
def start_hourly_top_products(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = HOURLY_TOP_PRODUCTS,
    places: int = 10,
) -> StreamingQuery:
    """Maintain the top products per hour, re-ranking only the hours affected by each batch.

    The ranking is keyed by hour and rank, so a product that drops out is overwritten. Totals for
    all products are kept in ``<target>_totals``, since any of them may enter the ranking later.
    """
    hour = period_start("order_timestamp", HOUR).alias("hour_start")
    orders, options = read_incremental(namespace, options, source, target)
    updates = product_totals(orders, within=[hour])
    totals = namespace.keyed_table(
        f"{target}_totals",
        ["hour_start", *PRODUCT_KEYS],
        "Takings per hour and product.",
    )
    ranking = namespace.keyed_table(
        target, ["hour_start", "place"], "Each hour's best products."
    )
    totals.create(updates.schema)

    def rank_products(hourly_totals: DataFrame) -> DataFrame:
        top_products = top_per_group(
            hourly_totals, ["hour_start"], best_sellers_first(), places
        )
        return top_products.select("hour_start", "place", *updates.columns[1:])

    def write_batch(batch: DataFrame, tag: BatchTag) -> None:
        with cached(repartition_by_size(batch)) as changes:
            totals.write(changes, tag)
            in_range = overlaps_time_ranges(
                changes, "hour_start", "hour_start", "hour_start"
            )
            ranking.write(
                rank_products(totals.lookup(changes.select("hour_start"), in_range)),
                tag,
            )

    ranking.create(rank_products(totals.read()).schema)
    return start_stream(
        updates, ranking, options, write_batch, settings=LARGE_STATE_SETTINGS
    )


@renewable
def start_customer_estimates(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = CUSTOMER_ESTIMATES,
) -> StreamingQuery:
    """Upsert approximate distinct customer counts. State is one fixed-size sketch per region."""
    orders, options = read_incremental(namespace, options, source, target)
    estimates = customers_by_region(orders)
    table = namespace.keyed_table(
        target, ["scope", "region"], "Estimated distinct customers."
    )
    overall = with_placeholder_rows(
        empty_frame(namespace.spark, estimates.schema), "scope", ["all"]
    )
    table.create_from(overall.fillna(0))
    return start_stream(estimates, table, options)


@renewable
def start_frequent_values(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = FREQUENT_VALUES,
    columns: Sequence[str] = WATCHED_COLUMNS,
) -> StreamingQuery:
    """Maintain a fixed-size summary of each column's most frequent values.

    ``operators.sketches.frequent_values`` turns the stored summary into a report.
    """
    table = namespace.keyed_table(
        target, ["column_name"], "Counters of the most frequent values."
    )
    table.create(FREQUENT_VALUES_SCHEMA)

    def write_batch(batch: DataFrame, tag: BatchTag) -> None:
        summary = table.read().limit(0) if table.is_replaced_by(tag) else table.read()
        table.write(update_frequent_values(summary, batch, columns), tag)

    orders, options = read_incremental(namespace, options, source, target)
    return start_stream(orders.select(*columns), table, options, write_batch)
