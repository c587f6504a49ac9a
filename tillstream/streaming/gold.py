"""Gold layer: business aggregates, updated incrementally from the Silver stream.

Running totals are held in streaming state. Each batch emits the full new values of the keys it
updated, so writing a batch is a plain upsert with no need to re-aggregate stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import utc_day
from tillstream.operators.totals import (
    LATENESS_SECONDS,
    product_totals,
    region_totals,
    revenue_by_category,
)
from tillstream.schemas import (
    GOLD_SCHEMAS,
    PRODUCT_KEYS,
    TOP_PRODUCTS,
    REGION_KEYS,
    ORDERS_BY_REGION,
    REVENUE,
    REVENUE_KEYS,
    SILVER,
    TABLE_COMMENTS,
    TableNames,
)
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    repartition_by_size,
    start_stream,
    with_batch_id,
)
from tillstream.tables import BatchTag, Namespace, empty_frame

CLOSED_WINDOWS = "revenue_closed_windows"
PRODUCT_UPDATES = "product_update_log"

GOLD_KEYS = {
    REVENUE: REVENUE_KEYS,
    ORDERS_BY_REGION: REGION_KEYS,
    TOP_PRODUCTS: PRODUCT_KEYS,
}


def create_gold(namespace: Namespace, names: TableNames = TableNames()) -> None:
    """Create any missing Gold tables, so they can be queried before the first order arrives."""
    for name, (default_name, keys) in zip(names.gold, GOLD_KEYS.items()):
        namespace.keyed_table(name, keys, TABLE_COMMENTS[default_name]).create(
            GOLD_SCHEMAS[default_name]
        )


def read_gold(namespace: Namespace, name: str) -> DataFrame:
    """Read one of the three Gold tables, or return an empty DataFrame if it does not exist yet."""
    if namespace.exists(name):
        return namespace.read(name)
    return empty_frame(namespace.spark, GOLD_SCHEMAS[name])


def start_gold(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    revenue_target: str = REVENUE,
    regions_target: str = ORDERS_BY_REGION,
    products_target: str = TOP_PRODUCTS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Start all three Gold streams. Each table is created by its first non-empty batch."""
    return [
        start_revenue(namespace, options, source, revenue_target, lateness_seconds),
        start_regions(namespace, options, source, regions_target),
        start_products(namespace, options, source, products_target),
    ]


@renewable
def start_revenue(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = REVENUE,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Upsert revenue per category in five-minute windows.

    The watermark drops an order if its window ended at least ``lateness_seconds`` before the
    latest order in previous batches. A backlog is read as one batch, so none of it is dropped.
    """
    orders_df, options = read_incremental(namespace, options, source, target)
    totals_df = revenue_by_category(orders_df, lateness_seconds)
    table = namespace.keyed_table(target, REVENUE_KEYS, TABLE_COMMENTS[REVENUE])
    return start_stream(totals_df, table, options)


@renewable
def start_regions(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = ORDERS_BY_REGION,
) -> StreamingQuery:
    """Upsert the running order count and revenue of each region."""
    orders_df, options = read_incremental(namespace, options, source, target)
    totals_df = region_totals(orders_df)
    table = namespace.keyed_table(target, REGION_KEYS, TABLE_COMMENTS[ORDERS_BY_REGION])
    return start_stream(totals_df, table, options)


@renewable
def start_products(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = TOP_PRODUCTS,
) -> StreamingQuery:
    """Upsert running revenue and units sold, with one row per product name and category."""
    orders_df, options = read_incremental(namespace, options, source, target)
    totals_df = product_totals(orders_df)
    table = namespace.keyed_table(target, PRODUCT_KEYS, TABLE_COMMENTS[TOP_PRODUCTS])
    return start_stream(totals_df, table, options, settings=LARGE_STATE_SETTINGS)


@renewable
def start_closed_windows(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = CLOSED_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append each revenue window once, after the watermark has finalized it."""
    orders_df, options = read_incremental(namespace, options, source, target)
    totals_df = revenue_by_category(orders_df, lateness_seconds)
    table = namespace.append_table(
        target, "Five-minute takings per category, once final."
    )
    table.create(GOLD_SCHEMAS[REVENUE])
    return start_stream(totals_df, table, options, mode="append")


@renewable
def start_product_updates(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = PRODUCT_UPDATES,
) -> StreamingQuery:
    """Append each batch's updated product totals as a change feed for downstream merges.

    ``batch_id`` orders a product's rows; ``batch_day`` is the ingestion date of its latest order.
    """
    batch_day = utc_day(F.max("_ingest_ts")).alias("batch_day")
    orders_df, options = read_incremental(namespace, options, source, target)
    totals_df = product_totals(orders_df, also=[batch_day])
    log_table = namespace.append_table(
        target, "New product totals after each batch that changed them."
    )
    log_table.create(with_batch_id(totals_df, 0).schema)

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        log_table.write(with_batch_id(repartition_by_size(batch_df), tag.batch_id), tag)

    return start_stream(
        totals_df, log_table, options, write_batch, settings=LARGE_STATE_SETTINGS
    )
