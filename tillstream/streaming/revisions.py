"""Order revisions: upsert full rows by key and incrementally maintain their aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import retractable
from tillstream.functions.times import utc_day
from tillstream.operators.dedup import last_per_key
from tillstream.operators.unions import union_by_name
from tillstream.schemas import REGION_KEYS, SILVER
from tillstream.session import cached
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.runner import StreamOptions, start_stream, with_batch_id
from tillstream.tables import DELETED, AppendTable, BatchTag, KeyedTable, Namespace

REVISIONS = "order_revisions"
CURRENT_ORDERS = "orders_current"
REVISED_REGIONS = "revised_orders_by_region"

ORDER_KEYS = ("order_id",)
# The columns of an order version needed to maintain the region totals.
VERSION_COLUMNS = ("order_id", "revision_no", "region", "order_status", "total_amount")

_PARTIAL_AGGREGATE_SCHEMA = ", ".join(
    f"{name} {part_type}" for name, part_type in retractable.PART_TYPES.items()
)
_MERGE_LOG_SCHEMA = (
    "batch_day date, source_rows bigint, inserted_rows bigint, updated_rows bigint, "
    f"stored_rows bigint, stored_revenue double, revenue_parts struct<{_PARTIAL_AGGREGATE_SCHEMA}>, batch_id bigint"
)
_MEASURES = ("order_count", "cancelled_orders", *retractable.PART_TYPES)


def seed_orders(
    namespace: Namespace, source: str = SILVER, target: str = CURRENT_ORDERS
) -> KeyedTable:
    """Create ``target`` from the unrevised orders in ``source`` if it does not exist."""
    table = namespace.keyed_table(
        target, ORDER_KEYS, "The current version of each order."
    )
    table.create_from(_with_null_revision(namespace.read(source)))
    return table


@renewable
def start_upsert(
    namespace: Namespace,
    options: StreamOptions,
    source: str = REVISIONS,
    target: str = CURRENT_ORDERS,
    keys: Sequence[str] = ORDER_KEYS,
    newest_by: Sequence[str] = ("revision_no",),
    skip_null_keys: bool = False,
    merge_log: str | None = None,
) -> StreamingQuery:
    """Upsert full rows from ``source`` into ``target``, creating it from the first rows if needed.

    Each batch is deduplicated to the latest row per key by ``newest_by``; a later batch always
    overwrites an earlier one. Key matching is null-safe, unless ``skip_null_keys`` is set to drop
    null keys. ``merge_log`` names a table that receives one row of metrics per batch. It keeps
    running totals, so this stream must be the target's only writer once logging has started.
    """
    table = namespace.keyed_table(target, keys, "The current version of each order.")
    log = (
        namespace.append_table(merge_log, "What each merge did.") if merge_log else None
    )
    if log:
        log.create(_MERGE_LOG_SCHEMA)

    def write_batch(batch: DataFrame, tag: BatchTag) -> None:
        changes = last_per_key(batch, keys, newest_by)
        # Log first, so a batch replayed after a failure computes metrics on the pre-merge table.
        if log:
            metrics = _compute_merge_metrics(table, log, tag, batch, changes)
            log.write(with_batch_id(metrics, tag.batch_id), tag)
        table.write(changes, tag)

    updates, options = read_incremental(namespace, options, source, target)
    if skip_null_keys:
        updates = updates.dropna(subset=list(keys))
    return start_stream(updates, table, options, write_batch)


@renewable
def start_revised_regions(
    namespace: Namespace,
    options: StreamOptions,
    source: str = REVISIONS,
    orders: str = SILVER,
    target: str = REVISED_REGIONS,
) -> StreamingQuery:
    """Seed region totals from ``orders`` on the first run, then update them as revisions arrive.

    A revision applies only if its number is higher than the order's current one. It retracts the
    old version from the totals and adds the new one. Read the result with ``read_revised_regions``.
    """
    totals = namespace.keyed_table(
        target, REGION_KEYS, "Region totals of current order versions."
    )
    versions = namespace.keyed_table(
        f"{target}_versions",
        ORDER_KEYS,
        "What each order currently adds to the region totals.",
    )
    unrevised = _with_null_revision(namespace.read(orders)).select(*VERSION_COLUMNS)
    versions.create_from(unrevised.orderBy(*ORDER_KEYS))
    totals.create_from(
        _sum_by_region(
            _compute_region_deltas(versions.read().withColumn("sign", lit(1)))
        )
    )

    def write_batch(batch: DataFrame, tag: BatchTag) -> None:
        incoming = last_per_key(batch, ORDER_KEYS, ["revision_no"])
        current = versions.lookup(batch.select(*ORDER_KEYS))
        joined = incoming.select(
            *ORDER_KEYS, struct(*VERSION_COLUMNS).alias("new")
        ).join(
            current.select(*ORDER_KEYS, struct(*VERSION_COLUMNS).alias("old")),
            list(ORDER_KEYS),
            "left",
        )
        changes = joined.where(
            "old.revision_no IS NULL OR new.revision_no > old.revision_no"
        )
        with cached(changes):
            signed_versions = array_compact(
                array(
                    col("old").withField("sign", lit(-1)),
                    col("new").withField("sign", lit(1)),
                )
            )
            deltas = _compute_region_deltas(changes.select(inline(signed_versions)))
            # Write totals first: a replayed batch needs the old versions to recompute the deltas.
            totals.write(_apply_region_deltas(totals.read(), deltas), tag)
            versions.write(changes.select("new.*"), tag)

    revisions, options = read_incremental(namespace, options, source, target)
    if options.edition > totals.version().edition:
        raise ValueError(
            f"{source} was rebuilt, so {target} must be started under a new name"
        )
    revisions = revisions.dropna(subset=list(ORDER_KEYS)).select(*VERSION_COLUMNS)
    return start_stream(revisions, totals, options, write_batch)


def read_revised_regions(
    namespace: Namespace, table: str = REVISED_REGIONS
) -> DataFrame:
    """Read per-region orders, cancellations and revenue written by ``start_revised_regions``."""
    revenue = retractable.total().alias("total_revenue")
    return namespace.read(table).select(
        "region", "order_count", "cancelled_orders", revenue
    )


def _with_null_revision(orders: DataFrame) -> DataFrame:
    return orders.withColumn("revision_no", lit(None).cast("long"))


def _compute_merge_metrics(
    table: KeyedTable,
    log: AppendTable,
    tag: BatchTag,
    batch: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return one metrics row for upserting ``changes`` into ``table`` (none for an empty batch)."""

    def compute_deltas(df: DataFrame, sign: int, **extra: int) -> DataFrame:
        counts = {
            name: lit(n).cast("long")
            for name, n in {"stored_rows": sign, **extra}.items()
        }
        values = counts | retractable.part_deltas(col("total_amount"), lit(sign))
        return df.select(*(value.alias(name) for name, value in values.items()))

    deltas = [
        batch.select("_ingest_ts", lit(1).alias("source_rows")),
        compute_deltas(changes, 1, inserted_rows=1, updated_rows=0),
    ]
    if table.head() and not table.is_replaced_by(tag):
        matched = table.lookup(batch.select(*table.keys))
        deltas.append(compute_deltas(matched, -1, inserted_rows=-1, updated_rows=1))
        if (log_version := log.version()).batches:
            deltas.append(
                log.rows_added_by(log_version).select("stored_rows", "revenue_parts.*")
            )
        else:
            deltas.append(compute_deltas(table.read(), 1))
    count_columns = ("source_rows", "inserted_rows", "updated_rows", "stored_rows")
    totals = union_by_name(deltas).agg(
        utc_day(F.max("_ingest_ts")).alias("batch_day"),
        *(
            F.sum(name).alias(name)
            for name in (*count_columns, *retractable.PART_TYPES)
        ),
    )
    return totals.where(col("source_rows") > 0).select(
        "batch_day",
        *count_columns,
        retractable.total().alias("stored_revenue"),
        struct(*retractable.PART_TYPES).alias("revenue_parts"),
    )


def _compute_region_deltas(versions: DataFrame) -> DataFrame:
    """Compute each order version's delta to its region totals. A ``sign`` of -1 is a retraction."""
    sign = col("sign")
    measures = {
        "order_count": sign,
        "cancelled_orders": when(col("order_status") == "CANCELLED", sign).otherwise(0),
        **retractable.part_deltas(col("total_amount"), sign),
    }
    return versions.select(
        "region", *(value.alias(name) for name, value in measures.items())
    )


def _sum_by_region(df: DataFrame, *extra: str) -> DataFrame:
    return df.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in (*_MEASURES, *extra))
    )


def _apply_region_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return new totals for the regions in ``deltas``, marking those with no orders as deleted."""
    combined = totals.unionByName(
        deltas.withColumn("moves", lit(1)), allowMissingColumns=True
    )
    updated = _sum_by_region(combined, "moves").where(col("moves") > 0).drop("moves")
    return updated.withColumn(DELETED, col("order_count") == 0)
