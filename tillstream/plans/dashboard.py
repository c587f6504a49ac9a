"""The five queries behind the shop's dashboard. All are batch reads of stored tables, by name."""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    desc_nulls_last,
    lit,
)

from tillstream.functions.times import MINUTE, add_seconds
from tillstream.operators.ranking import best_sellers_first
from tillstream.operators.unions import union_by_name
from tillstream.schemas import (
    TOP_PRODUCTS,
    QUARANTINE,
    ORDERS_BY_REGION,
    REVENUE,
    SILVER,
    TableNames,
)
from tillstream.tables import Namespace

PANELS = "dashboard_panels"
REFRESH_SECONDS = MINUTE

_CHART = "revenue_over_time"

Instant = datetime | Column


def revenue_over_time(namespace: Namespace, table: str = REVENUE) -> DataFrame:
    """Return all revenue windows, newest first."""
    return namespace.read(table).orderBy(desc("window_start"))


def top_products(
    namespace: Namespace, table: str = TOP_PRODUCTS, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products by revenue, highest first."""
    return namespace.read(table).orderBy(*best_sellers_first()).limit(places)


def orders_by_region(namespace: Namespace, table: str = ORDERS_BY_REGION) -> DataFrame:
    """Return the totals for each region, highest revenue first."""
    return namespace.read(table).orderBy(desc_nulls_last("total_revenue"))


def orders_last_5_min(
    namespace: Namespace, table: str = SILVER, now: Instant | None = None
) -> DataFrame:
    """Count orders placed since five minutes before ``now``, as a liveness metric.

    ``now`` defaults to the current timestamp.
    """
    cutoff = add_seconds(current_timestamp() if now is None else lit(now), -5 * MINUTE)
    recent_df = namespace.read(table).where(col("order_timestamp") >= cutoff)
    return recent_df.agg(count("*").alias("orders_last_5_min"))


def quarantined_records(namespace: Namespace, table: str = QUARANTINE) -> DataFrame:
    """Count quarantined rows, as a data quality metric."""
    return namespace.read(table).agg(count("*").alias("quarantined_records"))


def build_panels(
    namespace: Namespace, now: Instant | None = None, names: TableNames = TableNames()
) -> dict[str, DataFrame]:
    """Return all five queries, keyed by panel name. Each reads only fully committed batches."""
    return {
        _CHART: revenue_over_time(namespace, names.revenue)
    } | _build_summary_panels(namespace, now, names)


def iter_refreshes(
    namespace: Namespace,
    every_seconds: float = REFRESH_SECONDS,
    now: Instant | None = None,
    table: str = PANELS,
    names: TableNames = TableNames(),
) -> Iterator[int]:
    """Refresh the dashboard indefinitely, once per iteration and at most every ``every_seconds``.

    Each refresh overwrites ``table`` atomically, so a front end never mixes two refreshes. The
    revenue chart grows with history, so it is not copied: ``revenue_version`` records the matching
    version of its table. Yields the refresh number to pass to ``read_panel_snapshot``.
    """
    panels_table = namespace.append_table(
        table, "What the dashboard shows since its last refresh."
    )
    while True:
        next_refresh_at = time.monotonic() + every_seconds
        head = panels_table.head()
        revenue_version = namespace.stored_table(names.revenue).version()
        metadata_cols = (
            lit(head.number + 1 if head else 0).cast("long").alias("refresh_no"),
            current_timestamp().alias("refreshed_at"),
            lit(revenue_version.number).cast("long").alias("revenue_version"),
        )
        summary_df = union_by_name(
            panel_df.select(*metadata_cols, lit(name).alias("panel"), "*")
            for name, panel_df in _build_summary_panels(namespace, now, names).items()
        )
        yield panels_table.overwrite(summary_df).number
        time.sleep(max(next_refresh_at - time.monotonic(), 0))


def read_panel_snapshot(
    namespace: Namespace,
    refresh_no: int | None = None,
    table: str = PANELS,
    revenue: str = REVENUE,
) -> DataFrame:
    """Return the rows of all five panels as of the given refresh, by default the latest."""
    summary_df = namespace.append_table(table).read(refresh_no)
    snapshot_no, revenue_version = summary_df.select(
        "refresh_no", "revenue_version"
    ).first()
    chart_df = namespace.stored_table(revenue).read(revenue_version)
    metadata_cols = lit(snapshot_no).cast("long").alias("refresh_no"), lit(
        _CHART
    ).alias("panel")
    return union_by_name(
        [
            chart_df.select(*metadata_cols, "*"),
            summary_df.drop("refreshed_at", "revenue_version"),
        ]
    )


def _build_summary_panels(
    namespace: Namespace, now: Instant | None, names: TableNames
) -> dict[str, DataFrame]:
    return {
        "top_products": top_products(namespace, names.products),
        "orders_by_region": orders_by_region(namespace, names.regions),
        "orders_last_5_min": orders_last_5_min(namespace, names.silver, now),
        "quarantined_records": quarantined_records(namespace, names.quarantine),
    }
