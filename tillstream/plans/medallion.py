"""The order pipeline: landing files to Bronze, to Silver and quarantine, to three Gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from tillstream.operators.quality import ORDER_RULES, Rules
from tillstream.operators.totals import LATENESS_SECONDS
from tillstream.plans.pipeline import Layer, Pipeline, PipelineLocations
from tillstream.schemas import TEXT_TYPES
from tillstream.streaming import bronze, customers, gold, silver
from tillstream.streaming import monitors as live
from tillstream.streaming.runner import StreamGroup

# Trigger intervals for long-running streams.
ROW_INTERVAL = "10 seconds"
TOTALS_INTERVAL = "15 seconds"

# Optional Gold tables, mapped to the functions that start their streams.
MONITORS = {
    gold.CLOSED_WINDOWS: gold.start_closed_windows,
    gold.PRODUCT_UPDATES: gold.start_product_updates,
    live.TRAILING_ORDERS: live.start_trailing_orders,
    live.QUARANTINE_RATE: live.start_quarantine_rate,
    live.HOURLY_TOP_PRODUCTS: live.start_hourly_top_products,
    live.CUSTOMER_ESTIMATES: live.start_customer_estimates,
    live.FREQUENT_VALUES: live.start_frequent_values,
    customers.SESSIONS: customers.start_sessions,
    customers.DOUBLE_SUBMITS: customers.start_double_submits,
}


def medallion(
    site: PipelineLocations,
    rules: Rules = ORDER_RULES,
    lateness_seconds: int = LATENESS_SECONDS,
    remember_seconds: int | None = None,
    monitors: Sequence[str] = (),
    max_batch_bytes: int | None = None,
    infer_types: bool = False,
    subfolders: str = "",
) -> Pipeline:
    """Build the full pipeline. Call ``run_once`` on a schedule, or ``start`` to leave it running.

    The layers are bronze, silver and gold; use ``only`` to run each as a separate job. ``monitors``
    selects optional tables from ``MONITORS``. With ``infer_types``, each Bronze column's type is
    inferred from its first values instead of defaulting to string. The remaining arguments are
    passed to the layers' streams.
    """
    bronze_starter = partial(
        bronze.start_bronze,
        landing=site.landing,
        schema_location=site.schema_location,
        target=site.tables.bronze,
        declared={} if infer_types else TEXT_TYPES,
        infer_types=infer_types,
        max_batch_bytes=max_batch_bytes,
        subfolders=subfolders,
    )
    downstream = build_pipeline_from_bronze(
        site, rules, lateness_seconds, remember_seconds, monitors
    )
    return Pipeline(
        site, [Layer("bronze", [bronze_starter], ROW_INTERVAL), *downstream.layers]
    )


def build_pipeline_from_bronze(
    site: PipelineLocations,
    rules: Rules = ORDER_RULES,
    lateness_seconds: int = LATENESS_SECONDS,
    remember_seconds: int | None = None,
    monitors: Sequence[str] = (),
) -> Pipeline:
    """Build only the Silver and Gold layers, for a Bronze table that is loaded separately."""
    names = site.tables
    validation_kwargs = {"source": names.bronze, "rules": rules}
    start_silver = partial(silver.start_accepted, remember_seconds=remember_seconds)
    silver_starters = [
        partial(start_silver, target=names.silver, **validation_kwargs),
        partial(silver.start_quarantine, target=names.quarantine, **validation_kwargs),
    ]
    starters_by_target = {
        names.revenue: partial(gold.start_revenue, lateness_seconds=lateness_seconds),
        names.regions: gold.start_regions,
        names.products: gold.start_products,
        **{name: MONITORS[name] for name in monitors},
    }
    source_overrides = {live.QUARANTINE_RATE: names.bronze}
    gold_starters = [
        partial(
            starter, source=source_overrides.get(target, names.silver), target=target
        )
        for target, starter in starters_by_target.items()
    ]
    layers = [
        Layer("silver", silver_starters, ROW_INTERVAL),
        Layer(
            "gold",
            gold_starters,
            TOTALS_INTERVAL,
            partial(gold.create_gold, names=names),
        ),
    ]
    return Pipeline(site, layers)


def rebuild(
    site: PipelineLocations,
    rules: Rules = ORDER_RULES,
    lateness_seconds: int = LATENESS_SECONDS,
    remember_seconds: int | None = None,
) -> StreamGroup:
    """Run a full refresh of Silver, quarantine and Gold from Bronze, applying ``rules``.

    The streams run as a new edition: they start from new checkpoints and read all of Bronze as
    their first batch, which overwrites each table atomically. Later runs resume from those
    checkpoints, so deduplication and aggregation state match the rebuilt tables. Any other stream
    that reads Silver automatically reprocesses it from the beginning. Earlier repairs are not
    preserved. Stop any running streams first.
    """
    edition = site.namespace.edition(*site.tables) + 1
    pipeline = build_pipeline_from_bronze(
        site, rules, lateness_seconds, remember_seconds
    )
    return pipeline.run_once(options=site.stream_options(edition=edition))
