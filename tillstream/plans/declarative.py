"""The order pipeline, defined declaratively as a list of datasets and their inputs.

Its Silver layer differs from that of ``plans.medallion``: orders are deduplicated *before*
validation, null timestamps are allowed, and invalid rows are counted instead of quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.quality import ORDER_EXPECTATIONS, Rules, type_bronze
from tillstream.operators.totals import (
    product_totals,
    region_totals,
    revenue_by_category,
)
from tillstream.plans.medallion import ROW_INTERVAL, TOTALS_INTERVAL
from tillstream.plans.pipeline import Layer, Pipeline, PipelineLocations
from tillstream.schemas import (
    BRONZE,
    PRODUCT_KEYS,
    TOP_PRODUCTS,
    REGION_KEYS,
    ORDERS_BY_REGION,
    REVENUE,
    REVENUE_KEYS,
    TABLE_COMMENTS,
    TEXT_TYPES,
    TableNames,
)
from tillstream.streaming.bronze import create_bronze, start_bronze
from tillstream.streaming.expectations import start_validated_stream
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.runner import StreamOptions
from tillstream.tables import Namespace

LANDING = "<landing folder>"


@dataclass(frozen=True)
class Dataset:
    """Declarative definition of a table and its inputs."""

    name: str
    comment: str
    inputs: Sequence[str]
    """Upstream datasets or existing tables, or ``[LANDING]`` to ingest the landing folder."""
    define: Callable[..., DataFrame] | None = None
    """Transformation that takes one streaming DataFrame per input."""
    unique_by: str | None = None
    expectations: Rules = field(default_factory=dict)
    keys: Sequence[str] = ()
    """Upsert keys for an aggregate. If empty, rows are appended."""
    infer_types: bool = False
    """Landing folder only: infer each column's type from its first values instead of using string."""


def order_datasets(
    names: TableNames = TableNames(), infer_types: bool = False
) -> list[Dataset]:
    """Return the dataset definitions for Bronze, Silver and the three Gold tables."""
    gold_inputs = [names.silver]
    comments = TABLE_COMMENTS
    return [
        Dataset(names.bronze, comments[BRONZE], [LANDING], infer_types=infer_types),
        Dataset(
            names.silver,
            "The first copy of each order, typed, if it meets the expectations.",
            [names.bronze],
            type_bronze,
            unique_by="order_id",
            expectations=ORDER_EXPECTATIONS,
        ),
        Dataset(
            names.revenue,
            comments[REVENUE],
            gold_inputs,
            revenue_by_category,
            keys=REVENUE_KEYS,
        ),
        Dataset(
            names.regions,
            comments[ORDERS_BY_REGION],
            gold_inputs,
            region_totals,
            keys=REGION_KEYS,
        ),
        Dataset(
            names.products,
            comments[TOP_PRODUCTS],
            gold_inputs,
            product_totals,
            keys=PRODUCT_KEYS,
        ),
    ]


def declarative(
    site: PipelineLocations,
    datasets: Sequence[Dataset] | None = None,
    infer_types: bool = False,
) -> Pipeline:
    """Build a pipeline that runs the datasets in dependency order.

    ``datasets`` defaults to ``order_datasets`` with the table names from ``site``.
    """
    datasets = datasets or order_datasets(site.tables, infer_types)
    by_name = {dataset.name: dataset for dataset in datasets}
    if len(by_name) < len(datasets):
        raise ValueError("two datasets have the same name")
    graph = TopologicalSorter({d.name: by_name.keys() & d.inputs for d in datasets})
    graph.prepare()
    layers = []
    while names := sorted(graph.get_ready()):
        ready = [by_name[name] for name in names]
        interval = (
            TOTALS_INTERVAL if all(dataset.keys for dataset in ready) else ROW_INTERVAL
        )
        starters = [partial(_start_dataset, dataset, site) for dataset in ready]
        layers.append(Layer("+".join(names), starters, interval))
        graph.done(*names)
    return Pipeline(site, layers)


@renewable
def _start_dataset(
    dataset: Dataset,
    site: PipelineLocations,
    namespace: Namespace,
    options: StreamOptions,
) -> StreamingQuery:
    if LANDING in dataset.inputs:
        declared_types = {} if dataset.infer_types else TEXT_TYPES
        create_bronze(namespace, declared_types, dataset.name, dataset.comment)
        bronze_args = site.landing, site.schema_location, dataset.name
        return start_bronze(
            namespace, options, *bronze_args, infer_types=dataset.infer_types
        )
    if dataset.keys:
        table = namespace.keyed_table(dataset.name, dataset.keys, dataset.comment)
    else:
        table = namespace.append_table(dataset.name, dataset.comment)
    options = options.following(namespace, *dataset.inputs)
    input_dfs = []
    for source in dataset.inputs:
        source_df, options = read_incremental(
            namespace, options, source, dataset.name, not dataset.keys
        )
        input_dfs.append(source_df)
    output_df = dataset.define(*input_dfs)
    return start_validated_stream(
        namespace, options, output_df, table, dataset.expectations, dataset.unique_by
    )
