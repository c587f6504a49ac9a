"""Connected components for graphs with long paths, high-degree nodes or a giant component.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate:
a union-find within each partition, then pointer jumping, which redirects each edge to its target's
minimum target. The edge count never grows, and each iteration at least halves path lengths.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tillstream.session import materialize

EDGES_PER_TASK = 500_000


def find_connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its component.

    ``pairs`` is an undirected edge list with two columns of the same type.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = pairs.select(*endpoints).where(col("node") != col("root"))
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    # The first iteration spreads high-degree nodes across partitions and leaves at most one edge
    # per node in each. Later iterations can then partition by node, which is required to merge
    # a node's targets.
    partition_cols = ["node", "root"]
    while True:
        edges = materialize(
            _merge_local_components(
                edges.repartitionByRange(num_partitions, *partition_cols)
            )
        )
        unconverged_df = materialize(_find_unconverged_nodes(edges))
        if unconverged_df.isEmpty():
            return edges
        edges = edges.join(unconverged_df, col("root") == col("via"), "left").select(
            "node", coalesce("onward", "root").alias("root")
        )
        partition_cols = ["node"]


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum target of nodes with multiple targets, or with both in- and out-edges."""
    endpoints = array(
        struct(col("node").alias("via"), col("root").alias("onward")),
        struct(col("root").alias("via"), lit(None).alias("onward")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("via")
        .agg(F.min("onward").alias("onward"), count("*").alias("edges"))
        .where(col("onward").isNotNull() & (col("edges") > 1))
        .drop("edges")
    )


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Link each node directly to the minimum node reachable within its partition."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        if not batch_list:
            return
        table = pa.Table.from_batches(batch_list)
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(endpoint, nodes).to_numpy() for endpoint in table.columns
        )
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[src], parent[dst]):
            root_pairs = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, root_pairs[1], root_pairs[0])
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        children = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "root": nodes.take(parent[children])}
        )

    return edges.mapInArrow(union_find, edges.schema)
