"""Exact verification of near-duplicate candidates without materializing every pair.

A large bucket holds either documents that share one passage and little else, or a large cluster of
near-duplicates plus some outliers. Shingle counts rule out the former in linear time. The remaining
documents form candidate groups (the ``crowd`` column), which are split into blocks of bounded size.
Each task compares a pair of blocks (a tile) on their full shingle sets and emits only edges that
merge components. Blocks of a group's largest component are never compared with each other, so the
cost is proportional to the number of outliers times the group size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.llm import arrays
from tillstream.llm.frames import join_skewed_groups
from tillstream.llm.shingles import Similarity
from tillstream.llm.tasks import Batches, map_batches, ship_library
from tillstream.operators.components import find_connected_components
from tillstream.session import materialize

# Target number of blocks per candidate group, for parallelism, subject to the block size limits.
_BLOCKS = 16
_MIN_BLOCK_BYTES = 32 << 10
_MAX_BLOCK_BYTES = 1 << 20

_ROW_BYTES = 256
_TILE_KEYS = ("crowd", "low", "high")


def find_candidate_group_edges(
    pairs: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (left, right) with the same connectivity as comparing all pairs in each group.

    ``pairs`` holds candidate id pairs, each of which puts two documents in the same group.
    ``documents`` has doc_id, text and the ``component`` each document is known to belong to.
    """
    components = find_connected_components(materialize(pairs))
    members = components.union(components.select("root", "root").distinct()).toDF(
        "doc_id", "crowd"
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, similarity)

    ship_library(documents.sparkSession)
    tiles = _assign_tiles(
        materialize(documents.join(members, "doc_id"))
    ).repartitionByRange(*_TILE_KEYS)
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        compare_blocks, "left long, right long"
    )


def filter_candidates(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ids of ``documents`` whose shingles allow a match in another component.

    A match can only share a shingle if the ``smallest`` document containing it is no larger than
    the match, and all its other shingles add to the union. This bounds the Jaccard similarity for
    each match size, which also prunes a cluster's outliers unless they are just below the threshold.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            shingles, offsets = similarity.sets(batch["text"])
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            rows = with_size.take(arrays.offsets_to_row_indices(offsets))
            yield rows.append_column("shingle", pa.array(shingles.view(np.int64)))

    schema = "doc_id long, component long, size long, shingle long"
    shingles = map_batches(
        documents.select("doc_id", "component", "text"), explode_shingles, schema
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shingle_stats = shingles.groupBy("shingle").agg(
        is_shared, F.min("size").alias("smallest")
    )
    overlap = F.sum("count").over(Window.partitionBy("doc_id").orderBy("smallest"))
    union_size = col("size") + greatest(col("smallest") - col("overlap"), lit(0))
    return (
        join_skewed_groups(shingles, shingle_stats.where("is_shared"), ["shingle"])
        .groupBy("doc_id", "size", "smallest")
        .count()
        .withColumn("overlap", overlap)
        .where(100 * col("overlap") >= similarity.min_percent * union_size)
        .select("doc_id")
        .distinct()
    )


def _assign_tiles(documents: DataFrame) -> DataFrame:
    """Assign each document a ``block`` and replicate it to every tile (low, high) using that block.

    Each group's outliers go in its first blocks, and its largest component in the rest.
    """
    weight = F.sum(octet_length("text") + _ROW_BYTES).alias("weight")
    block_bytes = least(
        greatest(F.sum("weight") / _BLOCKS, lit(_MIN_BLOCK_BYTES)),
        lit(_MAX_BLOCK_BYTES),
    )
    layouts = (
        documents.groupBy("crowd", "component")
        .agg(weight)
        .groupBy("crowd")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("family"),
            ceil(F.max("weight") / block_bytes).alias("family_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias(
                "stray_blocks"
            ),
        )
        .where(col("stray_blocks") > 0)
    )
    outlier_blocks = col("stray_blocks")
    main_blocks = col("family_blocks")
    is_outlier = col("component") != col("family")
    id_hash = xxhash64("doc_id")
    block = when(is_outlier, pmod(id_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(id_hash, main_blocks)
    )
    paired_blocks = sequence(
        lit(0), outlier_blocks + when(is_outlier, main_blocks).otherwise(0) - 1
    )
    return (
        join_skewed_groups(documents, layouts, ["crowd"])
        .select(
            *documents.columns,
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_edges_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids = tile["doc_id"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    shingles, offsets = similarity.sets(tile["text"].combine_chunks())
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    shingle_mask = np.zeros(len(vocabulary), bool)
    is_low, is_high = (
        tile["block"].to_numpy() == tile[key][0].as_py() for key in ("low", "high")
    )
    high_start = len(tile) - is_high.sum()
    left, right = [], []
    for row in np.flatnonzero(is_low):
        start = max(high_start, row + 1)
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = True
        is_shared = shingle_mask[codes[offsets[start] :]]
        shingle_mask[row_codes] = False
        overlaps = arrays.sum_by_row(
            is_shared, offsets[start:] - offsets[start], np.int64
        )
        matches = start + np.flatnonzero(
            similarity.holds(overlaps, sizes[row], sizes[start:])
        )
        while len(matches := matches[labels[matches] != labels[row]]):
            left.append(row)
            right.append(matches[0])
            labels[labels == labels[matches[0]]] = labels[row]
    return pa.table({"left": ids[left], "right": ids[right]})
