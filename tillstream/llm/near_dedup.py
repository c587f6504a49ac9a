"""Near-deduplication using SetSketch LSH banding, likelihood estimates and exact verification.

Documents with identical shingle sets are deduplicated first. Documents that match in a band of
registers share a bucket. Buckets are processed in two phases, so that m near-duplicates cost about
m comparisons rather than m squared:

1. Each document is compared with the leaders of its buckets and verified against the best match.
2. Buckets that still span several components are prefiltered, small ones by likelihood and large
   ones by shingle counts. ``crowds`` then resolves the remaining candidates exactly.

Every edge is verified. A pair with a similarity of exactly 0.8 is missed with a probability below
one in a million, which falls steeply at higher similarities.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillstream.llm import arrays, crowds, set_sketch
from tillstream.llm.frames import (
    select_texts_with_id,
    join_skewed_groups,
    repartition_if_small,
)
from tillstream.llm.set_sketch import REGISTER_TYPE, NUM_REGISTERS
from tillstream.llm.shingles import Similarity
from tillstream.llm.tasks import Batches, map_batches
from tillstream.operators.components import find_connected_components
from tillstream.operators.joins import prefilter_by_keys, split_by_keys
from tillstream.operators.ranking import top_per_group
from tillstream.session import materialize

DEFAULT_SIMILARITY = Similarity(shingle_words=5, min_percent=80)
SMALL_BUCKET_SIZE = 16

# False negative rate of banding, or of the later likelihood test, for a pair at the threshold.
_MISS_PROBABILITY = 2e-7
_SIDES = ("left", "right")


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    small_bucket: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals doc_id. Texts that are null or have no words never match. Rows with a null id are dropped.
    Rows that share an id each get a result and are verified using their lexicographically greatest
    text. ``small_bucket`` affects only the execution plan.
    """
    texts = select_texts_with_id(docs)
    sketches = materialize(_sketch_texts(repartition_if_small(texts), similarity))
    unique_sketches = materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("registers").alias("registers"))
    )
    roots = _find_components(
        unique_sketches.drop("digest"), texts, similarity, small_bucket
    )
    digest_components = _with_component(unique_sketches, roots).select(
        "digest", "component"
    )
    component_id = coalesce("component", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns unchanged.

    Rows with a null id are kept. Ties on id are broken by the lexicographically greatest text.
    """
    duplicate_ids = materialize(
        near_duplicates(docs, similarity)
        .groupBy(col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where(~col("kept") | (col("rows") > 1))
    )
    affected, unaffected = split_by_keys(docs, duplicate_ids.select("doc_id"))
    retained = affected.select("doc_id", "text", struct("*").alias("row")).join(
        duplicate_ids.where(~col("kept")), "doc_id", "left_anti"
    )
    deduplicated = top_per_group(
        retained.dropna(subset="doc_id"), ["doc_id"], [desc("text")], 1
    )
    return unaffected.union(affected.where(isnull("doc_id"))).union(
        deduplicated.select("row.*")
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: Similarity, small_bucket: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each id in ``sketches`` that is connected to a smaller id."""
    members = materialize(_find_shared_buckets(sketches, similarity))
    sketches = materialize(prefilter_by_keys(sketches, members.select("doc_id")))
    texts = prefilter_by_keys(texts, members.select("doc_id"))
    texts = materialize(texts.groupBy("doc_id").agg(F.max("text").alias("text")))

    leader_pairs = members.where("leader != doc_id").select("leader", "doc_id")
    best_pairs = top_per_group(
        _prefilter_pairs(leader_pairs, sketches, similarity),
        ["right"],
        [desc("estimate"), "left"],
        1,
    )
    roots = find_connected_components(
        materialize(_verify_pairs(best_pairs.select(*_SIDES), texts, similarity))
    )

    unresolved = materialize(
        _filter_unresolved_buckets(materialize(_with_component(members, roots)))
    )
    if unresolved.isEmpty():
        return roots
    docs = materialize(_with_component(texts, roots))
    is_small = col("size") <= small_bucket
    candidate_pairs = _prefilter_pairs(
        _pairs_across_components(unresolved.where(is_small)), sketches, similarity
    )
    candidate_pairs = candidate_pairs.select(*_SIDES)
    large_buckets = unresolved.where(~is_small)
    if not large_buckets.isEmpty():
        candidate_docs = crowds.filter_candidates(
            prefilter_by_keys(docs, large_buckets.select("doc_id")), similarity
        )
        candidate_pairs = candidate_pairs.union(
            large_buckets.join(candidate_docs, "doc_id").select("leader", "doc_id")
        )
    edges = roots.union(
        crowds.find_candidate_group_edges(candidate_pairs, docs, similarity)
    )
    return find_connected_components(materialize(edges))


def _sketch_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, max_bytes=arrays.SLICE_BYTES // 4):
            shingles, offsets = similarity.sets(batch["text"])
            registers = set_sketch.sketch(shingles, offsets).ravel()
            digests = (
                hashlib.sha256(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [digest.digest()[:16] for digest in digests],
                    "registers": arrays.to_binary_array(
                        registers, NUM_REGISTERS * np.arange(len(offsets))
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return map_batches(texts, sketch_batches, schema)


def _choose_band_size(similarity: Similarity) -> int:
    """Return the largest band size whose miss rate at the threshold is within ``_MISS_PROBABILITY``."""
    match_probability = similarity.min_percent / 100
    return max(
        (
            band_size
            for band_size in range(1, NUM_REGISTERS + 1)
            if (1 - match_probability**band_size) ** (NUM_REGISTERS // band_size)
            <= _MISS_PROBABILITY
        ),
        default=1,
    )


def _find_shared_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the doc_ids in each ``bucket`` of ``size`` above 1, with the smallest as ``leader``."""
    band_size = _choose_band_size(similarity)
    band_bytes = band_size * REGISTER_TYPE.itemsize
    bands = explode(sequence(lit(0), lit(NUM_REGISTERS // band_size - 1))).alias("band")
    band_registers = substr("registers", col("band") * band_bytes + 1, lit(band_bytes))
    banded = sketches.select("doc_id", "registers", bands).select(
        "doc_id", xxhash64("band", band_registers).alias("bucket")
    )
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    return prefilter_by_keys(banded, shared_buckets.select("bucket")).join(
        shared_buckets, "bucket"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, col("doc_id") == col("node"), "left").select(
        *df.columns, coalesce("root", "doc_id").alias("component")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one component."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = members.groupBy("bucket").agg(is_mixed).where("is_mixed")
    return join_skewed_groups(members, mixed_buckets, ["bucket"], "left_semi")


def _pairs_across_components(members: DataFrame) -> DataFrame:
    left, right = (
        members.select("bucket", "doc_id", "component").toDF(
            "bucket", side, f"{side}_component"
        )
        for side in _SIDES
    )
    is_cross_component = (col("left") < col("right")) & (
        col("left_component") != col("right_component")
    )
    return (
        left.join(right, "bucket").where(is_cross_component).select(*_SIDES).distinct()
    )


def _prefilter_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs not ruled out by set size or sketch, with their similarity ``estimate``."""
    threshold = similarity.min_percent / 100

    def estimate_similarity(batches: Batches) -> Batches:
        for batch in batches:
            sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in _SIDES]
            pair_registers = [
                arrays.flatten_blobs(batch[f"{side}_registers"], REGISTER_TYPE)[0]
                for side in _SIDES
            ]
            likelihood = set_sketch.JointLikelihood(
                *(registers.reshape(-1, NUM_REGISTERS) for registers in pair_registers),
                *sizes,
            )
            estimates = likelihood.estimate()
            log_ratio = likelihood.log_of(
                np.maximum(estimates, threshold)
            ) - likelihood.log_of(estimates)
            sizes_compatible = similarity.holds(np.minimum(*sizes), *sizes)
            scored_pairs = batch.select(_SIDES).append_column(
                "estimate", pa.array(estimates)
            )
            yield scored_pairs.filter(
                sizes_compatible & (log_ratio >= np.log(_MISS_PROBABILITY))
            )

    pair_sketches = _join_both_sides(pairs.toDF(*_SIDES).distinct(), sketches)
    return map_batches(
        pair_sketches, estimate_similarity, "left long, right long, estimate double"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "left_text"):
            (left, left_offsets), (right, right_offsets) = (
                similarity.sets(batch[f"{side}_text"]) for side in _SIDES
            )
            set_pairs = zip(
                np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
            )
            intersection_sizes = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
            )
            is_match = similarity.holds(
                intersection_sizes, np.diff(left_offsets), np.diff(right_offsets)
            )
            yield batch.select(_SIDES).filter(is_match)

    return map_batches(
        _join_both_sides(pairs, texts), verify_batches, "left long, right long"
    )


def _join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` on each side's doc_id, prefixing its columns with ``left_`` or ``right_``."""
    for side in _SIDES:
        column_names = (
            side if name == "doc_id" else f"{side}_{name}" for name in lookup.columns
        )
        pairs = pairs.join(lookup.toDF(*column_names), side)
    return pairs
