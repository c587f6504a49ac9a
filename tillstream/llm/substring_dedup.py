"""Remove substrings that also occur in an earlier document, using suffix arrays.

A single suffix array of the corpus would not fit in memory, so suffixes are sharded by their
``anchors``: all suffixes that start with the same window go to the same shard. There
``suffix_sort`` makes equal windows adjacent, and each is removed unless it belongs to the earliest
document in its run. Matches compare the actual bytes; hashes are used only for partitioning.

A first pass shuffles only the anchors to find those that occur in multiple documents, so most of
the corpus is never sent to the suffix sort. It also detects skewed anchors that would overload a
shard, whose windows are then partitioned individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, octet_length

from tillstream.llm import anchors, arrays, parcels
from tillstream.llm.frames import select_texts_with_id, repartition_if_small
from tillstream.llm.parcels import replace_columns
from tillstream.llm.suffix_sort import SuffixSorter
from tillstream.llm.tasks import Batches, map_batches
from tillstream.session import materialize

MIN_BYTES = 50
# Corpus bytes per shard. Segments overlap, so a shard may receive up to five times this amount.
SHARD_BYTES = 4 << 20

# Caps the broadcast size. Any anchor past this limit covers under a millionth of all segments.
_MAX_SKEWED_ANCHORS = 1_000_000
# A segment's weight is its size in units of this many bytes, rounded up.
_WEIGHT_BYTES = 128


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per document: doc_id, ``n_bytes``, ``spans`` (start and end byte offsets of each
    removed range) and ``kept``, the remaining UTF-8 bytes, which may be cut mid-character. Matches
    are found in the original input and never cross document boundaries. Substrings repeated only
    within one document are retained.

    A null text is treated as empty. Rows with a null id are dropped, and rows with the same id are
    deduplicated, keeping the greatest text. ``shard_bytes`` affects only the execution plan.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_texts_with_id(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    layout = _ShardLayout(
        min_bytes, max(math.ceil(total_bytes / shard_bytes), parallelism), shard_bytes
    )

    shared_anchors = materialize(
        _find_shared_anchors(repartition_if_small(texts), layout)
    )
    skewed_anchors = shared_anchors.where(isnull("doc_id")).orderBy(
        desc("weight"), "values"
    )
    skewed_fingerprints = (
        skewed_anchors.limit(_MAX_SKEWED_ANCHORS).toArrow()["values"].combine_chunks()
    )
    # Both joins below reuse this single shuffle of the texts.
    documents = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    with_fingerprints = documents.join(shared_anchors.drop("weight"), "doc_id", "left")
    ranges = _find_duplicate_ranges(
        with_fingerprints, arrays.flatten_blobs(skewed_fingerprints, "<u4")[0], layout
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return map_batches(documents.join(ranges, "doc_id", "left"), _remove_ranges, schema)


@dataclass(frozen=True)
class _ShardLayout:
    width: int
    shards: int
    shard_bytes: int

    def records(
        self, batch: pa.RecordBatch, segments: anchors.Segments, **extra_columns: object
    ) -> pa.Table:
        """Build one record per segment, sharded by the upper 32 bits of its anchor.

        The lower 32 bits, the *fingerprint*, identify the anchor within its shard.
        """
        return pa.table(
            {
                "shard": ((segments.anchors >> 32) * self.shards >> 32).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"].to_numpy()[segments.rows],
                "settled": np.zeros(len(segments.rows), bool),
                **extra_columns,
            }
        )

    def answers(self, doc_ids: np.ndarray, **extra_columns: object) -> pa.Table:
        """Build result records, sharded by a hash of the document id."""
        shard = (arrays.mix64(doc_ids.view(np.uint64)) % self.shards).astype(np.int32)
        return pa.table({"shard": shard, "doc_id": doc_ids, **extra_columns})


def _find_shared_anchors(texts: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Return the anchor fingerprints (``values``) that each document may share with another.

    Each skewed fingerprint also gets its own row, with a null doc_id.
    """

    def emit_anchors(batches: Batches) -> Iterator[pa.Table]:
        for batch in arrays.split_batches(batches):
            segments = anchors.build_segments(
                *arrays.flatten_blobs(batch["text"]), layout.width
            )
            yield layout.records(
                batch,
                segments,
                print=segments.anchors.astype(np.uint32),
                is_shared=np.zeros(len(segments.rows), bool),
                weight=(1 + (segments.windows + layout.width) // _WEIGHT_BYTES).astype(
                    np.float32
                ),
            )

    def find_shared(batches: Batches) -> Iterator[pa.Table]:
        for records in parcels.read_shards(batches):
            shared = _deduplicate_anchors(records).filter(pc.field("is_shared"))
            weight = shared["weight"].to_numpy()
            skewed_weight = weight * (weight * _WEIGHT_BYTES > layout.shard_bytes)
            yield layout.answers(
                shared["doc_id"].to_numpy(), print=shared["print"], weight=skewed_weight
            )

    def group_results(batches: Batches) -> Batches:
        for results in parcels.read_shards(batches):
            skewed = results.filter(pc.field("weight") > 0)
            fingerprints = arrays.to_binary_array(
                skewed["print"].to_numpy(), np.arange(len(skewed) + 1)
            )
            skewed_rows = pa.table({"values": fingerprints, "weight": skewed["weight"]})
            tables = _group_by_document(results, "print"), skewed_rows
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    sharded_anchors = parcels.shuffle_by_shard(
        sorted_texts, emit_anchors, layout.shards, _deduplicate_anchors
    )
    schema = "doc_id long, values binary, weight float"
    return map_batches(
        parcels.shuffle_by_shard(sharded_anchors, find_shared, layout.shards),
        group_results,
        schema,
    )


def _deduplicate_anchors(records: pa.Table) -> pa.Table:
    """Pick one representative record per anchor.

    The other records are marked ``settled`` if the anchor is shared, and dropped otherwise.
    """
    shard = records["shard"].to_numpy().astype(np.int64)
    settled = records["settled"].to_numpy()
    keys = (2 * shard + settled) << 32 | records["print"].to_numpy()
    order = np.argsort(keys)
    is_first = arrays.mark_run_starts(keys[order])
    group = np.empty_like(order)
    group[order] = np.cumsum(is_first) - 1
    representative = order[is_first][group]
    doc_ids = records["doc_id"].to_numpy()
    shared_flags = records["is_shared"].to_numpy() | (
        doc_ids != doc_ids[representative]
    )
    is_shared = np.bincount(group, shared_flags).astype(bool)[group]
    is_representative = representative == np.arange(len(records))
    weight = (
        is_representative
        * np.bincount(group, records["weight"].to_numpy()).astype(np.float32)[group]
    )
    merged = replace_columns(
        records,
        is_shared=is_shared,
        settled=settled | ~is_representative,
        weight=weight,
    )
    return merged.filter(is_representative | is_shared)


def _find_duplicate_ranges(
    documents: DataFrame, skewed_fingerprints: np.ndarray, layout: _ShardLayout
) -> DataFrame:
    """Return each document's byte ranges to remove, as (start, end) pairs in ``values``.

    The ranges may overlap.
    """
    skewed_broadcast = documents.sparkSession.sparkContext.broadcast(
        np.sort(skewed_fingerprints)
    )
    width = layout.width

    def emit_segments(batches: Batches) -> Iterator[pa.Table]:
        for batch in arrays.split_batches(batches):
            data, offsets = arrays.flatten_blobs(batch["text"])
            words = arrays.sliding_uint64(data)
            segments = anchors.build_segments(data, offsets, width)
            row_indices, fingerprints = _unpack_blobs(batch["values"])
            segment_keys = segments.rows << 32 | segments.anchors.astype(np.uint32)
            segments = segments.take(
                _isin_sorted(segment_keys, np.sort(row_indices << 32 | fingerprints))
            )
            is_skewed = _isin_sorted(
                segments.anchors.astype(np.uint32), skewed_broadcast.value
            )
            output_bytes = np.where(
                is_skewed, segments.windows * width, segments.windows + width
            )
            for chunk in arrays.slice_by_weight(output_bytes, arrays.SLICE_BYTES // 4):
                chunk_segments = anchors.split_segments(
                    segments.take(chunk), is_skewed[chunk], words, width
                )
                lengths = chunk_segments.windows + width - 1
                content = data[arrays.concat_ranges(chunk_segments.starts, lengths)]
                yield layout.records(
                    batch,
                    chunk_segments,
                    start=(chunk_segments.starts - offsets[chunk_segments.rows]).astype(
                        np.int32
                    ),
                    length=lengths.astype(np.int32),
                    content=arrays.to_binary_array(
                        content, arrays.sizes_to_offsets(lengths)
                    ),
                )

    def find_duplicates(batches: Batches) -> Iterator[pa.Table]:
        for records in map(_deduplicate_segments, parcels.read_shards(batches)):
            full_matches = records.filter(pc.field("settled")).select(
                ["doc_id", "start", "length"]
            )
            partial_matches = _find_duplicate_windows(
                records.filter(~pc.field("settled")), width
            )
            doc_ids, starts, lengths = (
                np.concatenate(pair)
                for pair in zip(full_matches.columns, partial_matches)
            )
            bounds = np.array([starts, starts + lengths], np.int32)
            yield layout.answers(doc_ids, start=bounds[0], end=bounds[1])

    def group_results(batches: Batches) -> Batches:
        for results in parcels.read_shards(batches):
            yield from _group_by_document(results, "start", "end").to_batches()

    sorted_docs = documents.sortWithinPartitions("doc_id")
    sharded_segments = parcels.shuffle_by_shard(
        sorted_docs, emit_segments, layout.shards, _deduplicate_segments
    )
    schema = "doc_id long, values binary"
    return map_batches(
        parcels.shuffle_by_shard(sharded_segments, find_duplicates, layout.shards),
        group_results,
        schema,
    )


def _deduplicate_segments(records: pa.Table) -> pa.Table:
    """Mark segments identical to one in an earlier document as ``settled`` and clear their content.

    Those segments are removed in full, so only the earliest document's copies need suffix sorting.
    """
    encoded = records["content"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = records["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    settled = records["settled"].to_numpy() | (doc_ids > min_doc_ids[content_ids])
    content = pc.if_else(settled, b"", records["content"])
    return replace_columns(records, settled=settled, content=content)


def _find_duplicate_windows(segments: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Return the doc_id, start and length of each run of windows found in an earlier document."""
    data, offsets = arrays.flatten_blobs(segments["content"].combine_chunks())
    doc_ids = segments["doc_id"].to_numpy()
    lengths = np.diff(offsets)
    segment_by_byte = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    is_duplicate = np.zeros(len(data), bool)
    sorter = SuffixSorter(data)
    for block in sorter.blocks(arrays.concat_ranges(offsets[:-1], lengths - width + 1)):
        is_run_start = ~sorter.same_as_previous(block, width)
        block_doc_ids = doc_ids[segment_by_byte[block]]
        min_doc_ids = np.minimum.reduceat(block_doc_ids, np.flatnonzero(is_run_start))
        is_duplicate[
            block[block_doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]]
        ] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_ids = segment_by_byte[run_starts]
    starts = (
        segments["start"].to_numpy()[segment_ids] + run_starts - offsets[segment_ids]
    )
    return doc_ids[segment_ids], starts, run_ends - run_starts + width - 1


def _remove_ranges(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_blobs(batch["text"])
        row_indices, bounds = _unpack_blobs(batch["values"])
        # Sorting starts and ends independently preserves the gaps between ranges.
        starts, ends = np.sort((bounds + offsets[row_indices]).reshape(-1, 2).T)
        is_span_start = arrays.mark_run_starts(row_indices[::2]) | (
            starts > np.roll(ends, 1)
        )
        rows = row_indices[::2][is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        keep_mask = np.ones(len(data), bool)
        keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        removed_before = arrays.sizes_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    data[keep_mask], offsets - removed_before
                ),
            }
        )


def _group_by_document(results: pa.Table, *columns: str) -> pa.Table:
    """Group results into one row per document, packing ``columns`` into a blob of 32-bit values."""
    order = np.argsort(results["doc_id"].to_numpy())
    doc_ids = results["doc_id"].to_numpy()[order]
    values = np.column_stack(
        [results[name].to_numpy()[order] for name in columns]
    ).astype("<u4")
    group_starts = np.flatnonzero(arrays.mark_run_starts(doc_ids))
    blobs = arrays.to_binary_array(
        values.ravel(), np.append(group_starts, len(order)) * len(columns)
    )
    return pa.table({"doc_id": doc_ids[group_starts], "values": blobs})


def _unpack_blobs(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``_group_by_document`` blobs into (row indices, values), treating nulls as empty."""
    values, offsets = arrays.flatten_blobs(blobs.fill_null(b""), "<u4")
    return arrays.offsets_to_row_indices(offsets), values


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
