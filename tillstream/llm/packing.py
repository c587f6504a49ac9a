"""Pack document chunks into training sequences with little padding.

Only the length histogram is passed to ``cutting_stock``, so planning cost is independent of corpus
size. Spark ranks the chunks of each length, and a chunk's rank determines its sequence in the plan.

Some lengths pack poorly under any plan, such as many chunks of just over half a sequence. The
emptiest sequences are then removed, and their chunks are split to fill the largest remaining gaps.
"""

import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from tillstream.llm import arrays, cutting_stock
from tillstream.llm.frames import temp_column_name
from tillstream.llm.tokenizing import ID_TYPE, SEQUENCE_TOKENS
from tillstream.operators.joins import prefilter_by_keys
from tillstream.operators.ranking import rank_within_groups
from tillstream.session import materialize

MAX_PADDING = 0.01

# For longer sequences, lengths are planned in units of several tokens. This bounds the size of the
# histogram, and therefore the number of patterns and the size of the two broadcast tables.
_MAX_SIZES = 1024

# A *position* is an offset, in planning units, into all sequences concatenated without padding.
_SLOT_COLUMNS = (
    "size",
    "first_place",
    "end_place",
    "first_sequence",
    "each",
    "first_position",
    "fill",
)
_GAP_COLUMNS = ("first_sequence", "gaps_start", "gaps_end", "first_host", "room")


def pack(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to each chunk (doc_id, start, length).

    Chunks are split only if the overall padding fraction exceeds ``max_padding``; 1 disables this.
    A split chunk yields one row per part, with its own start, length and, if present, ``ids``.
    ``digest`` replaces ``ids``, e.g. with a checksum, to avoid shuffling the ids of unsplit chunks.

    Every row is packed, including duplicates and rows with a null id, and chunks are contiguous.
    A null length is treated as 0. Raises ValueError if a chunk is longer than a sequence.
    """
    row_id_col = temp_column_name("serial")
    part_col = temp_column_name("part")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    tokens_per_unit = math.ceil(sequence_length / _MAX_SIZES)
    capacity = sequence_length // tokens_per_unit
    length = coalesce("length", lit(0))
    size = least(greatest(ceil(length / tokens_per_unit), lit(1)), lit(capacity))
    chunk_sizes = indexed.select(
        row_id_col, "doc_id", "start", length.alias("length"), size.alias("size")
    )

    histogram = chunk_sizes.groupBy("size").agg(F.count("*"), F.max("length")).collect()
    if any(max_length > sequence_length for _, _, max_length in histogram):
        raise ValueError(f"pieces must be cut to at most {sequence_length} tokens")
    patterns = cutting_stock.plan(
        {size: count for size, count, _ in histogram}, capacity
    )
    patterns.sort(key=lambda pattern: -pattern.fill)
    spark = chunks.sparkSession
    gaps = _plan_gaps(patterns, capacity, max_padding)

    order_cols = ["doc_id", "start", row_id_col]
    sequence_index = expr("(place - first_place) div each")
    base_position = expr("first_position + (place - first_place) % each * size")
    planned = (
        rank_within_groups(chunk_sizes, ["size"], order_cols)
        .join(broadcast(spark.createDataFrame(_plan_slots(patterns))), "size")
        .where("place >= first_place AND place < end_place")
        .withColumn("sequence_id", col("first_sequence") + sequence_index)
        .withColumn("position", base_position + sequence_index * col("fill"))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), *order_cols
    )
    offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")

    def apply_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("ids", digest(col("ids"))) if digest else df

    if not len(gaps):
        assignments = planned.select(row_id_col, "sequence_id", offset)
        return apply_digest(indexed).join(assignments, row_id_col).drop(row_id_col)
    reassigned = _assign_to_gaps(planned, spark.createDataFrame(gaps), tokens_per_unit)
    assignments = materialize(
        reassigned.select(
            row_id_col, "sequence_id", offset, col("part").alias(part_col)
        )
    )
    whole_chunks = apply_digest(indexed).join(
        assignments.where(isnull(part_col)), row_id_col
    )
    parts = assignments.where(~isnull(part_col))
    split_chunks = _split_pieces(
        prefilter_by_keys(indexed, parts.select(row_id_col)).join(parts, row_id_col),
        col(part_col),
    )
    return whole_chunks.union(apply_digest(split_chunks)).drop(row_id_col, part_col)


def sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, ``n_tokens`` before padding, and chunk ``offsets`` for each ``sequence_id``.

    Sequences are padded to ``sequence_length``, except those whose length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                (padded_length * ID_TYPE.itemsize).cast("int"),
                padding,
            ).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_to_gaps(
    planned: DataFrame, gaps: DataFrame, tokens_per_unit: int
) -> DataFrame:
    """Explode each reassigned chunk into one row per gap. ``part`` is null for unsplit chunks."""
    overlaps_gaps = expr("position < gaps_end AND position + size > gaps_start")
    same_pattern = planned["first_sequence"] == gaps["first_sequence"]
    first_gap = expr("(greatest(position, gaps_start) - gaps_start) div room")
    last_gap = expr("(least(position + size, gaps_end) - 1 - gaps_start) div room")
    gap_offset = expr("gaps_start + gap * room - position")
    # greatest and least both ignore nulls, so a chunk with no matching gap keeps its length.
    part_offset = greatest(gap_offset * tokens_per_unit, lit(0))
    length = least((gap_offset + col("room")) * tokens_per_unit, "length") - part_offset
    part = when(
        length < col("length"),
        struct(part_offset.alias("skip"), length.alias("length")),
    )
    target_sequence_id = coalesce(col("first_host") + col("gap"), "sequence_id")
    return (
        planned.join(broadcast(gaps), same_pattern & overlaps_gaps, "left")
        .withColumn("gap", explode_outer(sequence(first_gap, last_gap)))
        .withColumns(
            {"sequence_id": target_sequence_id, "part": part, "length": length}
        )
    )


def _split_pieces(chunks: DataFrame, part: Column) -> DataFrame:
    columns = {"start": col("start") + part["skip"], "length": part["length"]}
    if "ids" in chunks.columns:
        bytes_per_id = ID_TYPE.itemsize
        columns["ids"] = substr(
            "ids", part["skip"] * bytes_per_id + 1, part["length"] * bytes_per_id
        )
    return chunks.withColumns(columns)


def _plan_slots(patterns: list[cutting_stock.Pattern]) -> pa.Table:
    """Map a range of chunk ranks to sequences and positions for each size in each pattern."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    first_position = 0
    for pattern in patterns:
        position, fill = first_position, pattern.fill
        for size, per_sequence in pattern.pieces.items():
            first_rank = assigned_counts[size]
            assigned_counts[size] += per_sequence * pattern.sequences
            slots.append(
                (
                    size,
                    first_rank,
                    assigned_counts[size],
                    first_sequence,
                    per_sequence,
                    position,
                    fill,
                )
            )
            position += size * per_sequence
        first_sequence += pattern.sequences
        first_position += pattern.sequences * fill
    return _table(slots, _SLOT_COLUMNS)


def _plan_gaps(
    patterns: list[cutting_stock.Pattern], capacity: int, max_padding: float
) -> pa.Table:
    """Plan how to redistribute the last sequences if ``patterns`` (fullest first) exceed ``max_padding``.

    Each row describes a run of target sequences with equal free space (``room``) and the positions
    moved into them. It is repeated for each overlapping source pattern, keyed by ``first_sequence``.
    """
    counts = np.array([pattern.sequences for pattern in patterns], np.int64)
    fills = np.array([pattern.fill for pattern in patterns], np.int64)
    sequence_offsets = arrays.sizes_to_offsets(counts)
    position_offsets = arrays.sizes_to_offsets(counts * fills)
    min_sequences = position_offsets[-1] / capacity
    if min_sequences >= (1 - max_padding) * sequence_offsets[-1]:
        return _table([], _GAP_COLUMNS)
    num_retained = max(
        math.ceil(min_sequences), math.floor(min_sequences / (1 - max_padding))
    )
    retained_counts = np.clip(num_retained - sequence_offsets[:-1], 0, counts)
    gaps, start = [], retained_counts @ fills
    for target in reversed(range(len(patterns))):
        gap_size = capacity - fills[target]
        end = start + gap_size * retained_counts[target]
        overlaps = np.maximum(position_offsets[:-1], start) < np.minimum(
            position_offsets[1:], end
        )
        gaps += [
            (source, start, end, sequence_offsets[target], gap_size)
            for source in sequence_offsets[:-1][overlaps]
        ]
        start = end
    return _table(gaps, _GAP_COLUMNS)


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(dict.fromkeys(names, pa.int64())))
    )
