"""Content-defined chunking, so that identical windows can be shuffled to the same partition.

A *window* is ``width`` consecutive bytes of one text. Its *anchor* is the minimum hash of its
substrings of about half that width, so identical windows share an anchor, and adjacent windows
usually do. A *segment* is a run of windows with one anchor. Anchors are the minimizers of Roberts
et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm import arrays

# Windows hashed per chunk. Keeps the hashes in the CPU cache and caps the segment length.
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Per-segment arrays: row index, start offset in the flat buffer, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Segments":
        return Segments(*(column[indexer] for column in self))


def build_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Split the texts into segments that cover every window exactly once."""
    words = arrays.sliding_uint64(data)
    num_positions = max(len(data) - width + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = True
    start_chunks = [np.zeros(0, np.int64)]
    minimizer_chunks = [np.zeros(0, np.uint64)]
    for start in range(0, num_positions, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, num_positions)
        minimizers = _min_hashes(words[start : end + width - 8].copy(), width)
        boundaries = np.flatnonzero(
            arrays.mark_run_starts(minimizers) | is_boundary[start:end]
        )
        start_chunks.append(start + boundaries)
        minimizer_chunks.append(minimizers[boundaries])
    starts = np.concatenate(start_chunks)
    anchors = arrays.mix64(np.concatenate(minimizer_chunks))
    rows = np.searchsorted(offsets, starts, "right") - 1
    segments = Segments(rows, starts, np.diff(starts, append=num_positions), anchors)
    return segments.take(starts + width <= offsets[rows + 1])


def split_segments(
    segments: Segments, mask: np.ndarray, words: np.ndarray, width: int
) -> Segments:
    """Split the segments selected by ``mask`` into one per window, anchored by the window's hash.

    ``words`` is the result of ``sliding_uint64`` on the flat buffer.
    """
    counts = np.where(mask, segments.windows, 1)
    rows, _, windows, anchors = segments.take(np.repeat(np.arange(len(counts)), counts))
    starts = arrays.concat_ranges(segments.starts, counts)
    split_idx = np.flatnonzero(np.repeat(mask, counts))
    windows[split_idx] = 1
    for offset in (*range(0, width - 8, 8), width - 8):
        anchors[split_idx] = arrays.mix64(
            anchors[split_idx] + words[starts[split_idx] + offset]
        )
    return Segments(rows, starts, windows, anchors)


def _min_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashed_bytes = max(width // 16, 1) * 8
    count = len(words) - hashed_bytes + 8
    hashes = (words[:count] + arrays.GOLDEN_GAMMA) * arrays.MULTIPLIERS[0]
    for offset in range(8, hashed_bytes, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + count]
        hashes *= arrays.MULTIPLIERS[1]
    span = 1
    hashes_per_window = width - hashed_bytes + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
