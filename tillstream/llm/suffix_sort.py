"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes that
start at the cover's residues, about a fifth of the total, are ranked first. Any two suffixes reach
sampled positions at a common offset below ``PERIOD``, so comparing that many bytes and two ranks
orders them, however long their common prefix. The suffix array is then built one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from tillstream.llm import arrays

# A perfect difference set: each nonzero residue is the difference of exactly one pair of members.
PERIOD = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

BLOCK_SUFFIXES = 1 << 15

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SAMPLES_PER_BLOCK = 32
_SUFFIXES_PER_CHUNK = 1 << 17


class SuffixSorter:
    """Sorts suffixes of ``data``, an array of bytes."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._words = arrays.sliding_uint64(data, overhang=2 * PERIOD)
        self._rank_cover_sample()

    def blocks(
        self, starts: np.ndarray, block_suffixes: int = BLOCK_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in blocks, keeping equal 8-byte prefixes together."""
        stride = max(block_suffixes // _SAMPLES_PER_BLOCK, 1)
        splitters = np.sort(self._bytes_at(starts[::stride], 8))[
            :: block_suffixes // stride
        ][1:]
        # Partition in chunks to avoid holding all keys and sort indices in memory at once.
        chunks = np.split(
            starts, range(_SUFFIXES_PER_CHUNK, len(starts), _SUFFIXES_PER_CHUNK)
        )
        for bucket_parts in zip(*(self._dealt(chunk, splitters) for chunk in chunks)):
            if len(bucket := np.concatenate(bucket_parts, dtype=np.int64)):
                block = self._by_first_period(bucket)
                self._break_ties(block)
                yield block.order

    def same_as_previous(self, block: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes whose first ``length`` bytes (at least 8) match the previous suffix."""
        candidates = np.arange(1, len(block))
        for offset in (length - 8, *range(0, length - 8, 8)):
            current = block[candidates] + offset
            previous = block[candidates - 1] + offset
            candidates = candidates[self._words[current] == self._words[previous]]
        is_match = np.zeros(len(block), bool)
        is_match[candidates] = True
        return is_match

    def _dealt(self, starts: np.ndarray, splitters: np.ndarray) -> list[np.ndarray]:
        """Range-partition ``starts`` by ``splitters``, using the smallest dtype that fits."""
        buckets = np.searchsorted(splitters, self._bytes_at(starts, 8), "right")
        by_bucket = np.argsort(
            buckets.astype(np.min_scalar_type(len(splitters))), kind="stable"
        )
        ends = np.cumsum(np.bincount(buckets, minlength=len(splitters) + 1))
        return np.split(
            starts[by_bucket].astype(np.min_scalar_type(-self._size)), ends[:-1]
        )

    def _rank_cover_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling. Whole-period shifts stay within the sample."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        partial = self._by_first_period(sample[sample < self._size])
        changed = np.arange(len(partial.order))
        depth = PERIOD
        while len(changed):
            self._ranks[_sample_index(partial.order[changed])] = partial.group[changed]
            changed = partial.tied
            partial.refine(self._rank_at(partial.order[changed] + depth))
            depth *= 2

    def _by_first_period(self, starts: np.ndarray) -> "_PartialOrder":
        partial, depth = _PartialOrder(starts), 0
        while depth < PERIOD and len(partial.tied):
            num_bytes = (64 - partial.group_bits) // 8
            partial.refine(
                self._bytes_at(partial.order[partial.tied] + depth, num_bytes)
            )
            depth += num_bytes
        return partial

    def _break_ties(self, block: "_PartialOrder") -> None:
        """Position each tied suffix by counting the smaller suffixes in its group.

        Suffixes that reach the sample at the same shift are ordered by their sample ranks. A pair
        with different residues shares exactly one shift; a pair with equal residues shares all.
        """
        starts = block.order[block.tied]
        groups = block.group[block.tied]
        shifts = (DIFFERENCE_COVER[:, None] - starts) % PERIOD
        labels = groups * PERIOD + shifts
        ranks = self._rank_at(starts + shifts)
        num_smaller = (
            _rank_within_groups(labels.ravel(), ranks.ravel())
            .reshape(shifts.shape)
            .sum(axis=0)
        )
        residue_ranks = _rank_within_groups(labels[0], ranks[0])
        block.order[
            groups + num_smaller - (len(DIFFERENCE_COVER) - 1) * residue_ranks
        ] = starts

    def _rank_at(self, places: np.ndarray) -> np.ndarray:
        """Return sort keys for sampled positions.

        Keys decrease past the end of the data, because the shorter suffix sorts first.
        """
        stored = self._ranks.take(_sample_index(places), mode="clip")
        ranks = np.where(places < self._size, stored, self._size - 1 - places)
        return (ranks - ranks.min(initial=0)).astype(np.uint64)

    def _bytes_at(self, places: np.ndarray, num_bytes: int) -> np.ndarray:
        return self._words[places].byteswap() >> (64 - 8 * num_bytes)


class _PartialOrder:
    """Partially sorted suffixes. ``group`` maps each index to the first index of its tie group."""

    def __init__(self, starts: np.ndarray):
        self.order = starts.copy()
        self.group = np.zeros(len(starts), np.int64)
        self.tied = np.arange(len(starts))
        self.group_bits = 0

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which must leave the top ``group_bits`` bits free."""
        group_ids = np.cumsum(arrays.mark_run_starts(self.group[self.tied])) - 1
        packed = _pack_keys(group_ids, keys)
        by_key = np.argsort(packed)
        is_first = arrays.mark_run_starts(packed[by_key])
        self.order[self.tied] = self.order[self.tied[by_key]]
        self.group[self.tied] = np.maximum.accumulate(self.tied * is_first)
        self.tied = self.tied[~(is_first & np.roll(is_first, -1))]
        self.group_bits = (len(self.tied) // 2).bit_length()


def _sample_index(places: np.ndarray) -> np.ndarray:
    periods = places // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[places - periods * PERIOD]


def _rank_within_groups(labels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each element, count the elements with the same label and a smaller key."""
    order = np.argsort(_pack_keys(labels, keys))
    indices = np.arange(len(keys))
    ranks = np.empty_like(order)
    ranks[order] = indices - np.maximum.accumulate(
        indices * arrays.mark_run_starts(labels[order])
    )
    return ranks


def _pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.uint64) << int(low.max(initial=0)).bit_length()) | low
