"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each set element seeds a stream of exponentially spaced points, each assigned to a random register.
A register stores its minimum point, quantized to 16 bits on a log scale. The fraction of equal
registers approximates the Jaccard similarity of two sets, and the sketch of their union is the
element-wise maximum of their sketches.
"""

import math

import numpy as np

from tillstream.llm import arrays

NUM_REGISTERS = 200
REGISTER_TYPE = np.dtype("<u2")

# Parameters b and a from the paper. With these, 16 bits cover sets of up to 10**18 elements.
_BASE = 1.001
_RATE = 20.0

# Sets are sketched in chunks and then merged, which bounds working memory for very large sets.
_CHUNK_ELEMENTS = 1 << 16
_SEARCH_STEPS = 24


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit elements. An empty set yields all zeros."""
    registers = np.zeros((len(offsets) - 1, NUM_REGISTERS), REGISTER_TYPE)
    for start in range(0, len(elements), _CHUNK_ELEMENTS):
        chunk_offsets = np.clip(offsets - start, 0, _CHUNK_ELEMENTS)
        registers = merge(
            registers,
            _sketch_chunk(elements[start : start + _CHUNK_ELEMENTS], chunk_offsets),
        )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def _sketch_chunk(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = arrays.offsets_to_row_indices(offsets)
    seeds = elements
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(seeds):
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64)[
            :, None
        ]
        draws = arrays.mix64(seeds + steps * arrays.GOLDEN_GAMMA)
        gaps = np.log(2.0**32 / ((draws >> 32) + 0.5))
        points = last_points + np.cumsum(gaps, axis=0)
        register_ids = ((draws & 0xFFFFFFFF) * NUM_REGISTERS >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + register_ids).ravel(),
            points.ravel(),
        )
        # Once an element's last point exceeds every register of its set, it cannot lower any.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        seeds = seeds[active]
        last_points = points[-1, active]
        num_drawn += len(steps)
    levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / math.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


class JointLikelihood:
    """Likelihood of a Jaccard similarity, given pairs of sketches and their set sizes.

    Unlike counting equal registers, this also uses which register is greater where they differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = (left > right).sum(axis=1)
        self._less = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_of(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive * (_BASE - 1) / _BASE) / math.log(_BASE)

        left = self._left_share
        right = 1 - self._left_share
        p_greater = prob_greater(left, right)
        p_less = prob_greater(right, left)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + (NUM_REGISTERS - self._greater - self._less)
            * np.log1p(-p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the similarity.

        Uses bisection on the slope of the concave log-likelihood.
        """
        low, width = np.zeros_like(self._most), self._most
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            is_increasing = self.log_of(low + 1.01 * width) > self.log_of(low + width)
            low = low + is_increasing * width
        return low + width / 2
