"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm import arrays
from tillstream.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity >= ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def holds(
        self,
        intersection_sizes: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of shingle sets overlaps and meets the similarity threshold."""
        union_sizes = left_sizes + right_sizes - intersection_sizes
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.min_percent * union_sizes
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's distinct shingles as sorted 64-bit hashes, and their offsets.

        A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no
        words yields none.
        """
        words = Words(texts)
        # Zero-pad after each text so that a short text still fills one shingle.
        padding = self.shingle_words - 1
        padded_offsets = words.offsets + padding * np.arange(len(words.offsets))
        padded = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for position in range(self.shingle_words):
            hashes = arrays.mix64(hashes + padded[position : position + len(hashes)])

        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = arrays.mark_run_starts(
            shingles, arrays.offsets_to_row_indices(offsets)
        )
        return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]
