"""Split batches of text into ASCII-lowercased words and count word frequencies in a corpus."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.frames import text_or_empty
from tillstream.llm.tasks import Batches, map_batches


def _build_word_byte_mask(separators: Iterable[int]) -> bytes:
    excluded = set(separators)
    return bytes(byte not in excluded for byte in range(256))


# Lookup tables marking which bytes can be part of a word. Non-ASCII bytes always can.
NON_SPACE = _build_word_byte_mask(b" \t\n\v\f\r")
ALPHANUMERIC = _build_word_byte_mask(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_COUNTING_BYTES = 8 << 20


class Words:
    """The words in a batch of non-null texts. ``offsets[i]`` indexes text ``i``'s first word."""

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.raw, self.text_starts = arrays.flatten_blobs(padded)
        lowercased = self.raw.tobytes().lower()
        self._bytes = np.frombuffer(lowercased, np.uint8)
        self._inside = np.frombuffer(lowercased.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return each word as UTF-8 bytes."""
        bounds = arrays.sizes_to_offsets(self.ends - self.starts)
        return arrays.to_binary_array(self._bytes[self._inside], bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        chunks = arrays.sliding_uint64(self._bytes)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            salt = remaining.astype(np.uint64) * arrays.GOLDEN_GAMMA
            return arrays.mix64(arrays.mix64(chunks[starts] << excess_bits) + salt)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * arrays.concat_ranges(np.ones_like(long_words), tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += arrays.sum_by_row(
            tail_hashes, arrays.sizes_to_offsets(tail_counts)
        )
        return hashes


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct whitespace-separated ``word``, as bytes, with its ``count``."""

    def count_words(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, max_bytes=_COUNTING_BYTES):
            counts = pc.value_counts(Words(batch["text"]).spellings())
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
