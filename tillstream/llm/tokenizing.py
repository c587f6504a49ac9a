"""Tokenize documents into chunks of token ids that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm import arrays
from tillstream.llm.frames import repartition_if_small, text_or_empty
from tillstream.llm.tasks import Batches, map_batches

SEQUENCE_TOKENS = 1024
ID_TYPE = np.dtype("<u4")

# Size limits for the text encoded per batch and for each task's cache of words and token ids.
_TEXT_BYTES = 3 << 20
_MEMO_BYTES = 8 << 20

# An optional space followed by Latin letters, which byte-level BPE always treats as one word.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_AFTER_WORD = ".,;:!?"

# Byte-level BPE maps printable bytes to themselves and the rest to code points from 256 up.
_UNPRINTABLE = np.array(
    [byte == 32 or not chr(byte).isprintable() for byte in range(256)]
)
_CHAR_OF_BYTE = np.where(
    _UNPRINTABLE, 255 + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype("<u2")


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of up to ``max_tokens``.

    The output columns are ``doc_id``, ``start`` (the chunk's token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields only
    ``end_id``. Every row is encoded, including duplicates and rows with a null id.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = CachingEncoder(tokenizer_bc.value)
        for batch in arrays.split_batches(batches, max_bytes=_TEXT_BYTES):
            for rows, ids, offsets in encoder.encode(batch["text"]):
                doc_tokens = np.diff(offsets) + 1
                num_chunks = -(-doc_tokens // max_tokens)
                doc_indices = np.repeat(np.arange(len(doc_tokens)), num_chunks)
                starts = max_tokens * arrays.concat_ranges(
                    np.zeros_like(num_chunks), num_chunks
                )
                lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": arrays.to_binary_array(
                            ids_with_eos, arrays.sizes_to_offsets(lengths)
                        ),
                    }
                )

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty())
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_batches, schema)


class CachingEncoder:
    """Wraps a ``tokenizers`` tokenizer and caches the token ids of each word.

    Word-level caching applies to byte-level BPE, whose tokens never cross the split points used
    here. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(self._tokenizer)
        self._seen = self._seen_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, per-row offsets) for consecutive slices of ``texts``."""
        row_slices = list(arrays.slice_by_bytes(texts, arrays.SLICE_BYTES // 4))
        chunks, offsets_by_slice = zip(
            *(self._chunks(texts[rows]) for rows in row_slices)
        )
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        ids, bounds = arrays.flatten_blobs(
            self._remembered_ids(encoded.dictionary), ID_TYPE
        )
        remaining_codes = encoded.indices.to_numpy()
        for rows, offsets in zip(row_slices, offsets_by_slice):
            codes, remaining_codes = np.split(remaining_codes, offsets[-1:])
            sizes = bounds[codes + 1] - bounds[codes]
            yield rows, ids[
                arrays.concat_ranges(bounds[codes], sizes)
            ], arrays.sizes_to_offsets(sizes)[offsets]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable chunks and the index of each text's first chunk."""
        data, offsets = arrays.flatten_blobs(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            visible = (data > 32) & (data < 127)
            space = data == 32
            newline = data == 10
            letter = (data | 32) - np.uint8(ord("a")) < 26
            punct = np.logical_or.reduce([data == ord(char) for char in _AFTER_WORD])
            is_boundary[1:-1] |= (letter[:-1] & punct[1:]) | (
                visible[:-1] & (space | newline)[1:]
            )
            is_boundary[:-2] |= space[:-1] & visible[1:]
            is_boundary[2:-1] |= visible[:-2] & newline[1:-1] & visible[2:]
        bounds = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, bounds), np.searchsorted(bounds, offsets)

    def _remembered_ids(self, unique_chunks: pa.Array) -> pa.Array:
        while self._seen.nbytes + self._seen_ids.nbytes > _MEMO_BYTES:
            # Evict the newer half, since the most frequent words tend to be cached first.
            half = len(self._seen) // 2
            self._seen, self._seen_ids = self._seen[:half], self._seen_ids[:half]
        cache_indices = pc.index_in(unique_chunks, self._seen).fill_null(-1).to_numpy()
        is_miss = cache_indices < 0
        cache_indices = np.where(
            is_miss, len(self._seen) + np.cumsum(is_miss) - 1, cache_indices
        )
        misses = unique_chunks.filter(is_miss)
        new_ids = [
            self._ids(misses.view(pa.string())[rows])
            for rows in arrays.slice_by_bytes(misses)
        ]
        self._seen = pa.concat_arrays([self._seen, misses])
        self._seen_ids = pa.concat_arrays([self._seen_ids, *new_ids])
        return self._seen_ids.take(cache_indices)

    def _ids(self, chunks: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_blobs(chunks)
        raw = data.tobytes()
        bpe_text = _CHAR_OF_BYTE[data].tobytes().decode("utf-16-le")
        word_mask = pc.match_substring_regex(chunks, _PLAIN_WORD).to_pylist()
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [token.id for token in tokenize_word(bpe_text[start:end])]
                if is_word and self._by_words
                else encode(
                    raw[start:end].decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            for is_word, (start, end) in zip(word_mask, pairwise(offsets.tolist()))
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return arrays.to_binary_array(
            flat_ids, arrays.sizes_to_offsets(list(map(len, ids)))
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(rf"[\s{_AFTER_WORD}]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
