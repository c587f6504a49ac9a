"""Detect and remove benchmark contamination in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark items are
compiled into a suffix automaton, which is broadcast and matched against each document's words.
A benchmark too large for one automaton is sharded, with one pass over the corpus per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tillstream.functions.names import temp_column_name
from tillstream.llm import arrays
from tillstream.llm.frames import (
    join_skewed_groups,
    repartition_if_small,
    text_or_empty,
)
from tillstream.llm.spans import replace_spans
from tillstream.llm.suffix_automaton import SuffixAutomaton
from tillstream.llm.tasks import with_arrow_columns
from tillstream.llm.words import ALPHANUMERIC, Words, lookup_vocabulary_indices
from tillstream.session import materialize

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
# Bytes of item text per automaton. The automaton uses about 100 times as much memory.
AUTOMATON_BYTES = 2 << 20

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name} int' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, longest_match long, item_ids array<string>, spans {_SPANS_TYPE}"
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_words", "n_hit", "longest_match"], pa.int64()),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32()))),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each row with its text's overlap with ``benchmark`` (item_id, text).

    A word is a *hit* if it is part of an n-gram of ``window_words`` words shared with an item, or
    of a full match of a shorter item. Adds ``n_words``, ``n_hit``, ``longest_match`` (in words; 0
    if there are no hits), ``item_ids`` (distinct, sorted as strings) and ``spans`` (runs of hit
    words, with start and end offsets in code points).

    Null texts have no words. Items with a null id produce hits but are not listed. Document ids are
    ignored, so duplicate rows get the same findings. An empty benchmark produces no hits.
    """
    docs = repartition_if_small(docs)
    first_shard, *other_shards = _shard_benchmark(benchmark, automaton_bytes)
    null_findings = lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    if not other_shards:
        return _scan(docs, _Matcher(first_shard.toArrow(), window_words), null_findings)

    # For the other shards, materialize only the findings, keyed by text digest.
    digest_col = temp_column_name("digest")
    prior_col = temp_column_name("known")
    text_digest = sha2(text_or_empty(), 256)
    hits = None
    for shard in other_shards:
        shard_hits = _scan(
            docs.select("text"), _Matcher(shard.toArrow(), window_words), null_findings
        )
        shard_hits = (
            shard_hits.where(col("n_hit") > 0)
            .withColumn(digest_col, text_digest)
            .drop("text")
        )
        hits = materialize(
            shard_hits.distinct() if hits is None else shard_hits.distinct().union(hits)
        )
    merged_findings = struct(
        F.max("longest_match").alias("longest_match"),
        flatten(collect_list("item_ids")).alias("item_ids"),
        flatten(collect_list("spans")).alias("spans"),
    )
    prior_findings = hits.groupBy(digest_col).agg(merged_findings.alias(prior_col))
    docs = join_skewed_groups(
        docs.withColumn(digest_col, text_digest), prior_findings, [digest_col], "left"
    )
    return _scan(
        docs, _Matcher(first_shard.toArrow(), window_words), col(prior_col)
    ).drop(digest_col, prior_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Remove contaminated spans and drop rows whose fraction of hit words exceeds ``max_coverage``.

    Texts with no hits and all other columns are unchanged, including nulls.
    """
    wrapped = docs.select("text", struct("*").alias("row"))
    cleaned_text = replace_spans(col("text"), col("spans"), "")
    return (
        find_contamination(wrapped, benchmark, window_words)
        .where(col("n_hit") <= max_coverage * col("n_words"))
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _shard_benchmark(benchmark: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = max(math.ceil(total_bytes / automaton_bytes), 1)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.where(shard_id == i) for i in range(n_shards)]


class _Matcher:
    """A suffix automaton with lookup tables from its indices to words and item ids."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].to_pylist()
        self._shortest = words.counts[words.counts > 0].min(initial=window_words)
        word_ids = arrays.to_list_array(encoded.indices, words.offsets).to_pylist()
        self._automaton = SuffixAutomaton(word_ids, window_words)

    def findings(self, texts: pa.Array, prior_findings: pa.Array) -> Iterator[tuple]:
        words = Words(texts, ALPHANUMERIC)
        occurrences = self._occurrences(words)
        for row, (n_words, prior) in enumerate(
            zip(words.counts.tolist(), prior_findings.to_pylist())
        ):
            if row not in occurrences and not prior:
                yield n_words, 0, 0, [], []
                continue
            prior = prior or {"longest_match": 0, "item_ids": [], "spans": []}
            prior_hits = [
                (span["first_word"], span["end_word"]) for span in prior["spans"]
            ]
            runs = _merge_hits(
                prior_hits + [(start, end) for start, end, _, _ in occurrences[row]]
            )
            windows = {window for _, _, window, _ in occurrences[row]}
            item_indices = set().union(*map(self._automaton.items_of.get, windows))
            item_ids = {self._item_ids[i] for i in item_indices}
            yield (
                n_words,
                sum(end - start for start, end in runs),
                max(
                    [
                        prior["longest_match"],
                        *(match_length for *_, match_length in occurrences[row]),
                    ]
                ),
                sorted(item_ids.union(prior["item_ids"]) - {None}),
                _locate_spans(words, row, runs),
            )

    def _occurrences(self, words: Words) -> dict[int, list[tuple[int, int, int, int]]]:
        word_ids = lookup_vocabulary_indices(words.spellings(), self._vocabulary)
        row_indices = arrays.offsets_to_row_indices(words.offsets)
        # An out-of-vocabulary word resets the automaton, so the segments between such words
        # are independent, and those shorter than the shortest window can be skipped.
        starts = np.flatnonzero(arrays.mark_run_starts(word_ids >= 0, row_indices))
        ends = np.append(starts, len(word_ids))[1:]
        can_match = (word_ids[starts] >= 0) & (ends - starts >= self._shortest)
        matches_by_row = defaultdict(list)
        for seg_start, seg_end in zip(
            starts[can_match].tolist(), ends[can_match].tolist()
        ):
            for start, end, *match in self._automaton.occurrences(
                word_ids[seg_start:seg_end].tolist()
            ):
                row = int(row_indices[seg_start])
                offset = seg_start - int(words.offsets[row])
                matches_by_row[row].append((offset + start, offset + end, *match))
        return matches_by_row


def _scan(docs: DataFrame, matcher: _Matcher, prior_findings: Column) -> DataFrame:
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(texts: pa.Array, prior: pa.Array) -> pa.StructArray:
        findings = []
        for rows in arrays.slice_by_bytes(texts):
            findings += matcher_bc.value.findings(texts[rows], prior[rows])
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return with_arrow_columns(
        docs, scan_batch, _FINDINGS_SCHEMA, text_or_empty(), prior_findings
    )


def _merge_hits(hits: Iterable[tuple[int, int]]) -> list[list[int]]:
    runs: list[list[int]] = []
    for start, end in sorted(hits):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def _locate_spans(
    words: Words, row: int, runs: list[list[int]]
) -> list[tuple[int, ...]]:
    """Prefix each of a text's word ranges with its start and end offsets in code points."""
    byte_offset = words.text_starts[row]
    word_offset = words.offsets[row]
    is_char_start = (words.raw[byte_offset : words.text_starts[row + 1]] & 0xC0) != 0x80
    char_offsets = arrays.sizes_to_offsets(is_char_start)
    start, end = np.transpose(runs)
    byte_spans = (
        np.array([words.starts[word_offset + start], words.ends[word_offset + end - 1]])
        - byte_offset
    )
    return list(zip(*char_offsets[byte_spans].tolist(), start.tolist(), end.tolist()))
