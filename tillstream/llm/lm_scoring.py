"""Score texts by their probability under a language model trained on the corpus itself.

A text's tokens are its words, with A-Z lowercased, plus an end token. Spark counts all training
tokens to build a smoothed unigram model over the full vocabulary. A ``LogBilinear`` network then
learns to adjust it for context: each frequent word has its own symbol, and rare words share one
symbol, whose probability is split by their unigram proportions. Probabilities therefore sum to one
over all words seen in training, the end token and a single unknown word.

The network is trained on every training token, in a few phases. In each phase, every task trains a
local copy on its partition of a new subset of the corpus, and the parameters are averaged.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillstream.llm import arrays
from tillstream.llm.frames import top_by_count, repartition_if_small, text_or_empty
from tillstream.llm.log_bilinear import LogBilinear
from tillstream.llm.tasks import Batches, map_batches, with_arrow_columns
from tillstream.llm.words import Words, lookup_vocabulary_indices, word_counts
from tillstream.session import materialize

SMOOTHING = 0.1
NETWORK_WORDS = 16_000
# Maximum number of word counts to broadcast. The rest are looked up with a join.
BROADCAST_WORDS = 300_000

# Cumulative document fractions per phase. The small early phases keep the tasks' models aligned.
_PHASE_BOUNDARIES = (0, 1 / 16, 1 / 4, 1)
_MAX_BROADCAST_WORD_BYTES = 64
_END, _RARE, _FIRST_WORD = range(3)
_SYMBOL_TYPE = np.dtype("<u2")
_ENCODING_BYTES = 8 << 20
_SHUFFLED_SYMBOL_BYTES = 2 << 20
_SCORED_SYMBOL_BYTES = 1 << 18


@dataclass(frozen=True)
class _UnigramModel:
    """Training token totals, plus the most frequent ``words`` and their counts."""

    words: pa.Array
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int

    @property
    def mass(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def prior(self, network_words: int) -> np.ndarray:
        """Return the smoothed unigram probability of each network symbol."""
        smoothed = (
            np.concatenate([[self.ends, 0], self.counts[:network_words]]) + SMOOTHING
        )
        smoothed[_RARE] = max(self.mass - smoothed.sum() + SMOOTHING, SMOOTHING)
        return smoothed / smoothed.sum()


def score_texts(
    docs: DataFrame,
    is_training: Column,
    network_words: int = NETWORK_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns doc_id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under the unigram model (``base_score``) and the network (``score``).
    A null or empty text has only the end token. Each input row yields one output row, including
    duplicates and rows with a null id. With no training rows, every token is unknown and scores 0.
    """
    if _FIRST_WORD + network_words > np.iinfo(_SYMBOL_TYPE).max:
        raise ValueError(
            f"{network_words} words do not fit the network's 16-bit symbols"
        )
    train_flag = coalesce(is_training, lit(False)).alias("trains")
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), train_flag, text_or_empty())
    )
    counts = materialize(word_counts(texts.where("trains")))
    unigram = _build_unigram_model(
        counts, docs.where(is_training).count(), broadcast_words
    )
    encoded = materialize(
        _encode_texts(texts, unigram, network_words).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    prior = unigram.prior(network_words)
    scored = _with_gain(
        encoded, _train_network(LogBilinear(prior), encoded.where("trains")), prior
    )

    non_broadcast_stats = (
        encoded.select("row", explode("other_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("more_evidence"),
        )
    )
    all_unknown_score = col("n_tokens") * math.log10(SMOOTHING / unigram.mass)
    base_score = all_unknown_score + col("evidence") + zeroifnull("more_evidence")
    return scored.join(non_broadcast_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        lit(unigram.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + col("gain") if unigram.tokens else base_score).alias("score"),
    )


def _build_unigram_model(
    counts: DataFrame, n_docs: int, broadcast_words: int
) -> _UnigramModel:
    n_distinct, n_words = counts.agg(count("*"), zeroifnull(F.sum("count"))).first()
    short_words = counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    top_words = top_by_count(short_words, broadcast_words).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return _UnigramModel(
        words=top_words["word"].cast(pa.binary()).combine_chunks(),
        counts=top_words["count"].to_numpy(),
        ends=n_docs,
        tokens=n_words + n_docs,
        distinct=n_distinct + bool(n_docs),
    )


def _encode_texts(
    texts: DataFrame, unigram: _UnigramModel, network_words: int
) -> DataFrame:
    """Encode texts as ``symbols``, with statistics for broadcast words and the rest in ``other_words``.

    ``evidence`` is the sum of log10(1 + count / SMOOTHING), which is 0 for an unknown word.
    """
    unigram_bc = texts.sparkSession.sparkContext.broadcast(unigram)

    def encode_batches(batches: Batches) -> Batches:
        model = unigram_bc.value
        evidence_by_rank = np.log10(1 + np.append(model.counts, 0) / SMOOTHING)
        end_evidence = math.log10(1 + model.ends / SMOOTHING)
        for batch in arrays.split_batches(batches, max_bytes=_ENCODING_BYTES):
            words = Words(batch["text"])
            tokens = words.spellings()
            ranks = lookup_vocabulary_indices(tokens, model.words)
            is_unmatched = ranks < 0
            unmatched_offsets = arrays.sizes_to_offsets(is_unmatched)[words.offsets]
            symbols = np.where(
                is_unmatched | (ranks >= network_words), _RARE, _FIRST_WORD + ranks
            )
            terminated = np.insert(
                symbols.astype(_SYMBOL_TYPE), words.offsets[1:], _END
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "trains": batch["trains"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts
                    - np.diff(unmatched_offsets)
                    + bool(model.ends),
                    "evidence": arrays.sum_by_row(
                        evidence_by_rank[ranks], words.offsets
                    )
                    + end_evidence,
                    "symbols": arrays.to_binary_array(
                        terminated, arrays.sizes_to_offsets(words.counts + 1)
                    ),
                    "other_words": arrays.to_list_array(
                        tokens.filter(is_unmatched), unmatched_offsets
                    ),
                }
            )

    schema = (
        "doc_id long, trains boolean, n_tokens long, n_known long, evidence double, "
        "symbols binary, other_words array<binary>"
    )
    return map_batches(texts, encode_batches, schema)


def _train_network(network: LogBilinear, encoded: DataFrame) -> LogBilinear:
    sample_key = pmod(xxhash64("doc_id", "n_tokens"), lit(1 << 20)) / (1 << 20)
    for phase, (low, high) in enumerate(pairwise(_PHASE_BOUNDARIES)):
        network = _train_phase(
            network, encoded.where((sample_key >= low) & (sample_key < high)), phase
        )
    return network


def _train_phase(network: LogBilinear, encoded: DataFrame, seed: int) -> LogBilinear:
    """Train a copy of ``network`` per partition and average the parameters, weighted by token count."""
    network_bc = encoded.sparkSession.sparkContext.broadcast(network)

    def train_partition(
        partition_id: int, rows: Iterator[Row]
    ) -> Iterator[tuple[int, np.ndarray | float]]:
        local_network = copy.deepcopy(network_bc.value)
        n_tokens = 0
        rng = np.random.default_rng([seed, partition_id])
        for texts in _batch_texts(row.symbols for row in rows):
            symbols, offsets = arrays.flatten_blobs(texts, _SYMBOL_TYPE)
            local_network.train(symbols, offsets, rng)
            n_tokens += len(symbols)
        yield n_tokens, local_network.parameters * n_tokens if n_tokens else 0.0

    partition_results = encoded.select("symbols").rdd.mapPartitionsWithIndex(
        train_partition
    )
    n_tokens, weighted_sum = partition_results.treeAggregate(
        (0, 0.0), _add_pairs, _add_pairs, depth=3
    )
    network_bc.unpersist()
    if n_tokens:
        network = copy.copy(network)
        network.parameters = weighted_sum / n_tokens
    return network


def _with_gain(
    encoded: DataFrame, network: LogBilinear, prior: np.ndarray
) -> DataFrame:
    """Add ``gain``, each text's log10 likelihood ratio of ``network`` to ``prior``."""
    models_bc = encoded.sparkSession.sparkContext.broadcast((network, np.log(prior)))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        model, log_prior = models_bc.value
        gains = np.zeros(len(texts))
        for rows in arrays.slice_by_bytes(texts, _SCORED_SYMBOL_BYTES):
            symbols, offsets = arrays.flatten_blobs(texts[rows], _SYMBOL_TYPE)
            log_ratios = model.log_probabilities(symbols, offsets) - log_prior[symbols]
            gains[rows] = arrays.sum_by_row(log_ratios, offsets) / math.log(10)
        return pa.StructArray.from_arrays([gains], ["gain"])

    return with_arrow_columns(encoded, score_batch, "gain double", col("symbols"))


def _batch_texts(texts: Iterator[bytes]) -> Iterator[pa.Array]:
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= _SHUFFLED_SYMBOL_BYTES:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, pa.binary())


def _add_pairs(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1]
