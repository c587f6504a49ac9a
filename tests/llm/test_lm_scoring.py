"""Tests that LM probabilities sum to one, context is learned, and counts match plain Python."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, split_on_whitespace
from tillstream.llm.lm_scoring import score_texts
from tillstream.llm.log_bilinear import LogBilinear
from tillstream.llm.queries import language_model_scores

VOCAB_SIZE = 60
UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def expected_unigram_scores(data, is_training):
    tokenized = [(doc_id, [*split_on_whitespace(text), None]) for doc_id, text in data]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized
    ]
    return [
        pytest.approx(row)
        for row in sorted(scores, key=lambda r: (r[0] is not None, r))
    ]


def make_markov_sequence(seed, length):
    """Generate a Markov sequence in which each token has only two possible successors."""
    return np.cumsum(np.random.default_rng(seed).choice([1, 7], length)) % VOCAB_SIZE


@pytest.fixture(scope="module")
def network():
    model = LogBilinear(np.full(VOCAB_SIZE, 1 / VOCAB_SIZE))
    model.train(
        make_markov_sequence(0, 300_000),
        np.arange(0, 300_001, 100),
        np.random.default_rng(0),
    )
    return model


def test_untrained_model_matches_prior():
    prior = np.arange(20, 0, -1) / 210
    actual = LogBilinear(prior).log_probabilities(np.arange(20), np.array([0, 5, 20]))
    assert actual == pytest.approx(np.log(prior), abs=1e-5)


@pytest.mark.parametrize("context", [[], [3], [9, 10, 17, 18, 25]])
def test_next_token_probabilities_sum_to_one(network, context):
    texts = np.array([[*context, token_id] for token_id in range(VOCAB_SIZE)])
    offsets = np.arange(VOCAB_SIZE + 1) * texts.shape[1]
    log_probs = network.log_probabilities(texts.ravel(), offsets).reshape(texts.shape)[
        :, -1
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_model_generalizes_token_order_to_unseen_text(network):
    def perplexity(token_ids):
        return np.exp(
            -network.log_probabilities(token_ids, np.array([0, len(token_ids)])).mean()
        )

    assert perplexity(make_markov_sequence(1, 2000)) < 4
    assert perplexity(make_markov_sequence(1, 2000)[::-1]) > VOCAB_SIZE


@pytest.mark.parametrize("broadcast_words", [0, 40, 100_000])
def test_counts_are_exact_for_any_broadcast_size(spark, broadcast_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(n, 50) for n in range(20)),
        prose("long", 150_000),
    ]
    data = [*enumerate(texts), (20, texts[20]), (None, "ka unheard")]
    docs = corpus.with_conflicting_columns(make_documents(spark, data))
    scored_df = score_texts(docs, col("doc_id") % 4 != 1, 25, broadcast_words).cache()
    assert rows(scored_df, *UNIGRAM_COLUMNS) == expected_unigram_scores(
        data, lambda i: i is not None and i % 4 != 1
    )
    assert all(-math.inf < score < 0 for score in rows(scored_df, "score"))
    scored_df.unpersist()


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    assert rows(score_texts(make_documents(spark, [(1, "a b")]), lit(False))) == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert rows(score_texts(make_documents(spark, []), lit(True))) == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_holdout(
    spark, recorded_dir
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scored_df = language_model_scores(spark, recorded_dir).cache()
    data = corpus.load_texts(recorded_dir).items()
    assert rows(scored_df, *UNIGRAM_COLUMNS) == expected_unigram_scores(
        data, is_training
    )
    held_out = rows(scored_df.where("held_out"), "doc_id", "score", "base_score")
    assert [row[0] for row in held_out] == sorted(
        i for i, _ in data if not is_training(i)
    )
    assert np.mean([score > base_score for _, score, base_score in held_out]) > 0.9
    scored_df.unpersist()
