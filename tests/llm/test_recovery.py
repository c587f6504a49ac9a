"""Tests that operators return the same rows after losing part of their shuffle output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tillstream.llm import (
    exact_dedup,
    lm_scoring,
    near_dedup,
    packing,
    parcels,
    substring_dedup,
)
from tillstream.llm.queries import chat_audit
from tillstream.llm.tokenizing import tokenize_into_chunks
from tillstream.session import overridden


def removed_passages(docs):
    return substring_dedup.remove_duplicate_substrings(docs, shard_bytes=8000)


def packed_pieces(docs):
    return packing.pack(tokenize_into_chunks(docs))


def model_scores(docs):
    scores_df = lm_scoring.score_texts(docs, lit(True), broadcast_words=50)
    return scores_df.select("doc_id", "n_known", F.round("score", 4))


def formatted_chats(docs):
    # Build synthetic conversations with one turn per document.
    turn_exprs = (
        "doc_id % 7 AS conv_id",
        "doc_id AS turn",
        "'assistant' AS role",
        "text",
    )
    return chat_audit(docs.selectExpr(*turn_exprs))


class ShuffleTracker:
    """Tracks shuffles registered after construction, using Spark's MapOutputTracker."""

    def __init__(self, spark):
        self._context = spark.sparkContext._jsc.sc()
        self._tracker = self._context.env().mapOutputTracker()
        self._first = self._context.newShuffleId()

    def outputs(self):
        return {
            shuffle_id: status.numAvailableMapOutputs()
            for shuffle_id, status in self._known()
        }

    def lose_half(self):
        """Unregister every other map output to simulate losing one of two executors."""
        block_manager_id = self._context.env().blockManager().blockManagerId()
        for _, status in self._known():
            for map_index in range(0, status.numAvailableMapOutputs(), 2):
                status.removeMapOutput(map_index, block_manager_id)
        self._tracker.incrementEpoch()

    def _known(self):
        for shuffle_id in range(self._first, self._context.newShuffleId()):
            if (status := self._tracker.shuffleStatuses().get(shuffle_id)).isDefined():
                yield shuffle_id, status.get()


@pytest.mark.parametrize(
    "operator",
    [
        removed_passages,
        packed_pieces,
        exact_dedup.copy_groups,
        model_scores,
        formatted_chats,
        near_dedup.near_duplicates,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_recomputation(spark, operator):
    shared_passage = prose("shared", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(seed % 45, 9 + seed % 45)} {shared_passage}" for seed in range(90)),
    ]
    with overridden(spark, corpus.MANY_TASKS_CONF):
        result_df = operator(make_documents(spark, enumerate(texts)))
        tracker = ShuffleTracker(spark)
        baseline = Counter(map(repr, result_df.collect()))
        tracker.lose_half()
        remaining_outputs = tracker.outputs()
        assert Counter(map(repr, result_df.collect())) == baseline
    assert any(
        count > remaining_outputs[shuffle_id]
        for shuffle_id, count in tracker.outputs().items()
    )
