"""Tests for the quality classifier on held-out labels and edge cases. Junk texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, words
from tillstream.llm import quality
from tillstream.llm.queries import quality_model, quality_scores, read_table


def shouted(seed, count):
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


def labels(spark, records):
    return corpus.table(spark, records, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def examples(spark):
    return make_documents(
        spark, ((n, (prose if n % 2 else shouted)(n, 80)) for n in range(80))
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return quality.train(examples, labels(spark, ((n, n % 2) for n in range(80))))


def test_scores_every_row_based_only_on_its_full_text(spark, model):
    mostly_junk = f"{prose('start', 2000)} {shouted('rest', 150_000)}"
    texts = [prose("new", 60), shouted("new", 60), mostly_junk, *EDGE_CASE_TEXTS]
    records = [*enumerate(texts), *((None, text) for text in texts)]
    scored_df = quality.score_quality(
        corpus.with_conflicting_columns(make_documents(spark, records)), model
    )
    actual = rows(scored_df, "text", "score")
    score_by_text = dict(actual)
    assert len(actual) == 2 * len(set(actual)) == len(records)
    assert [score_by_text[text] for text in texts[:6]] == [1, 0, 0, 0, 0, 0]
    assert all(0 <= score <= 1 for score in score_by_text.values())


def test_knn_votes_are_cosine_weighted_and_include_ties(spark):
    texts = [prose("a", 50), prose("a", 50), prose("b", 50), shouted("c", 50)]
    docs = make_documents(spark, enumerate(texts))
    model = quality.train(docs, labels(spark, enumerate([1, 0, 1, 0])))
    assert model.scores(pa.array(texts[:1]), neighbours=1) == pytest.approx([0.5])
    similarities = np.maximum(model.examples @ model.examples.T, 0)
    expected = similarities @ model.labels / similarities.sum(axis=1)
    assert model.scores(pa.array(texts), neighbours=9) == pytest.approx(expected)


def test_training_respects_max_examples_and_skips_invalid_labels(spark, examples):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        (3, 1),
        (3, 0),
        (4, 0),
        (4, 0),
        (100, 1),
    ]
    docs = examples.union(examples).union(make_documents(spark, [(100, None)]))
    assert quality.train(docs, labels(spark, edge_case_labels)).labels.tolist() == [
        0.5,
        0,
    ]
    all_labels_df = labels(spark, ((n, 1) for n in range(80)))
    assert len(quality.train(examples, all_labels_df, max_examples=10).examples) == 10


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    docs = make_documents(
        spark, [(1, prose("x", 50)), (2, shouted("x", 50)), (3, None)]
    )
    filtered_df = quality.filter_by_quality(
        corpus.with_conflicting_columns(docs), model
    )
    assert rows(filtered_df, "doc_id") == [1]
    assert corpus.preserves_conflicting_columns(filtered_df)


def test_score_defaults_to_one_without_training_examples(spark):
    empty_model = quality.train(make_documents(spark, []), labels(spark, []))
    assert rows(
        quality.score_quality(make_documents(spark, [(1, "a")]), empty_model), "score"
    ) == [1]
    assert rows(quality.score_quality(make_documents(spark, []), empty_model)) == []


def test_query_predicts_held_out_labels(spark, recorded_dir):
    scored_df = quality_scores(spark, recorded_dir)
    actual = rows(
        scored_df.join(read_table(spark, recorded_dir, "labels"), "doc_id", "left")
    )
    assert [row[0] for row in actual] == sorted(corpus.load_texts(recorded_dir))
    correct_by_label = {0: [], 1: [], None: []}
    for doc_id, held_out, score, predicted, label, _ in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.7)
        correct_by_label[label if held_out else None].append(predicted == label)
    assert np.mean(correct_by_label[1]) >= 0.97 and np.mean(correct_by_label[0]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, recorded_dir, tmp_path):
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, recorded_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{recorded_dir}/documents.parquet")
    models = (
        quality_model(spark, str(data_dir)) for data_dir in (recorded_dir, tmp_path)
    )
    assert np.array_equal(*(model.labels for model in models))
