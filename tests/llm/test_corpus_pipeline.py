"""Tests for the corpus pipeline, using synthetic documents that each stage must drop or keep."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose
from tillstream.session import materialize

BENCHMARK_ITEM = prose("item", 25)


def make_junk_text(seed):
    return "### ".join(corpus.words(seed, 100))


@pytest.fixture
def data_folder(tmp_path):
    texts = [prose(n, 100) if n % 3 else make_junk_text(n) for n in range(120)]
    tables = {
        "documents": {"doc_id": range(120), "text": texts},
        "labels": {
            "doc_id": range(120),
            "quality": [int(n % 3 > 0) for n in range(120)],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, data_folder):
    text = prose("text", 300)
    valid_rows = [(None, prose("no id", 90)), (1, text), (2, prose("long", 40_000))]
    dropped_by_stage = {
        "quality": [(10, make_junk_text("new")), (11, None), (12, "")],
        "exact_dedup": [(1, text), (20, text.replace(" ", "\n", 3))],
        "near_dedup": [(30, f"{text} {prose('more', 10)}")],
        "decontamination": [(40, f"{prose('host', 200)} {BENCHMARK_ITEM}")],
    }
    remaining_rows = valid_rows + [
        row for cases in dropped_by_stage.values() for row in cases
    ]
    docs = corpus.with_conflicting_columns(make_documents(spark, remaining_rows))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_folder))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert rows(docs, "doc_id", "text") == rows(
            make_documents(spark, remaining_rows)
        ), name
    assert corpus.preserves_conflicting_columns(docs)

    totals_df = (
        pack(spark, docs, data_folder).groupBy("doc_id", "doc_tokens").sum("length")
    )
    actual = rows(totals_df)
    assert [
        (doc_id, tokens == packed_tokens) for doc_id, tokens, packed_tokens in actual
    ] == [(doc_id, True) for doc_id, _ in valid_rows]


def test_each_stage_handles_empty_input(spark, data_folder):
    for _, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, make_documents(spark, []), data_folder)) == []


def test_pipeline_packs_exactly_the_high_quality_documents(spark, data_folder):
    packed_df = corpus_pipeline.run(spark, data_folder)
    end_offsets = {}
    for doc_id, start, length in rows(packed_df, "doc_id", "start", "length"):
        assert start == end_offsets.get(doc_id, 0)
        end_offsets[doc_id] = start + length
    assert list(end_offsets) == [n for n in range(120) if n % 3]
    assert end_offsets == dict(rows(packed_df, "doc_id", "doc_tokens"))
