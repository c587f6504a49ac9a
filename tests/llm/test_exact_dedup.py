"""Tests for exact deduplication against a reference that groups by normalized text."""

import re
from collections import defaultdict

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tillstream.llm.exact_dedup import copy_groups, drop_exact_duplicates
from tillstream.llm.queries import exact_duplicates
from tillstream.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tillstream.operators import joins
from tillstream.session import overridden

LONG_TEXT = prose("long", 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("a b", "a\t\n b", "a\vb", "a b ", "A b", "a\u00a0b", "b a", " "),
    *(LONG_TEXT + "1", LONG_TEXT + "2", LONG_TEXT.replace(" ", "\r\n") + "1"),
    *["hot"] * 30,
]


def test_groups_duplicates_by_normalized_text(spark):
    data = [(100 - i, text) for i, text in enumerate(TEXTS)]
    groups = defaultdict(list)
    for doc_id, text in data:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    with overridden(spark, corpus.MANY_TASKS_CONF):
        actual = rows(copy_groups(make_documents(spark, data)))
    assert actual == sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None), (3, "")]
    )
    assert rows(copy_groups(docs)) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    deduped_df = drop_exact_duplicates(corpus.with_conflicting_columns(docs))
    assert rows(deduped_df, "doc_id", "text") == [(None, "b"), (1, "a"), (2, None)]
    assert corpus.preserves_conflicting_columns(deduped_df)


def test_saturated_key_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_SLOTS", 1)
    docs = make_documents(
        spark, ((doc_id, str(doc_id % 700)) for doc_id in range(1000))
    )
    assert rows(drop_exact_duplicates(docs), "doc_id") == list(range(700))


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(copy_groups(make_documents(spark, [])))
        == rows(drop_exact_duplicates(make_documents(spark, [])))
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, recorded_dir, plan_of):
    result_df = exact_duplicates(spark, recorded_dir)
    assert not re.search("Python|Arrow|Pandas", plan_of(result_df))
    corpus.assert_tables_equal(
        result_df, corpus.run_sql(EXACT_DUPLICATE_GROUPS, recorded_dir)
    )
