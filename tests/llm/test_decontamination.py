"""Tests for the suffix automaton and decontamination against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tillstream.llm.decontamination import (
    AUTOMATON_BYTES,
    decontaminate,
    find_contamination,
)
from tillstream.llm.queries import benchmark_overlap
from tillstream.llm.queries_sql import BENCHMARK_HITS
from tillstream.llm.suffix_automaton import SuffixAutomaton

QUESTION = "Which of the twelve naïve foxes jumps over 3 lazy dogs today"


def make_benchmark(spark, items):
    return corpus.table(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def occurrences(text, items, window):
    """Return (start, end, item index) for every occurrence of an item's n-grams in the text."""
    matches = set()
    for index, item in enumerate(items):
        size = min(len(item), window)
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)} - {()}
        matches |= {
            (i, i + size, index)
            for i in range(len(text))
            if text[i : i + size] in ngrams
        }
    return matches


@pytest.mark.parametrize("seed", range(40))
def test_automaton_finds_all_ngrams_and_longest_match(seed):
    rng = random.Random(seed)
    items = [
        tuple(rng.choices(range(3), k=rng.randrange(12)))
        for _ in range(rng.randrange(8))
    ]
    text = tuple(rng.choices(range(4), [9, 9, 9, 1], k=300))
    window = rng.randint(1, 6)
    automaton = SuffixAutomaton(items, window)
    matches = list(automaton.occurrences(text))
    actual = {
        (start, end, n)
        for start, end, state, _ in matches
        for n in automaton.items_of[state]
    }
    assert actual == occurrences(text, items, window)

    substrings = {
        item[i:j] for item in items for j in range(len(item) + 1) for i in range(j)
    }
    for _, end, _, match_len in matches:
        assert match_len == max(
            n for n in range(1, min(end, 12) + 1) if text[end - n : end] in substrings
        )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 250])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_bytes
):
    story = prose("story", 40)
    items = [(9, QUESTION), (10, f"{QUESTION} or later"), (9, QUESTION), (2, story)]
    items += [
        (3, "Two words"),
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
        (6, "la " * 11),
    ]
    tokens = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(tokens[:9]),
            " ".join(tokens[9:]),
            "--".join(tokens[1:11]).replace("fox", "FOX"),
        ),
        *(f"{story}, two-words. {QUESTION}", "a nameless item", "two", "words"),
        f"{prose('long', 150_000)} {QUESTION} or",
    ]
    data = [*enumerate(texts), (11, texts[11])]
    expected = []
    for doc_id, text in data:
        matches = occurrences(
            tokenize_words(text), [tokenize_words(item) for _, item in items], 10
        )
        item_ids = {str(items[index][0]) for *_, index in matches} - {"None"}
        hit_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        expected.append(
            (doc_id, len(tokenize_words(text)), len(hit_positions), sorted(item_ids))
        )

    docs = corpus.with_conflicting_columns(make_documents(spark, data))
    result_df = find_contamination(
        docs, make_benchmark(spark, items), automaton_bytes=automaton_bytes
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == sorted(expected)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    prefix = "Ça va \U0001f381, he asks: "
    suffix = f"? {prose('rest', 20)}"
    data = [
        (1, prefix + QUESTION + suffix),
        (2, f"{QUESTION} then"),
        (3, None),
        (None, "clean"),
    ]
    docs = corpus.with_conflicting_columns(make_documents(spark, data))
    cleaned_df = decontaminate(docs, make_benchmark(spark, [(1, QUESTION)]))
    assert rows(cleaned_df, "doc_id", "text") == [
        (None, "clean"),
        (1, prefix + suffix),
        (3, None),
    ]
    assert corpus.preserves_conflicting_columns(cleaned_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(
            find_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert rows(result_df) == [(1, "a b", 2, 0, 0, [], [])]


def test_query_matches_reference_sql(spark, recorded_dir):
    expected = corpus.run_sql(BENCHMARK_HITS, recorded_dir)
    corpus.assert_tables_equal(benchmark_overlap(spark, recorded_dir), expected)
