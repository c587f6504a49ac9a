"""Tests for theoretical sketch properties and near deduplication against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    split_on_whitespace,
    words,
)
from tillstream.llm import arrays, set_sketch
from tillstream.llm.crowds import find_candidate_group_edges, filter_candidates
from tillstream.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillstream.llm.queries import near_copies
from tillstream.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tillstream.llm.shingles import Similarity
from tillstream.session import overridden

FOUR_WORD_SIMILARITY = Similarity(shingle_words=4)


def make_sketches(*sets):
    hashes = arrays.mix64(
        np.concatenate([np.array(values, np.uint64) for values in sets])
    )
    return set_sketch.sketch(
        hashes, arrays.sizes_to_offsets([len(values) for values in sets])
    )


def shingle_set(text):
    tokens = split_on_whitespace(text)
    return {tuple(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))}


def expected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        root, old_root = sorted(labels[node] for node in edge)
        labels = {
            doc_id: root if label == old_root else label
            for doc_id, label in labels.items()
        }
    return labels


def brute_force_edges(sets):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


def mutate_text(text, num_changes, seed):
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), num_changes):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    """Build clusters spanning the threshold, a chain, a shared passage and exact duplicates."""
    numbers = [str(number) for number in range(400)]
    long_text = prose("long", 60_000)
    samples = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("TWO words", "two words more", "la la la la"),
        *(" ".join(numbers[: num_shingles + 3]) for num_shingles in (10, 8, 50, 39)),
        *(" ".join(numbers[start : start + 100]) for start in range(100, 300, 10)),
        *(mutate_text(prose("family", 120), 1 + seed % 5, seed) for seed in range(90)),
        *(f"{prose('passage', 90)} {prose(seed, 5 + seed)}" for seed in range(60)),
        *(
            long_text,
            mutate_text(long_text, 900, 1),
            long_text[: len(long_text) // 2] + prose("other", 30_000),
        ),
        *[prose("hot", 30)] * 80,
    ]
    return dict(zip(random.Random(1).sample(range(-50, 1000), len(samples)), samples))


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = make_sketches(range(3), range(2, 5000), range(5000), [])
    assert (set_sketch.merge(left, right) == union).all()
    assert (set_sketch.merge(left, empty) == left).all()


@pytest.mark.parametrize(
    "sizes", [(9, 9, 8), (900, 900, 800), (100, 400, 100), (300, 300, 0)]
)
def test_register_match_rate_and_mle_approximate_jaccard_similarity(sizes):
    left_size, right_size, overlap = sizes
    similarity = overlap / (left_size + right_size - overlap)
    starts = range(0, 3_000_000, 10_000)
    left = make_sketches(*(range(start, start + left_size) for start in starts))
    offset = left_size - overlap
    right = make_sketches(
        *(range(start + offset, start + offset + right_size) for start in starts)
    )
    counts = (np.full(len(starts), size) for size in (left_size, right_size))
    estimates = set_sketch.JointLikelihood(left, right, *counts).estimate()

    match_rates = (left == right).mean(axis=1)
    binomial_std = (similarity * (1 - similarity) / set_sketch.NUM_REGISTERS) ** 0.5
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.std() == pytest.approx(binomial_std, abs=0.005)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= match_rates.std() + 0.001


@pytest.mark.parametrize("small_bucket", [1, 16])
def test_connected_components_match_brute_force(spark, texts, small_bucket):
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    with overridden(spark, corpus.MANY_TASKS_CONF if small_bucket > 1 else {}):
        actual = rows(
            near_duplicates(
                make_documents(spark, texts.items()), FOUR_WORD_SIMILARITY, small_bucket
            )
        )
    assert actual == sorted(
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in expected_components(sets, brute_force_edges(sets)).items()
    )


def test_multi_block_candidate_group_preserves_connectivity_with_few_edges(spark):
    variants = {
        seed: mutate_text(prose("family", 120), 1 + seed % 4, seed)
        for seed in range(150)
    }
    edges = brute_force_edges(
        {doc_id: shingle_set(text) for doc_id, text in variants.items()}
    )
    known_edges = edges[:40]
    members = [
        (doc_id, variants[doc_id], root)
        for doc_id, root in expected_components(variants, known_edges).items()
    ]
    group_df = spark.createDataFrame(
        members, "doc_id long, text string, component long"
    )

    actual = rows(
        find_candidate_group_edges(
            group_df.selectExpr("0L AS leader", "doc_id"),
            group_df,
            FOUR_WORD_SIMILARITY,
        )
    )
    assert {tuple(sorted(edge)) for edge in actual} <= set(edges)
    assert expected_components(variants, known_edges + actual) == expected_components(
        variants, edges
    )
    assert len(actual) < len(edges) / 2


def remaining_candidate_ids(spark, texts):
    singletons_df = (
        make_documents(spark, texts.items())
        .dropna()
        .selectExpr("*", "doc_id AS component")
    )
    return set(rows(filter_candidates(singletons_df, FOUR_WORD_SIMILARITY), "doc_id"))


def test_candidate_filter_has_no_false_negatives(spark, texts):
    edges = brute_force_edges(
        {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    )
    assert edges and {
        node for edge in edges for node in edge
    } <= remaining_candidate_ids(spark, texts)


def test_prunes_dissimilar_documents_unless_a_small_enough_candidate_exists(spark):
    def make_text(num_shared, num_unique, tag):
        return " ".join(
            [
                *map(str, range(num_shared + 3)),
                *(f"{tag}x{i}" for i in range(num_unique)),
            ]
        )

    # Each document shares 85% of its shingles with every other, but Jaccard similarity is only 0.74.
    dissimilar = {doc_id: make_text(85, 15, doc_id) for doc_id in range(30)}
    assert remaining_candidate_ids(spark, dissimilar | {-1: make_text(5, 0, -1)}) == {
        -1
    }
    assert remaining_candidate_ids(spark, dissimilar | {-1: make_text(80, 0, -1)}) == {
        -1,
        *dissimilar,
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words("text", 200))
    variant = mutate_text(text, 2, 0)
    data = [
        (3, text),
        (3, text),
        (4, variant),
        (None, variant),
        (5, None),
        (6, None),
        (7, "other"),
    ]
    deduped_df = drop_near_duplicates(
        corpus.with_conflicting_columns(make_documents(spark, data))
    )
    assert rows(deduped_df, "doc_id") == [None, 3, 5, 6, 7]
    assert corpus.preserves_conflicting_columns(deduped_df)


def test_empty_input_returns_no_components(spark):
    assert rows(near_duplicates(make_documents(spark, []))) == []


def test_query_matches_reference_sql(spark, recorded_dir):
    expected = corpus.run_sql(NEAR_DUPLICATE_COMPONENTS, recorded_dir)
    corpus.assert_tables_equal(near_copies(spark, recorded_dir), expected)
