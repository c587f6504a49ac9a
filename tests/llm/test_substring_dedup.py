"""Tests for suffix sorting against ``sorted`` and substring deduplication against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tillstream.llm import anchors, arrays, parcels
from tillstream.llm.queries import repeated_passages
from tillstream.llm.substring_dedup import SHARD_BYTES, remove_duplicate_substrings
from tillstream.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tillstream.session import overridden


def brute_force_dedup(texts, min_bytes=50):
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected.append((doc_id, len(data), spans, deduped))
    return expected


@pytest.fixture(scope="module")
def texts():
    source = prose("source", 400)
    rng = random.Random(4)
    digits = "".join(map(str, range(10, 99)))
    long_text = prose("long", 30_000)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(30, 120)]

    samples = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            digits,
            f"<{digits[:49]}>",
            f"[{digits[60:110]}]",
            digits[120:145],
            digits[145:],
        ),
        *("y" * 49, "y" * 51, "\0" * 60, "\0" * 70, prose("twice", 30) * 2),
        *(
            sample_excerpt() + rng.choice(["", "|"]) + sample_excerpt()
            for _ in range(80)
        ),
        *(
            f"{prose(seed, 9)}{prose('hot', 20)}{prose(-seed, 9)}"
            for seed in range(120)
        ),
        *(long_text, long_text[1000:90_000] + "!" + long_text[-500:]),
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(samples)), samples))


def test_difference_cover_yields_each_nonzero_difference_once():
    assert sorted(
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER if a != b
    ) == [*range(1, PERIOD)]


@pytest.mark.parametrize("seed", range(30))
def test_blocks_form_suffix_array_with_long_common_prefixes(seed):
    rng = random.Random(seed)
    pattern = bytes(
        rng.choices([0, 1, 255], [rng.choice([1, 60]), 1, 1], k=rng.randrange(150))
    )
    data = pattern * rng.randint(1, 5) + pattern[: rng.randrange(40)]
    starts = np.array(
        [i for i in range(len(data)) if seed % 2 or rng.random() < 0.5], np.int64
    )
    blocks = SuffixSorter(np.frombuffer(data, np.uint8)).blocks(
        starts, block_suffixes=40
    )
    assert [i for block in blocks for i in block] == sorted(
        starts, key=lambda i: data[i:]
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchors(texts):
    encoded = [(text or "").encode() for text in texts.values()]
    data = b"".join(encoded)
    offsets = arrays.sizes_to_offsets(list(map(len, encoded)))
    segments = anchors.build_segments(np.frombuffer(data, np.uint8), offsets, 50)
    starts = arrays.concat_ranges(segments.starts, segments.windows)
    assert starts.tolist() == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - 49)
    ]
    anchor_by_content = {}
    window_anchors = np.repeat(segments.anchors, segments.windows)
    for start, anchor in zip(starts.tolist(), window_anchors.tolist()):
        assert anchor_by_content.setdefault(data[start : start + 50], anchor) == anchor


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(50, SHARD_BYTES), (50, 4000), (13, 30_000)]
)
def test_dedup_is_exact_with_skewed_anchors_and_multi_stage_shuffle(
    spark, monkeypatch, texts, min_bytes, shard_bytes
):
    monkeypatch.setattr(parcels, "FAN_OUT", 16)
    with overridden(spark, corpus.MANY_TASKS_CONF):
        actual = rows(
            remove_duplicate_substrings(
                make_documents(spark, texts.items()), min_bytes, shard_bytes
            )
        )
    assert actual == brute_force_dedup(texts, min_bytes)


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    text = prose("text", 30)
    docs = make_documents(
        spark, [(None, text), (1, text), (1, text), (2, "A"), (2, text + "!")]
    )
    actual = rows(remove_duplicate_substrings(corpus.with_conflicting_columns(docs)))
    assert actual == brute_force_dedup({1: text, 2: text + "!"})


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(make_documents(spark, []))) == []


def test_query_matches_brute_force_dedup(spark, recorded_dir):
    assert rows(repeated_passages(spark, recorded_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(
            corpus.load_texts(recorded_dir)
        )
    ]


def test_blockwise_sort_uses_under_ten_bytes_per_suffix():
    data = np.random.default_rng(1).integers(97, 123, 2 << 20, np.uint8)
    sorter = SuffixSorter(data)
    starts = np.arange(len(data))
    suffix_array, offset = np.empty_like(starts), 0
    tracemalloc.start()
    for block in sorter.blocks(starts):
        suffix_array[offset : offset + len(block)] = block
        offset += len(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    prefixes = arrays.sliding_uint64(data)[suffix_array].byteswap()
    assert np.all(prefixes[1:] >= prefixes[:-1]) and np.array_equal(
        np.sort(suffix_array), starts
    )
    assert peak_bytes < 10 * len(data)
