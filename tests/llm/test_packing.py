"""Tests for tokenizer parity, packing plan correctness and efficiency, and sequence round trips."""

import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tillstream.llm import cutting_stock
from tillstream.llm.packing import pack, sequences
from tillstream.llm.queries import packed_pieces
from tillstream.llm.tokenizing import (
    ID_TYPE,
    CachingEncoder,
    default_tokenizer,
    tokenize_into_chunks,
)
from tillstream.session import overridden


def expected_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(str(tokenizer_path or default_tokenizer()))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_pieces(spark, lengths):
    records = [(i % 3 or None, 0, length) for i, length in enumerate(lengths)]
    return corpus.table(
        spark, records, **dict.fromkeys(["doc_id", "start", "length"], pa.int64())
    )


def count_sequences(histogram, capacity, **plan_options):
    patterns = cutting_stock.plan(histogram, capacity, **plan_options)
    placed = Counter()
    for pattern in patterns:
        assert (
            sum(length * count for length, count in pattern.pieces.items()) <= capacity
        )
        placed.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    assert placed == histogram
    return sum(pattern.sequences for pattern in patterns)


def check_sequence_lengths(packed_df):
    """Assert that pieces and sequence IDs are contiguous; return each sequence's token count."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length or 0
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return list(seq_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x85",
        "the",
        "Café",
        "日本",
    ]
    parts += [
        ".",
        ",",
        "!",
        "'s",
        "'",
        "ll",
        "42",
        "×",
        "<|endoftext|>",
        "<|",
        "\U0001f381",
    ]
    rng = random.Random(7)
    tokenizer_path = default_tokenizer().with_name(name)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=n % 25)) for n in range(4000)),
    ]
    actual = [
        ids.tolist()
        for _, flat_ids, offsets in CachingEncoder(
            tokenizer_path.read_text(encoding="utf-8")
        ).encode(pa.array(texts))
        for ids in np.split(flat_ids, offsets[1:-1])
    ]
    assert actual == expected_token_ids(texts, tokenizer_path)


@pytest.mark.parametrize("memo_bytes", [100, 2000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(monkeypatch, memo_bytes):
    monkeypatch.setattr("tillstream.llm.tokenizing._MEMO_BYTES", memo_bytes)
    encoder = CachingEncoder(default_tokenizer().read_text(encoding="utf-8"))
    texts = [*EDGE_CASE_TEXTS[1:], *(prose(seed % 7, 200) for seed in range(20)), ""]
    actual = [
        ids.tolist() for text in texts for _, ids, _ in encoder.encode(pa.array([text]))
    ]
    assert actual == expected_token_ids(texts)


def test_column_generation_finds_optimum_missed_by_longest_first():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(histogram, 100, max_pricings=0) == 11_000
    assert count_sequences(histogram, 100) == 9000


@pytest.mark.parametrize("scale", [3, 10**9])
def test_plans_place_every_piece_with_little_waste(scale):
    rng = random.Random(8)
    histogram = {
        length: rng.randint(1, scale) for length in rng.sample(range(20, 130), 70)
    }
    total_tokens = sum(length * count for length, count in histogram.items())
    assert count_sequences(histogram, 256) <= 1.001 * total_tokens / 256 + 2


def test_planning_does_not_hang_immediately_after_fork():
    script = (
        "import os; from tillstream.llm import cutting_stock; os.fork() or os._exit(0); "
        "cutting_stock.plan(dict.fromkeys(range(1, 400), 5), 1024)"
    )
    root = Path(cutting_stock.__file__).parents[2]
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True, timeout=60)


def test_token_ids_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed % 40) for seed in range(90)),
        prose("long", 20_000),
    ]
    records = [*enumerate(texts), (12, texts[12]), (None, "no id")]
    docs = corpus.with_conflicting_columns(make_documents(spark, records))
    with overridden(spark, corpus.MANY_TASKS_CONF):
        packed_df = pack(tokenize_into_chunks(docs, max_tokens=64), 64).cache()
        sequences_by_id = {
            row[0]: row[1:] for row in rows(sequences(packed_df, 64, pad_id=7))
        }

    encoded = expected_token_ids(text for _, text in records)
    expected = {doc_id: [*ids, 0] for (doc_id, _), ids in zip(records, encoded)}
    placements = rows(packed_df, "doc_id", "start", "length", "sequence_id", "offset")
    assert Counter(row[:2] for row in placements) == Counter(
        (doc_id, start)
        for doc_id, _ in records
        for start in range(0, len(expected[doc_id]), 64)
    )
    for doc_id, start, length, sequence_id, offset in placements:
        ids = np.frombuffer(sequences_by_id[sequence_id][0], ID_TYPE)
        assert (
            ids[offset : offset + length].tolist()
            == expected[doc_id][start : start + 64]
        )
    for seq_length, (ids, n_tokens, _) in zip(
        check_sequence_lengths(packed_df), sequences_by_id.values(), strict=True
    ):
        padding = 0 if seq_length.bit_count() == 1 else 64 - seq_length
        assert (n_tokens, np.frombuffer(ids, ID_TYPE)[seq_length:].tolist()) == (
            seq_length,
            [7] * padding,
        )
    packed_df.unpersist()


def test_long_sequences_stay_contiguous_with_quantized_planning(spark):
    lengths = [None, 0, 5001, 5000, *random.Random(9).choices(range(1, 2500), k=300)]
    pieces_df = make_pieces(spark, lengths).selectExpr(
        "*", "'mine' AS size", "'mine' AS offset"
    )
    packed_df = pack(pieces_df, 5001)
    seq_lengths = check_sequence_lengths(packed_df)
    assert max(seq_lengths) <= 5001 and sum(seq_lengths) == sum(
        lengths[1:]
    ) > 0.95 * 5001 * len(seq_lengths)
    assert rows(packed_df, "size") == ["mine"] * len(lengths)


@pytest.mark.parametrize(
    ("capacity", "lengths"),
    [
        (1024, [600] * 200),
        (
            64,
            [
                None,
                0,
                1,
                5,
                5,
                64,
                *[22] * 90,
                *random.Random(10).choices(range(33, 60), k=200),
            ],
        ),
        (5001, [5001, *random.Random(11).choices(range(2600, 3400), k=150)]),
    ],
)
def test_splits_poorly_fitting_pieces_to_reduce_padding(spark, capacity, lengths):
    # Each token ID is the piece's start plus the token's offset within it, so IDs are unique.
    records = [
        (
            n % 3 or None,
            start,
            length,
            np.arange(start, start + (length or 0), dtype=ID_TYPE),
        )
        for n, length in enumerate(lengths)
        for start in [n * capacity]
    ]
    columns = dict.fromkeys(["doc_id", "start", "length"], pa.int64()) | {
        "ids": pa.binary()
    }
    pieces_df = corpus.table(
        spark, [(*row, ids.tobytes()) for *row, ids in records], **columns
    )
    with overridden(spark, corpus.MANY_TASKS_CONF):
        packed_df = pack(
            pieces_df.selectExpr("*", "'mine' AS part", "'mine' AS gap"), capacity
        ).cache()
        seq_lengths = check_sequence_lengths(packed_df)
        parts = rows(packed_df, "start", "length", "ids", "part", "gap")

    assert max(seq_lengths) <= capacity and sum(seq_lengths) > 0.988 * capacity * len(
        seq_lengths
    )
    assert b"".join(part[2] for part in parts) == b"".join(
        ids.tobytes() for *_, ids in records
    )
    for start, length, ids, *passthrough_values in parts:
        assert np.frombuffer(ids, ID_TYPE).tolist() == list(
            range(start, start + (length or 0))
        )
        assert passthrough_values == ["mine", "mine"]
    unsplit = {part[:2] for part in parts} & {row[1:3] for row in records}
    assert len(lengths) / 2 < len(unsplit) < len(lengths)
    packed_df.unpersist()


def test_digests_are_computed_per_part_and_splitting_can_be_disabled(spark):
    pieces_df = tokenize_into_chunks(
        make_documents(spark, [(n, "a b c d e f g h i") for n in range(16)])
    )
    parts = rows(pack(pieces_df, 16), "doc_id", "start", "ids")
    digests_df = pack(pieces_df, 16, digest=crc32)
    assert rows(digests_df, "doc_id", "start", "ids") == [
        (*row, zlib.crc32(ids)) for *row, ids in parts
    ]
    assert check_sequence_lengths(digests_df) == [16] * 10
    assert check_sequence_lengths(pack(pieces_df, 16, max_padding=1)) == [10] * 16


def test_rejects_oversized_piece_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="at most 8"):
        pack(make_pieces(spark, [3, 9]), 8)
    assert rows(sequences(pack(tokenize_into_chunks(make_documents(spark, []))))) == []


def test_query_packs_every_token_once_with_little_padding(spark, recorded_dir):
    texts = corpus.load_texts(recorded_dir)
    packed_df = packed_pieces(spark, recorded_dir).cache()
    ids_with_eos = {
        i: np.array([*ids, 0], ID_TYPE)
        for i, ids in zip(texts, expected_token_ids(texts.values()))
    }
    assert rows(packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens") == [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 1024]),
            zlib.crc32(piece),
            len(ids),
        )
        for doc_id, ids in sorted(ids_with_eos.items())
        for start in range(0, len(ids), 1024)
    ]
    seq_lengths = check_sequence_lengths(packed_df)
    assert max(seq_lengths) <= 1024 and sum(seq_lengths) > 0.99 * 1024 * len(
        seq_lengths
    )
    packed_df.unpersist()
