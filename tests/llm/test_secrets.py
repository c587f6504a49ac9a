"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import base64
import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tillstream.llm import secrets
from tillstream.llm.queries import read_table, secret_spans

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
NON_SECRET_IDENTIFIERS = [
    "getElementsByTagName",
    "internationalisation",
    "maximum_retry_interval_seconds",
    "DEFAULT_CONNECTION_TIMEOUT",
    "content-security-policy-header",
    "usr/local/share/documentation",
]


def by_patterns(text, group=1):
    spans = [
        (match.start(group), pattern_index, match.end(1), kind)
        for pattern_index, (kind, (regex, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def make_samples(spark, records):
    return corpus.table(spark, records, sample=pa.string(), is_random=pa.bool_())


@pytest.fixture(scope="module")
def neutral(spark):
    return secrets.train(
        make_samples(spark, [(None, True), ("unlabelled", None), ("", False)])
    )


@pytest.fixture(scope="module")
def model(spark, recorded_dir):
    return secrets.train(
        secrets.generate_labelled_samples(read_table(spark, recorded_dir, "documents"))
    )


def test_pattern_spans_match_leftmost_regex_search(spark, neutral):
    rng = random.Random(5)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "' = '",
        " ",
        "\n",
    ]
    parts += ["AKIA", "MADEUP0", "0123abcd", "short", "é", "\U0001f381"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    texts += [
        "token=secret: abcdefghijklmnop",
        "a" * 15,
        "a" * 16,
        "AKIA" + "Z" * 13,
        "AKIA" * 5,
    ]
    texts += [f"\U0001f381 token={'0f' * 8} " * 20_000]
    result_df = secrets.find_secrets(make_documents(spark, enumerate(texts)), neutral)
    assert rows(result_df, "doc_id", "secrets") == [*enumerate(map(by_patterns, texts))]


def test_markov_chains_distinguish_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(6)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    alphabet = string.ascii_uppercase + string.digits
    keys += ["".join(rng.choices(alphabet, k=32)) for _ in range(100)]
    keys += [rng.randbytes(20).hex().upper() for _ in range(100)]
    docs = make_documents(
        spark, enumerate(f"é: {token}." for token in NON_SECRET_IDENTIFIERS + keys)
    )
    actual = [
        spans
        for _, spans in rows(secrets.find_secrets(docs, model), "doc_id", "secrets")
    ]
    assert not any(actual[: len(NON_SECRET_IDENTIFIERS)])
    expected = ([{"kind": "random", "start": 3, "end": 3 + len(key)}] for key in keys)
    true_positives = sum(
        detected == spans
        for detected, spans in zip(actual[len(NON_SECRET_IDENTIFIERS) :], expected)
    )
    assert true_positives >= 0.97 * len(keys)


def test_random_string_detection_follows_training_labels(spark):
    custom_model = secrets.train(
        make_samples(spark, [("xy" * 50, True), ("xz" * 50, False)])
    )
    result_df = secrets.find_secrets(
        make_documents(spark, [(1, "xy" * 10), (2, "xz" * 10)]), custom_model
    )
    assert rows(result_df, "doc_id", "secrets.kind") == [(1, ["random"]), (2, [])]


def test_redaction_merges_overlapping_spans_and_preserves_all_rows(spark, neutral):
    text = f"{'ab' * 8} é secret = 'my{'0' * 16}pass' {'cd' * 8}"
    docs = make_documents(
        spark, [(1, text), (1, text), (None, "f" * 16), (2, None), (3, "clean")]
    )
    redacted_df = secrets.redact(
        secrets.find_secrets(corpus.with_conflicting_columns(docs), neutral), "#"
    )
    assert rows(redacted_df, "text") == [
        None,
        "#",
        *["# é secret = '#' #"] * 2,
        "clean",
    ]
    assert corpus.preserves_conflicting_columns(redacted_df.drop("secrets"))


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        rows(
            secrets.find_secrets(
                empty_df, secrets.train(secrets.generate_labelled_samples(empty_df))
            )
        )
        == []
    )


def test_query_reports_all_pattern_spans_without_python_udfs_or_shuffles(
    spark, recorded_dir, plan_of
):
    result_df = secret_spans(spark, recorded_dir)
    texts = corpus.load_texts(recorded_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(result_df))
    actual = rows(result_df)
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = by_patterns(texts[doc_id], group=0)
        serialized = ["{kind}:{start}:{end}".format(**span) for span in expected]
        assert counts == [
            sum(span["kind"] == kind for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(spans.split(","))


def test_query_assignment_spans_cover_name_and_value(spark, tmp_path):
    rng = random.Random(7)
    parts = [
        "token=",
        "Api_Key' : '",
        "passwd",
        "AKIA",
        "MADEUP0",
        "0123abcd",
        "=",
        " ",
        "\t",
    ]
    parts += [
        "\0",
        "\r\n",
        "\x85",
        "\ufeff",
        "\ufffd",
        "e\u0301",
        "\u0663",
        "\U0001f381",
    ]
    texts = [f'\U0001f381 Token = "{"0f" * 8}", password = elevenchars', None, ""]
    texts += ["".join(rng.choices(parts, k=200)) for _ in range(300)]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(secret_spans(spark, str(tmp_path)))
    assert actual[0][1:5] == (
        1,
        0,
        1,
        hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest(),
    )
    for text, (_, *counts, digest, _) in zip(texts, actual, strict=True):
        expected = by_patterns(text, group=0)
        serialized = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in expected
        )
        assert counts == [
            sum(span["kind"] == kind for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
