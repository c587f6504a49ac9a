"""Test that line parsing matches a standard JSON parser, using synthetic and malformed input."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit, raise_error

from tests import made_up
from tests.helpers import rows
from tillstream.functions import json_lines
from tillstream.sources.parsing import (
    build_bronze_rows,
    infer_field_types,
    detect_new_fields,
)
from tillstream.sources.schema_store import Field

FIELD_NAMES = ["error", "ERROR", "_corrupt_record", 'c "d":']
SCALARS = [
    "0",
    "-0",
    "-0.0",
    "10.50",
    "1e3",
    "0.0001",
    "12345678.5",
    "9" * 25,
    "true",
    "null",
]
STRINGS = ['""', '"2"', r'"a\": 1.10,"', r'"é\\"', '": 1.10}"', '"10:15:30.120"']
NESTED = ['{"x": true}', '[1, {"y": "z"}]', "[]"]
NOISE_FRAGMENTS = ["", '"', "'", ",", "}", "]", "0", "\t", "\\q"]


def make_lines_df(spark, lines):
    lines_df = spark.createDataFrame(
        pa.table({"line": lines, "line_no": range(len(lines))})
    )
    return lines_df.withColumns(
        {"file_name": lit("f"), "landed_at": lit(made_up.START)}
    )


def parse_with_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_flags_corrupt_lines_and_preserves_raw_text_of_valid_values(spark):
    rng = random.Random(3)

    def random_value():
        price = f"{rng.randrange(10 ** rng.randrange(1, 9))}.{rng.randrange(100):02d}"
        return rng.choice([price, *map(rng.choice, (SCALARS, STRINGS, NESTED))])

    def random_line():
        colon = rng.choice([":", ": ", " :\t"])
        line = (
            "{"
            + ", ".join(
                json.dumps(name) + colon + random_value() for name in FIELD_NAMES
            )
            + "}"
        )
        pos = rng.randrange(len(line) + 1)
        return rng.choice(
            [line, line[:pos] + rng.choice(NOISE_FRAGMENTS) + line[pos + 1 :]]
        )

    lines = [random_line() for _ in range(20_000)]
    lines += [
        "{}",
        "{} {}",
        "{},{}",
        "{}]}",
        "[{}]",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        '""',
        "1",
    ]
    fields = [
        Field(name, f"c{position}", "string", 0)
        for position, name in enumerate(FIELD_NAMES)
    ]
    for line, row in zip(
        lines,
        build_bronze_rows(make_lines_df(spark, lines), fields).collect(),
        strict=True,
    ):
        expected_record = parse_with_python(line)
        assert row["_corrupt_line"] == (line if expected_record is None else None)
        for name, actual in zip(FIELD_NAMES, row):
            expected = (expected_record or {}).get(name)
            if isinstance(expected, bool | dict | list):
                assert json.loads(actual) == json.loads(line)[name], line
            else:
                assert actual == expected, line


def test_preserves_raw_text_of_objects_and_arrays(spark):
    values = [
        '{"p": 10.50, "big": 0.12345678901234567890123, "e":1e400}',
        '[ -0.0,\t[{"]": "}"}], "a\\"\\\\\\u00e9 é" ]',
        "{}",
    ]
    lines = [
        f'{{"before": "[", "nested" : {value}, "after": 1.10}}' for value in values
    ]
    fields = [Field(name, name, "string", 0) for name in ("before", "nested", "after")]
    bronze_df = build_bronze_rows(make_lines_df(spark, lines), fields)
    assert rows(bronze_df, "_line_no", "before", "nested", "after") == [
        (line_no, "[", value, "1.10") for line_no, value in enumerate(values)
    ]


def test_parses_very_long_line_without_truncation(spark):
    note = '": 1.10,\\\n' * 100_000
    line = (
        json.dumps({"note": note, "list": [{"a": "b"}] * 20_000})[:-1]
        + ', "price": 1.10}'
    )
    fields = [Field(name, name, "string", 0) for name in ("note", "price")]
    bronze_df = build_bronze_rows(make_lines_df(spark, [line]), fields)
    assert rows(bronze_df, "note", "price") == [(note, "1.10")]


def test_duplicate_key_counts_once_and_uses_last_value(spark):
    lines_df = make_lines_df(spark, ['{"a": "x", "b": 1, "a": 2.50, "b": 2}'])
    bronze_df = build_bronze_rows(
        lines_df, [Field("a", "a", "string", 0), Field("b", "b", "boolean", 0)]
    )
    assert rows(bronze_df, "a", "_rescued") == [("2.50", [("b", "2")])]
    assert rows(infer_field_types(lines_df).drop("first_seen")) == [
        ("a", "double", 1),
        ("b", "bigint", 1),
    ]


def test_infers_narrowest_common_type_per_field(spark):
    cases = {
        ("1", "null"): "bigint",
        ("1", "1.0"): "double",
        ("1e2",): "double",
        (str(2**63),): "double",
        ("false",): "boolean",
        ('{"x": 1}', "{}"): "struct",
        ("[]",): "array",
        ("1", '"1"'): "string",
        ("{}", "[]"): "string",
        ('"{}"',): "string",
        ("null",): "string",
    }
    lines = [
        f'{{"{index:02d}": {value}}}'
        for index, values in enumerate(cases)
        for value in values
    ]
    actual = rows(
        infer_field_types(make_lines_df(spark, lines)), "field_name", "inferred_type"
    )
    assert [inferred for _, inferred in actual] == list(cases.values())


@pytest.mark.parametrize("infer_types", [False, True])
def test_detects_new_fields_only_in_valid_json_objects(spark, infer_types):
    lines = [
        '{"old": 1, "new": null}',
        '{"trailing": 1} x',
        "{'quotes': 1}",
        '{"cut": 1',
    ]
    assert rows(
        detect_new_fields(make_lines_df(spark, lines), ["old"], infer_types),
        "field_name",
    ) == ["new"]


def test_line_matching_schema_is_parsed_once(spark, monkeypatch):
    original_tokens = json_lines.tokens
    error_expr = raise_error(concat(lit("read twice: "), "line")).cast("string")
    monkeypatch.setattr(
        json_lines, "tokens", lambda _, names: original_tokens(error_expr, names)
    )
    types = {"n": "bigint", "x": "double", "flag": "boolean", "text": "string"}
    lines_df = make_lines_df(spark, ['{"n": 2, "x": 1.25, "flag": true, "text": "3"}'])
    bronze_df = build_bronze_rows(
        lines_df, [Field(name, name, dtype, 0) for name, dtype in types.items()]
    )
    assert rows(bronze_df, *types, "_rescued") == [(2, 1.25, True, "3", None)]


def test_numeric_string_is_rescued_regardless_of_key_escaping(spark):
    lines = [
        '{"é.*": 2}',
        '{"é.*" :\t"2"}',
        r'{"\u00e9.*": "2"}',
        '{"é.*": 1, "é.*": "2"}',
    ]
    lines += ['{"é.*": "1", "é.*": 2}', r'{"\u00e9.*": 2}']
    bronze_df = build_bronze_rows(
        make_lines_df(spark, lines), [Field("é.*", "n", "bigint", 0)]
    )
    parsed = (2, None)
    rescued = (None, [("é.*", "2")])
    actual = [row[1:] for row in rows(bronze_df, "_line_no", "n", "_rescued")]
    assert actual == [parsed, rescued, rescued, rescued, parsed, parsed]
