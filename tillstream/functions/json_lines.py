"""Strict, lossless parsing of JSON Lines (one object per line).

``from_json`` normalizes some numbers (``10.50`` becomes ``10.5``) and does not preserve whether
``2`` was a number or a string. Where that matters, a line is parsed twice: ``decoded`` returns the
string values, and ``tokens`` returns the raw source text of all other values.

Both return structs with positional field names (see ``slot``), since Spark resolves names
case-insensitively and cannot distinguish ``tax`` from ``TAX``.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    nullif,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillstream.functions.arrays import prefix_scan, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match to the next member with a string or numeric value.
_SCALAR_PREFIX = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+["\d-]))*+:\s*+)'
_SCALAR_MEMBER = rf"{_SCALAR_PREFIX}(?:{_STRING}|([-+.\deE]++))"

# Integers and typical prices, whose formatting from_json preserves.
_CANONICAL_NUMBER = r"(?:0|-?[1-9]\d*+|-?\d{1,7}\.\d[1-9]?)[\s,}]"
_NON_CANONICAL_VALUE = rf"\s*+:\s*+(?=[\d\[{{-])(?!{_CANONICAL_NUMBER})"

# A key containing an escape sequence could decode to any field name.
_ESCAPED_NAME = r'\\"?[^"\\]*+"\s*+:'

_NESTED_MEMBER = r'"\s*+:\s*+[\[{]'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'


def slot(position: int) -> str:
    """Return the struct field name that ``decoded`` and ``tokens`` use for ``names[position]``."""
    return f"field_{position}"


def decoded(line: Column, names: Sequence[str]) -> Column:
    """Parse the named fields as strings; null unless the line is exactly one valid JSON object."""
    # from_json stops after the first value. To detect trailing content, wrap the line in an
    # array and append a sentinel that the line cannot contain (its own hash).
    source_schema, slot_schema = _build_schemas(names)
    sentinel = xxhash64(line).cast("string")
    sentinel_prefix = f',{{{json.dumps(source_schema.names[0])}:"'
    wrapped = concat(
        lit('{"items":['), line, lit(sentinel_prefix), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped, _build_envelope_schema(source_schema), _STRICT_JSON_OPTIONS
    ).cast(_build_envelope_schema(slot_schema))

    def unwrap(envelope: Column) -> Column:
        has_sentinel = get(envelope["items"], 1)[slot(0)] == sentinel
        return when(
            has_sentinel & envelope["error"].isNull(), get(envelope["items"], 0)
        )

    return bind_once(parsed, unwrap)


def is_object(line: Column) -> Column:
    return decoded(line, []).isNotNull()


def tokens(line: Column, names: Sequence[str]) -> Column:
    """Extract raw tokens for the named fields of a valid line. String values become empty."""
    source_schema, slot_schema = _build_schemas(names)
    # Parse as a single-element array so that from_json treats no field name as special.
    return get(from_json(_tokenize_values(line), ArrayType(source_schema)), 0).cast(
        slot_schema
    )


def extract_fields(line: Column) -> Column:
    """Return a valid line's ``(key, value)`` entries, keeping the last value of duplicate keys."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        reversed_entries = reverse(map_entries(fields))
        deduped = F.filter(
            reversed_entries, lambda e, i: array_position(reverse(keys), e["key"]) > i
        )
        return when(
            size(array_distinct(keys)) == size(keys), reversed_entries
        ).otherwise(deduped)

    return bind_once(from_json(line, "map<string,string>"), deduplicate_keys)


def extract_tokens(line: Column) -> Column:
    """Return the entries of ``extract_fields`` in the same order, with raw tokens as values."""
    return extract_fields(_tokenize_values(line))


def needs_tokens(line: Column, typed_fields: Sequence[str] = ()) -> Column:
    """Check whether the line also needs to be parsed with ``tokens``.

    False if ``decoded`` is guaranteed to preserve the formatting of every value and none of
    ``typed_fields`` holds a string.
    """
    if not typed_fields:
        return line.rlike(f'"{_NON_CANONICAL_VALUE}')
    names = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in name) for name in typed_fields
    )
    is_escaped = line.contains("\\") & line.rlike(_ESCAPED_NAME)
    return (
        line.rlike(rf'"(?:{_NON_CANONICAL_VALUE}|(?:{names})"\s*+:\s*+")') | is_escaped
    )


def to_raw_text(content: Column | str, token: Column | str) -> Column:
    """Return the decoded content for a string, or the raw token for any other value."""
    return coalesce(nullif(token, lit("")), content)


def kind(token: Column) -> Column:
    """Infer a token's type: bigint, double, boolean, struct, array or string. Null stays null."""
    return (
        when(token == "", "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(~_is_number(token), "boolean")
        .when(_integer_token_or_null(token).try_cast("bigint").isNotNull(), "bigint")
        .when(_is_number(token), "double")
    )


def cast_token(token: Column, column_type: str) -> Column:
    """Cast a token to ``column_type``, returning null on a JSON type mismatch or overflow."""
    match column_type:
        case "int" | "bigint":
            return _integer_token_or_null(token).try_cast(column_type)
        case "double":
            return when(_is_number(token), token).try_cast("double")
        case "boolean":
            return when(token.isin("true", "false"), token == "true")
        case "struct" | "array":
            return try_parse_json(when(kind(token) == column_type, token))
        case "variant":
            return try_parse_json(when(kind(token).isin("struct", "array"), token))
    raise ValueError(
        f"a JSON field cannot be loaded into a column of type {column_type}"
    )


def _build_schemas(names: Sequence[str]) -> tuple[StructType, StructType]:
    """Build string schemas with source names and slot names. Spark requires at least one field."""
    source_fields = [StructField(name, StringType()) for name in names or ["any"]]
    slot_fields = [
        StructField(slot(i), StringType()) for i in range(len(source_fields))
    ]
    return StructType(source_fields), StructType(slot_fields)


def _build_envelope_schema(item_schema: StructType) -> StructType:
    return StructType().add("items", ArrayType(item_schema)).add("error", StringType())


def _tokenize_values(line: Column) -> Column:
    """Replace string values with empty strings, and quote numbers, objects and arrays."""

    def depth_delta(part: Column) -> Column:
        return when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)

    def rewrite_part(part: Column, depth_after: Column) -> Column:
        json_array = to_json(array(part))
        return (
            when((depth_delta(part) == 1) & (depth_after == 2), concat(lit('"'), part))
            .when(
                (depth_delta(part) == -1) & (depth_after == 1), concat(part, lit('"'))
            )
            .when(depth_after > 1, substr(json_array, lit(3), length(json_array) - 4))
            .otherwise(_tokenize_scalars(part))
        )

    def rewrite_and_join(parts: Column) -> Column:
        return array_join(
            zip_with(parts, prefix_scan(transform(parts, depth_delta)), rewrite_part),
            "",
        )

    nested = bind_once(
        regexp_extract_all(line, lit(_BRACKET_OR_CONTENT), 0), rewrite_and_join
    )
    return when(line.rlike(_NESTED_MEMBER), nested).otherwise(_tokenize_scalars(line))


def _tokenize_scalars(line: Column) -> Column:
    return regexp_replace(line, _SCALAR_MEMBER, '$1"$2"')


def _is_number(token: Column) -> Column:
    return F.ascii(token).between(ord("-"), ord("9"))


def _integer_token_or_null(token: Column) -> Column:
    return when(token.rlike(r"\A-?\d++\z"), token)
