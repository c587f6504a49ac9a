"""Schema inference and parsing of landed JSON lines into Bronze rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    coalesce,
    col,
    count,
    current_timestamp,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from tillstream.functions import json_lines
from tillstream.sources.schema_store import Field

# Metadata columns added by ``build_bronze_rows``.
LINEAGE_SCHEMA = (
    "_ingest_ts timestamp, _source_file string, _landed_at timestamp, _line_no int, "
    "_rescued map<string,string>, _corrupt_line string"
)


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Return each field's narrowest common type, non-null line count and first-seen time."""
    line = col("line")
    tokens = when(json_lines.is_object(line), json_lines.extract_tokens(line))
    kind_counts_df = (
        lines_df.select("landed_at", inline_outer(tokens).alias("field_name", "token"))
        .groupBy("field_name", json_lines.kind(col("token")).alias("kind"))
        .agg(count("*").alias("lines"), F.min("landed_at").alias("first_seen"))
        .where(col("field_name").isNotNull())
    )
    kind = col("kind")
    inferred_type = (
        when(count(kind) == 1, F.max(kind))
        .when(bool_and(kind.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return kind_counts_df.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum(when(kind.isNotNull(), col("lines")).otherwise(0)).alias("filled_lines"),
        F.min("first_seen").alias("first_seen"),
    )


def detect_new_fields(
    lines_df: DataFrame, known_names: Sequence[str], infer_types: bool
) -> DataFrame:
    """Return the fields not in ``known_names``, with their type and first-seen time.

    The type is always string unless ``infer_types`` is set.
    """
    new_keys = array_except(json_object_keys("line"), lit(list(known_names)))
    candidates_df = lines_df.where(size(new_keys) > 0)
    if infer_types:
        return infer_field_types(candidates_df).where(
            ~col("field_name").isin(list(known_names))
        )
    # json_object_keys is fast but lenient, so the few candidate lines still need validation.
    field_names = explode_outer(when(json_lines.is_object(col("line")), new_keys))
    return (
        candidates_df.select("landed_at", field_names.alias("field_name"))
        .dropna(subset="field_name")
        .groupBy("field_name")
        .agg(
            lit("string").alias("inferred_type"), F.min("landed_at").alias("first_seen")
        )
    )


def build_bronze_rows(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``lines_df`` into one column per field and add the lineage columns.

    ``_rescued`` holds the raw text of values that cannot be cast to their column's type.
    """
    line = col("line")
    field_names = [field.name for field in fields]
    typed_names = [field.name for field in fields if field.type != "string"]
    needs_reparse = isnotnull("decoded") & json_lines.needs_tokens(line, typed_names)
    parsed_df = lines_df.withColumn(
        "decoded", json_lines.decoded(line, field_names)
    ).withColumn("tokens", when(needs_reparse, json_lines.tokens(line, field_names)))
    columns = []
    cast_columns = {}
    rescued_entries = []
    for position, field in enumerate(fields):
        slot = json_lines.slot(position)
        decoded_value = col(f"decoded.{slot}")
        token = col(f"tokens.{slot}")
        value = raw_text = json_lines.to_raw_text(decoded_value, token)
        if field.type != "string":
            # If the line was not reparsed, a typed field's decoded value equals its token.
            token = coalesce(token, decoded_value)
            cast_columns[slot], value = json_lines.cast_token(token, field.type), col(
                slot
            )
            cast_failed = isnotnull(token) & isnull(value)
            rescued_entries.append(when(cast_failed, struct(lit(field.name), raw_text)))
        columns.append(value.alias(field.column))
    return parsed_df.withColumns(cast_columns).select(
        *columns,
        current_timestamp().alias("_ingest_ts"),
        col("file_name").alias("_source_file"),
        col("landed_at").alias("_landed_at"),
        col("line_no").alias("_line_no"),
        _map_or_null(rescued_entries).alias("_rescued"),
        when(isnull("decoded"), line).alias("_corrupt_line"),
    )


def _map_or_null(entries: Sequence[Column]) -> Column:
    if not entries:
        return lit(None).cast("map<string,string>")
    non_null_entries = array_compact(array(*entries))
    return when(coalesce(*entries).isNotNull(), map_from_entries(non_null_entries))
