"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are duplicates if they match after collapsing each whitespace run to one space. They are
grouped by length, then by prefix hash, and only the remaining candidates are reread and hashed in
full. Each stage counts its groups with map-side aggregation, so large groups are safe.

A null text equals an empty one. Rows are compared by their own text, so a repeated row counts as
another duplicate. Null ids sort last. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    substring,
    xxhash64,
)

from tillstream.functions.names import temp_column_name
from tillstream.llm.frames import join_skewed_groups, text_or_empty
from tillstream.operators.joins import prefilter_by_keys, split_by_keys
from tillstream.session import materialize

PREFIX_CHARS = 256

# Matches whitespace runs other than a single space, which is already normalised.
_WHITESPACE_TO_NORMALISE = r"[\x09-\x0D\x20]{2,}+|[\x09-\x0D]"


def normalised_text() -> Column:
    return regexp_replace(text_or_empty(), _WHITESPACE_TO_NORMALISE, " ")


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return sha2(normalised_text(), 256)


def copy_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its duplicate group's min id), ``group_size`` and ``kept``."""
    candidates, unique = _split_duplicate_candidates(
        docs.select("doc_id", "text"), prefix_chars
    )
    hashed = materialize(candidates.select("doc_id", text_digest().alias("digest")))
    groups = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.select(
        "doc_id", col("doc_id").alias("keep_id"), lit(1).alias("group_size")
    )
    return (
        join_skewed_groups(hashed, groups, ["digest"])
        .drop("digest")
        .unionByName(singletons)
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by normalised text, keeping the row with the smallest id unchanged."""
    candidates, unique = _split_duplicate_candidates(docs, prefix_chars)
    digest_col = temp_column_name("digest")
    row_number_col = temp_column_name("place")
    # Spark keeps only the first row per group in each task before shuffling for this window.
    window = Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"), "text")
    deduplicated = (
        candidates.withColumn(digest_col, text_digest())
        .withColumn(row_number_col, row_number().over(window))
        .where(col(row_number_col) == 1)
    )
    return unique.union(deduplicated.drop(digest_col, row_number_col))


def _split_duplicate_candidates(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and unique rows, based on text length and prefix hash."""
    fingerprints = materialize(
        docs.select("doc_id", normalised_text().alias("text")).select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_chars)).alias("prefix"),
        )
    )
    same_length = prefilter_by_keys(
        fingerprints, _find_duplicate_keys(fingerprints, "length")
    )
    join_keys = ["length", "prefix"]
    same_prefix = join_skewed_groups(
        same_length, _find_duplicate_keys(same_length, *join_keys), join_keys
    )
    return split_by_keys(docs, materialize(same_prefix.select("doc_id")))


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where(col("count") > 1).drop("count")
