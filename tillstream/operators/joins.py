"""Null-safe and skew-resistant joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.names import column, temp_column_name

# Groups above this row count are treated as skewed, limited to the largest _MAX_SKEWED_GROUPS.
SKEW_THRESHOLD_ROWS = 10_000
_MAX_SKEWED_GROUPS = 100_000

# Number of 64-bit words in the Bloom filter. Caps its broadcast size regardless of the key count.
FILTER_SLOTS = 1 << 20


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    The columns of ``keys`` must have the same names and types as in ``rows``. Keys are hashed into
    a bounded bitmap (a single-hash Bloom filter), so the first result can contain false positives,
    at a rate that grows with the number of keys.
    """
    index_col = temp_column_name("slot")
    bits_col = temp_column_name("bits")
    key_hash = xxhash64(*map(column, keys.columns))
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_SLOTS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    joined_df = rows.join(broadcast(bitmap), word_index == col(index_col), "left")
    is_set = coalesce(bits_col, lit(0)).bitwiseAND(mask) != 0
    return joined_df.where(is_set).drop(index_col, bits_col), joined_df.where(
        ~is_set
    ).drop(index_col, bits_col)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most ``rows`` that have no match in ``keys``, to reduce the shuffle in a later join."""
    return split_by_keys(rows, keys)[0]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: str,
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add the named ``aggregates``, computed per group of ``keys``, to every row.

    A plain window processes a whole group in one task, so only small groups use one. Skewed groups
    are pre-aggregated and their totals broadcast, and their rows are salted by ``spread_by``, which
    should vary within a group. Capping the number of skewed groups bounds the broadcast; any group
    beyond the cap holds under 1/100,000 of the rows and is safe to process in the window.
    """
    skewed_totals = (
        rows.groupBy(*keys)
        .agg(
            count("*").alias("_rows"),
            struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
                "_totals"
            ),
        )
        .where(col("_rows") > skew_threshold_rows)
        .orderBy(desc("_rows"), *keys)
        .limit(_MAX_SKEWED_GROUPS)
    )
    is_skewed = col("_rows").isNotNull()
    salted_window = Window.partitionBy(*keys, when(is_skewed, xxhash64(spread_by)))
    total_cols = {
        name: when(is_skewed, col("_totals")[name]).otherwise(agg.over(salted_window))
        for name, agg in aggregates.items()
    }
    joined_df = join_on_keys(rows, broadcast(skewed_totals), keys, "left")
    return joined_df.withColumns(total_cols).drop("_rows", "_totals")
