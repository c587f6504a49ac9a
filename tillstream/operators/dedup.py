"""Deterministic batch and streaming deduplication of orders.

``dropDuplicates`` keeps an arbitrary row and, on a stream, shuffles every duplicate of a key to one
task. These operators pick a row by an explicit ordering and pre-aggregate before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from tillstream.functions.names import column
from tillstream.operators.joins import split_by_keys
from tillstream.session import cached, materialize, passing_scratch

_LANDING_ORDER = ("_landed_at", "_source_file", "_line_no")


def arrival_order(bronze: DataFrame) -> tuple[str, ...]:
    """Return the lineage columns that sort Bronze rows in arrival order."""
    for candidate in (_LANDING_ORDER, ("ingest_no",), ("_ingest_ts", "_source_file")):
        if set(candidate) <= set(bronze.columns):
            return candidate
    raise ValueError("the rows carry no lineage columns that say which copy came first")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``."""
    return _one_per_key(df, keys, order_by, max_by)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs more than once."""
    # Materialize the keys so Spark knows whether they are small enough to broadcast.
    duplicate_keys = materialize(df.groupBy(key).count().where("count > 1").select(key))
    return df.join(duplicate_keys, key)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicates a stream, keeping the first row for each key.

    The state store holds only a row count per key. A key is new if and only if all rows counted
    so far are in the current batch. Apply ``track`` to the stream, run it in update mode, and
    apply ``select`` to each micro-batch.

    ``remember_seconds`` sets a TTL to bound the state: a key is retained for at least that long
    in event time (the ``clock`` column), then evicted. Rows behind the watermark are emitted
    rather than dropped.
    """

    key: str
    order: Sequence[str]
    remember_seconds: int | None = None
    clock: str = "_ingest_ts"

    def track(self, df: DataFrame) -> DataFrame:
        """Union the input rows with the running count for each key."""
        key = column(self.key).alias("key")
        if self.remember_seconds is None:
            grouped = df.groupBy(key)
        else:
            # Sliding windows overlap by half, so two rows within the TTL always share a window.
            ttl = f"{self.remember_seconds} seconds"
            windows = window(self.clock, f"{2 * self.remember_seconds} seconds", ttl)
            watermarked_df = df.select(key, self.clock).withWatermark(self.clock, ttl)
            grouped = watermarked_df.groupBy("key", windows)
        counts_df = grouped.agg(count("*").alias("seen")).select("key", "seen")
        records_df = df.select(key, struct("*").alias("row"))
        return records_df.unionByName(counts_df, allowMissingColumns=True)

    @contextmanager
    def select(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the first row for each key that has no state from an earlier batch."""
        if self.remember_seconds is not None:
            yield self._firsts(batch_df)
            return
        # Nearly all keys are unique, so their rows can skip the shuffle and sort.
        with cached(batch_df), passing_scratch(batch_df.sparkSession):
            # The scans below run concurrently, and on a cold cache each would update the state.
            # Materializing these keys warms the cache first and lets both scans share one bitmap.
            duplicate_keys = materialize(batch_df.where("seen > 1").select("key"))
            candidates_df, unique_df = split_by_keys(batch_df, duplicate_keys)
            yield unique_df.where("seen IS NULL").select("row.*").union(
                self._firsts(candidates_df)
            )

    def _firsts(self, batch_df: DataFrame) -> DataFrame:
        row = col("row")
        sort_key = when(row.isNotNull(), struct(*(row[name] for name in self.order)))
        counts_per_row = 1 if self.remember_seconds is None else 2
        agg_df = batch_df.groupBy("key").agg(
            min_by(row, sort_key).alias("first"),
            count(row).alias("copies"),
            coalesce(F.sum("seen"), lit(0)).alias("seen"),
        )
        return agg_df.where(col("seen") <= col("copies") * counts_per_row).select(
            "first.*"
        )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column(name) for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*map(column, order_by))).alias(
        "_winner"
    )
    deduped_df = df.groupBy(*map(column, keys)).agg(selected_row)
    return deduped_df.select(*map(column, keys), "_winner.*").select(
        *map(column, df.columns)
    )
