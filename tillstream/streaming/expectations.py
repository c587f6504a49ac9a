"""Append a stream to a table, dropping and counting rows that fail data quality expectations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.dedup import StreamingDeduplicator, arrival_order
from tillstream.operators.quality import Rules, expectation_counts, filter_valid_rows
from tillstream.operators.unions import with_placeholder_rows
from tillstream.session import cached
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    start_stream,
    with_batch_id,
)
from tillstream.tables import BatchTag, Namespace, Table

_COUNT_COLUMNS = ("passed_rows", "failed_rows", "dropped_rows")
_SCHEMA = "expectation string, " + ", ".join(
    f"{name} bigint" for name in (*_COUNT_COLUMNS, "batch_id")
)


def expectations_table(target: str) -> str:
    """Return the name of the table that stores per-batch expectation counts for ``target``."""
    return f"{target}_expectations"


def start_validated_stream(
    namespace: Namespace,
    options: StreamOptions,
    source_df: DataFrame,
    target: Table,
    expectations: Rules,
    dedup_key: str | None = None,
) -> StreamingQuery:
    """Write the rows of ``source_df`` that meet all ``expectations`` to ``target``.

    With ``dedup_key``, only the first row per key is validated, so an invalid first row
    suppresses later valid duplicates. All null keys are treated as the same key.
    """
    target.create(source_df.schema)
    metrics_table = namespace.append_table(
        expectations_table(target.location.name),
        "Rows passing and failing, per batch and rule.",
    )
    if expectations:
        metrics_table.create(_SCHEMA)
    deduplicator = (
        StreamingDeduplicator(dedup_key, arrival_order(source_df))
        if dedup_key
        else None
    )

    def write_deduplicated_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        with deduplicator.select(batch_df) as deduplicated_df:
            write_batch(deduplicated_df, tag)

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        if not expectations:
            target.write(batch_df, tag)
            return
        # Count with a query, because observed metrics double-count retried stages.
        with cached(batch_df):
            counts_df = expectation_counts(batch_df, expectations)
            metrics_table.write(with_batch_id(counts_df, tag.batch_id), tag)
            target.write(filter_valid_rows(batch_df, expectations), tag)

    if deduplicator:
        tracked_df = deduplicator.track(source_df)
        return start_stream(
            tracked_df,
            target,
            options,
            write_deduplicated_batch,
            settings=LARGE_STATE_SETTINGS,
        )
    return start_stream(
        source_df, target, options, write_batch if expectations else None
    )


def summarize_expectations(metrics_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Sum the logged counts across all batches, with a row for each expectation in ``names``."""
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return (
        with_placeholder_rows(metrics_df, "expectation", names)
        .groupBy("expectation")
        .agg(*sums)
    )
