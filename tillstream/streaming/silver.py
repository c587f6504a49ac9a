"""Silver layer: typed, validated and deduplicated orders, plus a quarantine for invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.dedup import StreamingDeduplicator, arrival_order
from tillstream.operators.quality import (
    ORDER_RULES,
    Rules,
    filter_rejected_rows,
    type_bronze,
    filter_valid_rows,
)
from tillstream.schemas import BRONZE, QUARANTINE, SILVER, TABLE_COMMENTS
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.progress import observe_input_rows
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    start_stream,
)
from tillstream.tables import BatchTag, Namespace


def repairs_table(silver: str, edition: int) -> str:
    """Return the name of Silver's staging table for repaired orders. A rebuild starts it empty."""
    return f"{silver}_repairs_{edition}" if edition else f"{silver}_repairs"


def start_silver(
    namespace: Namespace,
    options: StreamOptions,
    source: str = BRONZE,
    target: str = SILVER,
    quarantine: str = QUARANTINE,
    rules: Rules = ORDER_RULES,
    remember_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Deduplicate valid Bronze rows into Silver and route invalid rows to the quarantine."""
    return [
        start_accepted(namespace, options, source, target, rules, remember_seconds),
        start_quarantine(namespace, options, source, quarantine, rules),
    ]


@renewable
def start_accepted(
    namespace: Namespace,
    options: StreamOptions,
    source: str = BRONZE,
    target: str = SILVER,
    rules: Rules = ORDER_RULES,
    remember_seconds: int | None = None,
) -> StreamingQuery:
    """Append the first valid record for each order to ``target``.

    Order ids stay in the deduplication state indefinitely, or for ``remember_seconds`` of ingestion
    time. Repaired orders go through the same stream, so they are deduplicated as well.
    """
    bronze, options = read_incremental(
        namespace, options, source, target, every_column=True
    )
    typed = type_bronze(observe_input_rows(bronze))
    repaired = namespace.append_table(repairs_table(target, options.edition)).stream(
        typed.schema
    )
    silver = namespace.append_table(target, TABLE_COMMENTS[SILVER])
    silver.create(typed.schema)
    deduplicator = StreamingDeduplicator(
        "order_id", arrival_order(typed), remember_seconds
    )

    def write_batch(batch: DataFrame, tag: BatchTag) -> None:
        with deduplicator.select(batch) as deduplicated:
            silver.write(deduplicated, tag)

    tracked = deduplicator.track(filter_valid_rows(typed.unionByName(repaired), rules))
    return start_stream(
        tracked, silver, options, write_batch, settings=LARGE_STATE_SETTINGS
    )


@renewable
def start_quarantine(
    namespace: Namespace,
    options: StreamOptions,
    source: str = BRONZE,
    target: str = QUARANTINE,
    rules: Rules = ORDER_RULES,
) -> StreamingQuery:
    """Append all invalid rows, including duplicates, to ``target`` with their rejection reasons."""
    bronze, options = read_incremental(
        namespace, options, source, target, every_column=True
    )
    rejected = filter_rejected_rows(type_bronze(observe_input_rows(bronze)), rules)
    quarantine = namespace.append_table(target, TABLE_COMMENTS[QUARANTINE])
    quarantine.create(rejected.schema)
    return start_stream(rejected, quarantine, options, mode="append")
