"""Sessionization and double-submit detection that handle late and out-of-order data.

With unbounded lateness, streaming state could never be evicted. These jobs are therefore
stateless: each batch looks up only the time range of stored history that it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.double_submits import (
    DOUBLE_SUBMIT_INPUT,
    DOUBLE_SUBMIT_SCHEMA,
    DOUBLE_SUBMIT_WINDOW_SECONDS,
    find_candidate_orders,
    find_double_submits,
)
from tillstream.operators.sessions import (
    SESSION_GAP_SECONDS,
    SESSION_INPUT,
    merge_sessions,
    build_partial_sessions,
)
from tillstream.operators.spans import overlaps_time_ranges
from tillstream.schemas import SILVER
from tillstream.session import cached, passing_scratch
from tillstream.streaming.following import read_incremental, renewable
from tillstream.streaming.runner import StreamOptions, start_stream
from tillstream.tables import DELETED, BatchTag, Namespace

SESSIONS = "customer_sessions"
DOUBLE_SUBMITS = "double_submits"

_EVENT_TIME_COLUMN = "order_timestamp"


@renewable
def start_sessions(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = SESSIONS,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain one row per shopping session, including open ones. Late orders may merge them."""
    orders_df, options = read_incremental(namespace, options, source, target)
    orders_df = orders_df.select(*SESSION_INPUT)
    # The key starts with the timestamp, so merged files are clustered by time and old ones skipped.
    table = namespace.keyed_table(
        target, ["first_order", "customer_name"], "Shopping sessions."
    )
    table.create(build_partial_sessions(orders_df).schema)

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        overlaps_batch = overlaps_time_ranges(
            batch_df, _EVENT_TIME_COLUMN, "first_order", "last_order", gap_seconds
        )
        with cached(
            build_partial_sessions(batch_df, gap_seconds)
        ) as partial_sessions_df:
            existing_df = table.lookup(
                partial_sessions_df.select("customer_name"), overlaps_batch
            )
            if table.is_replaced_by(tag):
                existing_df = existing_df.limit(0)
            changes_df = merge_sessions(existing_df, partial_sessions_df, gap_seconds)
            table.write(changes_df.withColumnRenamed("absorbed", DELETED), tag)

    return start_stream(orders_df, table, options, write_batch)


@renewable
def start_double_submits(
    namespace: Namespace,
    options: StreamOptions,
    source: str = SILVER,
    target: str = DOUBLE_SUBMITS,
    within_seconds: int = DOUBLE_SUBMIT_WINDOW_SECONDS,
) -> StreamingQuery:
    """Flag orders placed within ``within_seconds`` after a matching order.

    A late order can only shorten the gap to the previous match, so flags are updated but never
    deleted.
    """
    orders_df, options = read_incremental(namespace, options, source, target)
    orders_df = orders_df.select(*DOUBLE_SUBMIT_INPUT)
    table = namespace.keyed_table(
        target, ["order_id"], "Orders that look submitted twice."
    )
    table.create(DOUBLE_SUBMIT_SCHEMA)

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        history_df = namespace.read(source).where(
            overlaps_time_ranges(
                batch_df,
                _EVENT_TIME_COLUMN,
                _EVENT_TIME_COLUMN,
                _EVENT_TIME_COLUMN,
                within_seconds,
            )
        )
        with passing_scratch(batch_df.sparkSession):
            candidates_df = find_candidate_orders(history_df, batch_df, within_seconds)
            table.write(find_double_submits(candidates_df, within_seconds), tag)

    return start_stream(orders_df.drop("order_id"), table, options, write_batch)
