"""Record per-batch streaming progress metrics in a queryable table."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.streaming import StreamingQueryListener, listener

from tillstream.operators.unions import with_placeholder_rows
from tillstream.tables import Namespace

PROGRESS = "stream_progress"

_INPUT_OBSERVATION = "input"
_WRITE_INTERVAL_SECONDS = 60
_FINAL_REPORT_TIMEOUT_SECONDS = 60
_SCHEMA = pa.schema(
    {
        "target": pa.string(),
        "stream_id": pa.string(),
        "batch_id": pa.int64(),
        "run_id": pa.string(),
        "status": pa.string(),
        "started_at": pa.timestamp("us", "UTC"),
        "input_rows": pa.int64(),
        "seconds": pa.float64(),
        "updated_groups": pa.int64(),
        "late_groups": pa.int64(),
    }
)


def observe_input_rows(source: DataFrame) -> DataFrame:
    """Add an input row count metric. Spark's ``numInputRows`` counts a row once per scan."""
    return source.observe(_INPUT_OBSERVATION, count("*").alias("rows"))


@contextmanager
def recording_progress(namespace: Namespace, table: str = PROGRESS) -> Iterator[None]:
    """Upsert one row per batch into ``table`` for the namespace's streams started in this context.

    Rows are buffered and flushed about once a minute, and again on exit.
    """
    progress_listener = _ProgressListener(namespace, table)
    namespace.spark.streams.addListener(progress_listener)
    try:
        yield
    finally:
        progress_listener.await_last_reports()
        namespace.spark.streams.removeListener(progress_listener)
        progress_listener.write()


def summarize_throughput(progress: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Aggregate ``progress`` into input rows, batch count, duration and throughput per target."""
    totals = (
        with_placeholder_rows(
            progress.where(col("target").isin(*targets)), "target", targets
        )
        .groupBy("target")
        .agg(
            coalesce(F.sum("input_rows"), lit(0)).alias("input_rows"),
            count("batch_id").alias("batches"),
            coalesce(F.sum("seconds"), lit(0.0)).alias("seconds"),
        )
    )
    throughput = coalesce(try_divide("input_rows", "seconds"), lit(0.0))
    return totals.withColumn("rows_per_second", throughput)


class _ProgressListener(StreamingQueryListener):
    """Records progress after each batch, since a query retains only its last 100 updates."""

    def __init__(self, namespace: Namespace, table: str):
        self._spark = namespace.spark
        self._prefix = f"{namespace.name}."
        comment = "Input, duration and state changes of each micro-batch."
        self._table = namespace.keyed_table(table, ("stream_id", "batch_id"), comment)
        self._changed = threading.Condition()
        self._running: set[str] = set()
        self._unwritten: dict[tuple[str, int], dict] = {}
        self._written_at = time.monotonic()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._prefix):
            self._running.add(str(event.runId))

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        # Idle queries also emit progress events, without having run a batch.
        if (
            str(progress.runId) not in self._running
            or "addBatch" not in progress.durationMs
        ):
            return
        query = self._spark.streams.get(str(progress.id))
        record = _progress_to_record(
            progress, query.status["message"] if query else "Stopped"
        )
        with self._changed:
            self._unwritten[record["stream_id"], record["batch_id"]] = record
        if time.monotonic() - self._written_at >= _WRITE_INTERVAL_SECONDS:
            self.write()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def await_last_reports(self) -> None:
        """Wait for stopped queries' pending events. The termination event always arrives last."""
        active = {query.runId for query in self._spark.streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: self._running <= active, _FINAL_REPORT_TIMEOUT_SECONDS
            )

    def write(self) -> None:
        with self._changed:
            arrow_table = pa.Table.from_pylist(list(self._unwritten.values()), _SCHEMA)
            df = self._spark.createDataFrame(arrow_table).coalesce(1)
            if not self._table.write(df):
                self._table.create(df.schema)
            self._unwritten.clear()
            self._written_at = time.monotonic()


def _progress_to_record(progress: listener.StreamingQueryProgress, status: str) -> dict:
    input_metrics = progress.observedMetrics.get(_INPUT_OBSERVATION)
    return {
        "target": progress.name.rpartition(".")[2],
        "stream_id": str(progress.id),
        "batch_id": progress.batchId,
        "run_id": str(progress.runId),
        "status": status,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "input_rows": input_metrics["rows"] if input_metrics else progress.numInputRows,
        "seconds": progress.durationMs["triggerExecution"] / 1000,
        "updated_groups": sum(
            state.numRowsUpdated for state in progress.stateOperators
        ),
        "late_groups": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
    }
