"""Start, await and stop the streaming queries that write tables."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.folders import Folder, Location
from tillstream.functions.names import quoted
from tillstream.session import (
    MOUNTED_CHECKPOINT_SETTINGS,
    SHUFFLE_PARTITIONS,
    overridden,
    use_recommended_settings,
)
from tillstream.tables import BatchTag, Namespace, Table

# For state that grows with the data: keep it on disk in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the total row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each run reopens its state stores, and each store would preallocate megabytes it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Source bytes per state partition, for a source that is already large when its stream first starts.
SOURCE_BYTES_PER_PARTITION = 128 << 20

# These settings affect results, so they override the session config for each output mode.
_WATERMARK_SETTINGS = {
    # By default Spark filters late rows with a watermark that lags one batch, and catches up in a
    # no-data batch if there is time. With these settings the cutoff reflects all earlier batches.
    "update": {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    },
    # Append mode needs the no-data batch to emit the windows closed by the previous batch.
    "append": {"spark.sql.streaming.noDataMicroBatches.enabled": "true"},
}

# Stateful streams disable AQE, but the processing inside foreachBatch is stateless and can use it.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp")

# A stream copies the session config on startup, so streams must not start concurrently.
_start_lock = threading.Lock()


class RenewalDue(RuntimeError):
    """Raised before a batch is written, so that the stream restarts and replays the batch."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job."""

    checkpoints: Location
    """Root directory for the checkpoints of all target tables."""
    interval: str | None = None
    """Trigger interval, such as ``"10 seconds"``. None processes the available data and exits."""
    state_partitions: int | None = None
    """Number of state partitions, fixed after the first run. See ``default_state_partitions``."""
    edition: int = 0
    """An edition higher than the target's starts from a new checkpoint and rebuilds the target."""
    after_write: Callable[[Table, BatchTag], None] | None = None
    """Called after a batch is written, before Spark commits it to the checkpoint."""
    renew_if: tuple[Callable[[], bool], ...] = ()
    """Restart conditions, checked before each batch is written. See ``streaming.following``."""
    source_bytes: int = 0
    """Total size of the stream's source tables."""

    def checkpoint_of(self, table_path: str) -> str:
        """Return the checkpoint location for a target table, given its path in the namespace."""
        return f"{self.checkpoints}/{table_path}/{self.edition}"

    def following(self, namespace: Namespace, *sources: str) -> StreamOptions:
        """Return a copy that rebuilds the target if any of its ``sources`` was rebuilt."""
        return replace(self, edition=max(self.edition, namespace.edition(*sources)))


def start_stream(
    df: DataFrame,
    target: Table,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, BatchTag], object] | None = None,
    mode: str = "update",
    settings: Mapping[str, str] | None = None,
    starts_over: bool = True,
) -> StreamingQuery:
    """Start writing the stream ``df`` to ``target`` with exactly-once semantics.

    ``write_batch`` replaces ``target.write`` for jobs with custom batch logic. It must pass the tag
    to every table it writes, so that replaying a batch after a failure is idempotent.
    With ``starts_over``, each edition gets a new checkpoint; otherwise the first is always reused.
    """
    spark = df.sparkSession
    head = target.head()
    edition = max(options.edition, head.edition if head else 0)
    options = replace(options, edition=edition if starts_over else 0)
    checkpoint = Folder(spark, options.checkpoint_of(target.place))
    if checkpoint.uri.startswith("file:"):
        settings = MOUNTED_CHECKPOINT_SETTINGS | dict(settings or {})
    with _start_lock, use_recommended_settings(spark):
        batch_settings = _AQE_SETTINGS | {
            SHUFFLE_PARTITIONS: spark.conf.get(SHUFFLE_PARTITIONS)
        }
        num_partitions = options.state_partitions or default_state_partitions(
            spark, options.source_bytes
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if any(should_restart() for should_restart in options.renew_if):
            raise RenewalDue(
                f"{target.name} restarts to keep up with its source; nothing is lost"
            )
        # The query id is tied to the checkpoint, so batch ids never reset for a given query id.
        tag = BatchTag(checkpoint.read_json("metadata")["id"], batch_id, edition)
        with overridden(batch.sparkSession, batch_settings):
            if write_batch:
                write_batch(batch, tag)
            else:
                target.write(repartition_by_size(batch), tag)
        if options.after_write:
            options.after_write(target, tag)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(process_batch).outputMode(mode).trigger(**trigger)
    )
    overrides = _WATERMARK_SETTINGS[mode] | {SHUFFLE_PARTITIONS: num_partitions}
    with _start_lock, overridden(spark, overrides), use_recommended_settings(
        spark, settings
    ):
        return writer.start(queryName=target.name, checkpointLocation=checkpoint.uri)


def default_state_partitions(spark: SparkSession, source_bytes: int = 0) -> int:
    """One per core, or more for a large source, up to ``spark.sql.shuffle.partitions``.

    Adaptive execution cannot merge state partitions, and every run loads and checkpoints each of
    them, however little it holds. A count that suits the session's largest shuffle is too many.
    """
    desired = max(
        spark.sparkContext.defaultParallelism,
        source_bytes // SOURCE_BYTES_PER_PARTITION,
    )
    return min(desired, int(spark.conf.get(SHUFFLE_PARTITIONS)))


class StreamGroup:
    """Running streams, ordered upstream first. As a context manager, it stops them on exit."""

    def __init__(self, queries: Iterable[StreamingQuery] = ()):
        self.queries = list(queries)

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self.stop(grace_seconds=0 if exc_type else 60)

    def catch_up(self) -> None:
        """Block until every stream has processed all currently available input."""
        for query in self.queries:
            query.processAllAvailable()

    def status(self) -> list[dict]:
        """Return the name, id and status of each stream."""
        return [
            {
                "name": query.name,
                "id": query.id,
                "active": query.isActive,
                **query.status,
            }
            for query in self.queries
        ]

    def raise_failure(self) -> None:
        """Raise the exception of the first failed stream, if any."""
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self, grace_seconds: float = 60) -> None:
        """Stop the streams, giving in-flight batches time to finish. They resume when restarted."""
        deadline = time.monotonic() + grace_seconds
        for query in self.queries:
            while _is_processing_data(query) and time.monotonic() < deadline:
                time.sleep(0.05)
            query.stop()


def await_streams(
    *queries: StreamingQuery, timeout_seconds: float | None = None
) -> StreamGroup:
    """Wait for run-once streams to terminate. A failure is raised only after the others finish."""
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    with StreamGroup(queries) as streams:
        for query in queries:
            with suppress(StreamingQueryException):
                if deadline is None:
                    query.awaitTermination()
                elif not query.awaitTermination(max(deadline - time.monotonic(), 0.01)):
                    raise TimeoutError(
                        f"{query.name} took more than {timeout_seconds} seconds"
                    )
        streams.raise_failure()
    return streams


def repartition_by_size(batch: DataFrame) -> DataFrame:
    """Rebalance ``batch`` by data size instead of keeping one partition per state partition."""
    # A floating-point sum recomputed after executor loss may differ in its last bit. Partition by
    # exact-typed columns so its row cannot change partition, as it could with round-robin.
    partition_columns = [name for name, dtype in batch.dtypes if dtype in _EXACT_TYPES]
    return batch.hint("rebalance", *map(quoted, partition_columns))


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


def _is_processing_data(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
