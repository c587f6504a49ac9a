"""Recorded input datasets for each layer, and a sandbox for replaying them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.pipeline import PipelineLocations
from tillstream.session import create_scratch_folder, use_recommended_settings
from tillstream.sources import replay
from tillstream.sources.landing import PACKED_DIR
from tillstream.streaming.runner import StreamGroup
from tillstream.tables import Namespace

ORDER_FILES = "order_files"
"""The landing folder: one ``(file_name, landed_at, body)`` row per file."""
RAW_ORDERS = "raw_orders"
"""Bronze: the order fields as strings, with ``ingest_no``, ``_ingest_ts`` and ``_source_file``."""
CLEAN_ORDERS = "clean_orders"
"""Silver: typed, deduplicated orders, with ``_ingest_ts`` and ``_source_file``."""
ORDER_REVISIONS = "order_revisions"
"""Full-row order updates, sequenced by ``revision_no``."""
DRIFTING_FILES = "drifting_files"
"""A landing folder like ``order_files``, from a producer whose field types change over time."""
TABLES = (ORDER_FILES, DRIFTING_FILES, RAW_ORDERS, CLEAN_ORDERS, ORDER_REVISIONS)

# Replays don't need to wait between micro-batches.
FAST_TRIGGER_INTERVAL = "100 milliseconds"

_NUM_BATCHES = 3


def recorded(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{dataset}.parquet")


class Sandbox:
    """An isolated namespace with landing and checkpoint folders, for replaying recorded datasets.

    ``day_by_day`` and ``in_batches`` return an iterator that delivers one batch per step to
    ``target_table``, or to the landing folder if no table is given. Replaying copies the
    rows, so pass only the ``columns`` that the job reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        root = create_scratch_folder(spark, "sandbox")
        self.spark = spark
        self.data_dir = data_dir
        self.landing = root / "landing"
        self.namespace = Namespace(spark, root.name, root / "tables")
        self.site = PipelineLocations(
            self.namespace, self.landing, root / "checkpoints"
        )
        self.once = self.site.stream_options()
        self.standing = self.site.stream_options(interval=FAST_TRIGGER_INTERVAL)
        self._inboxes = root / "inboxes"

    def recorded(self, dataset: str) -> DataFrame:
        return recorded(self.spark, self.data_dir, dataset)

    def attach(self, dataset: str, target_table: str) -> None:
        """Register a full recorded dataset as ``target_table`` without copying it."""
        self.namespace.attach(target_table, f"{self.data_dir}/{dataset}.parquet")

    def land_backlog(self) -> None:
        """Write all recorded files to the landing folder at once, in packed format."""
        replay.land_packed_files(self.recorded(ORDER_FILES), self.landing)

    def day_by_day(
        self,
        dataset: str,
        target_table: str | None = None,
        columns: Sequence[str] = ("*",),
    ) -> Iterator[Column]:
        """Replay one UTC arrival day per step and yield its date."""
        days = self._deliver(
            self.recorded(dataset),
            replay.daily_delivery_number(_arrival_column(dataset)),
            target_table,
            columns,
        )
        return (date_from_unix_date(lit(day)) for day in days)

    def in_batches(
        self,
        dataset: str,
        target_table: str | None = None,
        columns: Sequence[str] = ("*",),
    ) -> Iterator[int]:
        """Replay the dataset in several batches, in arrival order."""
        df = self.recorded(dataset)
        delivery_number = replay.interval_delivery_number(
            df, _arrival_column(dataset), _NUM_BATCHES
        )
        return self._deliver(df, delivery_number, target_table, columns)

    def _deliver(
        self,
        df: DataFrame,
        delivery_number: Column,
        target_table: str | None,
        columns: Sequence[str],
    ) -> Iterator[int]:
        target_dir = self.landing / PACKED_DIR
        if target_table:
            target_dir = (self._inboxes / target_table).create()
            self.namespace.attach(target_table, target_dir, df.select(*columns).schema)
        return replay.replay_deliveries(
            df.select(*columns, delivery_number.alias("delivery")), target_dir
        )


@contextmanager
def sandbox(spark: SparkSession, data_dir: str) -> Iterator[Sandbox]:
    """Yield a sandbox, cleaning up its streams, catalog entries and session settings on exit.

    Its files are kept, so DataFrames created inside the block remain usable afterwards.
    """
    with use_recommended_settings(spark):
        env = Sandbox(spark, data_dir)
        env.site.set_up()
        try:
            yield env
        finally:
            env.site.tear_down()


def process_batches(batches: Iterable[object], *queries: StreamingQuery) -> None:
    """Process each replayed batch as one micro-batch of the running queries, then stop them."""
    with StreamGroup(queries) as streams:
        for _ in batches:
            streams.catch_up()


def _arrival_column(dataset: str) -> str:
    return "landed_at" if dataset in (ORDER_FILES, DRIFTING_FILES) else "_ingest_ts"
