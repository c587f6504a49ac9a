"""Orchestration of streaming layers connected by tables, run sequentially or concurrently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tillstream.folders import Folder, Location
from tillstream.functions.times import MINUTE
from tillstream.schemas import DECLARED_TYPES, TableNames
from tillstream.streaming.bronze import create_bronze
from tillstream.streaming.runner import StreamOptions, StreamGroup, await_streams
from tillstream.tables import Namespace

MAX_RETRIES = 2

_log = logging.getLogger(__name__)

StreamStarter = Callable[[Namespace, StreamOptions], StreamingQuery]


@dataclass(frozen=True)
class PipelineLocations:
    """Storage locations for a pipeline's tables, landing files and checkpoints."""

    namespace: Namespace
    landing: Location
    checkpoints: Location
    state_partitions: int | None = None
    tables: TableNames = TableNames()
    schemas: Location | None = None
    """Base path for the landing folder's stored schema. Defaults to ``checkpoints``."""

    @property
    def schema_location(self) -> str:
        return f"{self.schemas or self.checkpoints}/{self.namespace.place_of('landing-schema')}"

    def stream_options(self, **kwargs: object) -> StreamOptions:
        """Build stream options for this pipeline. ``kwargs`` sets any of the remaining fields."""
        return StreamOptions(
            self.checkpoints, state_partitions=self.state_partitions, **kwargs
        )

    def set_up(self, declare_bronze: bool = False) -> None:
        """Create the namespace and folders if they do not exist. Existing data is preserved.

        ``declare_bronze`` also creates Bronze, with numeric columns for quantity and amounts.
        """
        self.namespace.create()
        for path in (self.landing, self.checkpoints):
            Folder(self.namespace.spark, path).create()
        if declare_bronze:
            create_bronze(self.namespace, DECLARED_TYPES, self.tables.bronze)

    def tear_down(self) -> None:
        """Stop the streams that write to the namespace, and drop it with all its tables.

        The next ``set_up`` starts without tables, checkpoints or schema. No files are deleted.
        """
        prefix = f"{self.namespace.name}."
        active = self.namespace.spark.streams.active
        StreamGroup(
            query for query in active if (query.name or "").startswith(prefix)
        ).stop(0)
        self.namespace.drop()


@dataclass(frozen=True)
class Layer:
    """A group of streams that share a trigger interval and depend only on upstream layers."""

    name: str
    starters: Sequence[StreamStarter]
    interval: str
    prepare: Callable[[Namespace], None] | None = None


@dataclass(frozen=True)
class Pipeline:
    site: PipelineLocations
    layers: Sequence[Layer]

    def only(self, *names: str) -> Pipeline:
        """Return the named layers as a separate job, connected to the others only by tables."""
        self._check_layers(names)
        return Pipeline(
            self.site, [layer for layer in self.layers if layer.name in names]
        )

    def run_once(
        self,
        retries: int = MAX_RETRIES,
        timeout_seconds: float | None = None,
        options: StreamOptions | None = None,
    ) -> StreamGroup:
        """Process all new input through the layers in order, then return the finished streams.

        A layer that fails or times out resumes from its checkpoints up to ``retries`` times.
        After that, the error is raised and downstream layers do not start.
        """
        self.site.set_up()
        options = options or self.site.stream_options()
        finished = StreamGroup()
        for layer in self.layers:
            for retries_left in range(retries, -1, -1):
                try:
                    queries = self._start(layer, options)
                    finished.queries += await_streams(
                        *queries, timeout_seconds=timeout_seconds
                    ).queries
                    break
                except (StreamingQueryException, TimeoutError):
                    if not retries_left:
                        raise
                    _log.warning(
                        "%s failed; retries left: %d", layer.name, retries_left
                    )
        return finished

    def start(self, intervals: Mapping[str, str] | None = None) -> StreamGroup:
        """Start all layers as long-running streams.

        ``intervals`` overrides trigger intervals by layer name.
        """
        intervals = intervals or {}
        self._check_layers(intervals)
        self.site.set_up()
        with ExitStack() as cleanup:
            streams = cleanup.enter_context(StreamGroup())
            for layer in self.layers:
                interval = intervals.get(layer.name, layer.interval)
                streams.queries += self._start(
                    layer, self.site.stream_options(interval=interval)
                )
            cleanup.pop_all()
        _log.info("started: %s", streams.status())
        return streams

    def serve(
        self,
        intervals: Mapping[str, str] | None = None,
        retries: int = MAX_RETRIES,
        check_seconds: float = MINUTE,
    ) -> Iterator[StreamGroup]:
        """Keep all layers running, and yield their streams after each successful health check.

        If any stream fails, all are restarted, up to ``retries`` consecutive times.
        """
        retries_left = retries
        while True:
            try:
                with self.start(intervals) as streams:
                    while True:
                        time.sleep(check_seconds)
                        streams.raise_failure()
                        if all(query.lastProgress for query in streams.queries):
                            retries_left = retries
                        yield streams
            except StreamingQueryException:
                if not retries_left:
                    raise
                _log.warning("a stream failed; retries left: %d", retries_left)
                retries_left -= 1

    def _check_layers(self, names: Iterable[str]) -> None:
        known = [layer.name for layer in self.layers]
        if unknown := set(names) - set(known):
            raise ValueError(f"no such layers: {sorted(unknown)}; there are {known}")

    def _start(self, layer: Layer, options: StreamOptions) -> list[StreamingQuery]:
        """Start all streams in a layer. If one fails to start, stop those already started."""
        if layer.prepare:
            layer.prepare(self.site.namespace)
        with ExitStack() as cleanup:
            streams = cleanup.enter_context(StreamGroup())
            for starter in layer.starters:
                streams.queries.append(starter(self.site.namespace, options))
            cleanup.pop_all()
        return streams.queries
