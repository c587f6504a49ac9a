"""Incremental table reads whose cost does not grow with the table's history.

A running Spark stream cannot change its schema or the folders it lists. Each stream therefore
starts with the current schema and the table versions after its checkpoint, and is restarted
from that checkpoint when either becomes stale.
"""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial, wraps
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.folders import Folder
from tillstream.streaming.runner import RenewalDue, StreamOptions
from tillstream.tables import Namespace

# A long-running stream lists at most this many source versions: an hour at the usual commit rate.
RENEW_AFTER_VERSIONS = 360

# A listing that runs concurrently with commits may include a later version but miss an earlier one.
_LISTING_SLACK = 4


def read_incremental(
    namespace: Namespace,
    options: StreamOptions,
    source: str,
    target: str,
    every_column: bool = False,
) -> tuple[DataFrame, StreamOptions]:
    """Return a stream of the ``source`` rows that ``target`` has not read, and its start options.

    Call this from a ``@renewable`` function. If the source was rebuilt, the target is rebuilt
    too. With ``every_column``, a batch is never written without a column added to the source.
    """
    options = options.following(namespace, source, target)
    if not (table := namespace.stored_table(source)):
        return namespace.stream(source), options
    start_version = table.version()
    options = replace(options, source_bytes=options.source_bytes + start_version.size)

    def needs_restart() -> bool:
        current_version = table.version()
        schema_changed = (
            every_column and current_version.columns != start_version.columns
        )
        return (
            schema_changed
            or current_version.number - start_version.number > RENEW_AFTER_VERSIONS
        )

    checkpoint = Folder(
        namespace.spark, options.checkpoint_of(namespace.place_of(target))
    )
    source_df = namespace.stream(
        source,
        since=max(_last_checkpointed_version(checkpoint, source) - _LISTING_SLACK, 0),
    )
    return source_df, replace(options, renew_if=(*options.renew_if, needs_restart))


def renewable(start: Callable[..., StreamingQuery]) -> Callable[..., RenewingQuery]:
    """Decorate ``start`` so that its query restarts automatically on ``RenewalDue``."""

    @wraps(start)
    def wrapper(*args: Any, **kwargs: Any) -> RenewingQuery:
        return RenewingQuery(partial(start, *args, **kwargs))

    return wrapper


class RenewingQuery:
    """A proxy that behaves as a single ``StreamingQuery`` across restarts."""

    def __init__(self, start: Callable[[], StreamingQuery]):
        self._start, self._query = start, start()
        self._lock = threading.Lock()
        self._stopped = False
        threading.Thread(target=self._watch, daemon=True).start()

    def __getattr__(self, name: str) -> Any:
        return getattr(self._current(), name)

    def exception(self) -> StreamingQueryException | None:
        error = self._current().exception()
        return None if _is_restart_required(error) else error

    def processAllAvailable(self) -> None:
        self._outlasting_renewals(lambda query: query.processAllAvailable())

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        deadline = timeout and time.monotonic() + timeout
        return self._outlasting_renewals(
            lambda query: query.awaitTermination(
                timeout and max(deadline - time.monotonic(), 0.01)
            )
        )

    def stop(self) -> None:
        with self._lock:
            self._stopped = True
        self._query.stop()

    def _watch(self) -> None:
        # Safe to suppress: the caller can still retrieve a real failure from the query.
        with suppress(StreamingQueryException):
            self.awaitTermination()

    def _outlasting_renewals(self, wait_fn: Callable[[StreamingQuery], Any]) -> Any:
        while True:
            try:
                return wait_fn(self._current())
            except StreamingQueryException as error:
                if not _is_restart_required(error):
                    raise
                if self._stopped:
                    return True

    def _current(self) -> StreamingQuery:
        with self._lock:
            if not self._stopped and _is_restart_required(self._query.exception()):
                self._query.stop()
                self._query = self._start()
            return self._query


def _is_restart_required(error: StreamingQueryException | None) -> bool:
    # Spark propagates only the message of an exception raised in a batch.
    return f"{RenewalDue.__module__}.{RenewalDue.__name__}" in str(error)


def _last_checkpointed_version(checkpoint: Folder, source: str) -> int:
    """Return a version of ``source`` that the checkpoint's file source log has reached, or 0."""
    versions = [0]
    sources_folder = checkpoint / "sources"
    for log_folder in (sources_folder / name for name in sources_folder.children()):
        if batch_ids := [int(name) for name in log_folder.children() if name.isdigit()]:
            log_text = log_folder.read_bytes(str(max(batch_ids))).decode()
            versions += map(int, re.findall(rf"/{source}/\d+-\d+/(\d+)\.", log_text))
    return max(versions)
