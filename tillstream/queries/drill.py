"""Fault injection: fail streams between write and commit to verify that a retry recovers."""

from __future__ import annotations

from collections.abc import Iterable

from tillstream.tables import BatchTag, Table


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a stream failure."""


class FailOnce:
    """An ``after_write`` hook that fails the next batch of each named table.

    At that point the batch is written but not committed to the checkpoint, so Spark replays it.
    """

    def __init__(self, tables: Iterable[str]):
        self.pending = set(tables)

    def __call__(self, table: Table, tag: BatchTag) -> None:
        if table.location.name in self.pending:
            self.pending.remove(table.location.name)
            raise InjectedFailure(
                f"drill: {table.name} fails after storing batch {tag.batch_id}"
            )
