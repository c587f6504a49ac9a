"""Shared test helpers."""

import os
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import made_up
from tillstream.plans.pipeline import PipelineLocations
from tillstream.queries.drill import FailOnce
from tillstream.queries.index import Query
from tillstream.schemas import BRONZE, SILVER
from tillstream.streaming.runner import StreamOptions, await_streams
from tillstream.tables import Namespace


def rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )
    return [row[0] for row in records] if table.num_columns == 1 else records


def for_query(query: Query) -> pytest.MarkDecorator:
    """Parametrize a test so that its ``result`` fixture returns this query's output."""
    return pytest.mark.parametrize("query", [query])


def write_landing_file(
    locations: PipelineLocations, name: str, content: str, minute: float | None = None
) -> None:
    path = Path(locations.landing, name)
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode())
    if minute is not None:
        os.utime(path, (made_up.timestamp_at(minute).timestamp(),) * 2)


def append_bronze(namespace: Namespace, *raw_rows: dict) -> None:
    df = made_up.make_dataframe(namespace.spark, list(raw_rows), made_up.RAW_SCHEMA)
    namespace.append_table(BRONZE).write(df)


def append_silver(namespace: Namespace, *orders: dict) -> None:
    df = made_up.make_dataframe(namespace.spark, list(orders), made_up.CLEAN_SCHEMA)
    namespace.append_table(SILVER).write(df)


def run_with_replay(
    start_job: Callable, namespace: Namespace, options: StreamOptions, table: str
) -> None:
    """Inject a failure after the job writes to ``table``, then restart it to replay the batch."""
    with pytest.raises(StreamingQueryException, match="drill"):
        await_streams(
            start_job(namespace, replace(options, after_write=FailOnce([table])))
        )
    await_streams(start_job(namespace, options))


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
