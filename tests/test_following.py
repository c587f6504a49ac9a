"""Tests that streams open only recent source versions and restart automatically to skip old ones."""

import shutil
import time
from fnmatch import fnmatchcase
from pathlib import Path

import pytest

from tests.helpers import append_bronze, append_silver, rows
from tests.made_up import clean, raw
from tillstream.schemas import BRONZE, QUARANTINE, ORDERS_BY_REGION, SILVER
from tillstream.streaming import following
from tillstream.streaming.gold import start_regions
from tillstream.streaming.runner import StreamGroup, await_streams
from tillstream.streaming.silver import start_quarantine
from tillstream.tables import append


def matches_glob(pattern, version):
    return any(
        fnmatchcase(f"{version:010d}", subpattern)
        for subpattern in pattern.strip("{}").split(",")
    )


@pytest.fixture
def opened_from(monkeypatch):
    """Record the starting version of each stream."""
    start_versions = []
    monkeypatch.setattr(
        append.AppendTable,
        "stream",
        _spy_on_stream(start_versions, append.AppendTable.stream),
    )
    return start_versions


def _spy_on_stream(start_versions, original_stream):
    def wrapper(table, schema=None, since=0):
        start_versions.append(since)
        return original_stream(table, schema, since)

    return wrapper


@pytest.mark.parametrize("age", [10, 500])
def test_opened_version_count_is_independent_of_history_length(
    namespace, once, opened_from, age
):
    append_silver(namespace, clean("1"))
    (first_version_dir,) = Path(
        namespace.location.uri.removeprefix("file:"), SILVER
    ).glob("*/*.rows")
    metadata = (first_version_dir / "_version.json").read_text()
    for version in range(1, age):
        version_dir = first_version_dir.with_name(f"{version:010d}.rows")
        shutil.copytree(
            first_version_dir, version_dir, ignore=shutil.ignore_patterns("*.crc")
        )
        (version_dir / "_version.json").write_text(
            metadata.replace('"number": 0', f'"number": {version}')
        )
    await_streams(start_regions(namespace, once))

    append_silver(namespace, clean("2"))
    await_streams(start_regions(namespace, once))
    assert opened_from == [0, age - 5]
    assert rows(namespace.read(ORDERS_BY_REGION), "order_count") == [age + 1]


def test_long_running_stream_restarts_from_newer_version(
    site, namespace, monkeypatch, opened_from
):
    monkeypatch.setattr(following, "RENEW_AFTER_VERSIONS", 5)
    append_silver(namespace, clean("first"))
    options = site.stream_options(interval="100 milliseconds")
    with StreamGroup([start_regions(namespace, options)]) as streams:
        for i in range(7):
            append_silver(namespace, clean(str(i)))
            streams.catch_up()
        streams.raise_failure()
    assert opened_from == [0, 2]
    assert rows(namespace.read(ORDERS_BY_REGION), "order_count") == [8]


def test_running_stream_picks_up_new_column_automatically(site, namespace):
    append_bronze(namespace, raw(1, "a"))
    bronze = namespace.append_table(BRONZE)
    with StreamGroup(
        [start_quarantine(namespace, site.stream_options(interval="100 milliseconds"))]
    ):
        bronze.write(
            bronze.read().selectExpr("ingest_no + 1 AS ingest_no", "'x' AS coupon")
        )
        deadline = time.monotonic() + 120
        while namespace.read(QUARANTINE).isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert rows(namespace.read(QUARANTINE), "ingest_no", "coupon") == [(2, "x")]
