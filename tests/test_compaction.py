"""Tests that compaction changes a table's file layout without changing its data."""

from datetime import date
from pathlib import Path

from tests.comparison import query_rows, assert_matches_sql
from tests.helpers import append_bronze, append_silver, for_query, rows
from tests.made_up import timestamp_at, clean, raw
from tillstream.plans.compaction import compact_by_day, files_per_day, read_day
from tillstream.queries.revisions import silver_compaction
from tillstream.queries.revisions_sql import TOTALS_BY_ORDER_DATE
from tillstream.schemas import BRONZE, SILVER
from tillstream.tables import Namespace


@for_query(silver_compaction)
def test_preserves_daily_totals_without_increasing_file_count(result, data_dir):
    totals = result.drop_columns(["files_before", "files_after"])
    assert_matches_sql(totals, TOTALS_BY_ORDER_DATE, data_dir)
    violations_sql = (
        "SELECT order_date FROM result WHERE files_after NOT BETWEEN 1 AND files_before"
    )
    assert query_rows(violations_sql, data_dir, result) == []


def test_prunes_by_day_and_splits_large_partitions_by_size(spark, namespace):
    for batch in range(3):
        busy_day_orders = [clean(f"{batch}-{i}", i) for i in range(50)]
        null_timestamp_order = clean(f"timeless {batch}", order_timestamp=None)
        append_silver(
            namespace,
            *busy_day_orders,
            clean(f"quiet {batch}", 1440),
            null_timestamp_order,
        )
    silver = namespace.append_table(SILVER)
    rows_before = rows(silver.read())

    compact_by_day(namespace, target_file_bytes=silver.version().size // 2)
    assert rows(silver.read()) == rows(spark.table(silver.name)) == rows_before
    assert rows(files_per_day(silver.read()), "day", "files") == [
        (None, 1),
        (date(2024, 2, 28), 2),
        (date(2024, 2, 29), 1),
    ]
    assert len(read_day(namespace, date(2024, 2, 29)).inputFiles()) == 1

    append_silver(
        namespace, clean("appended since", 1441), clean("the day after", 2880)
    )
    assert read_day(namespace, date(2024, 2, 29)).count() == 4
    assert rows(read_day(namespace, date(2024, 3, 1)), "order_id") == ["the day after"]


def test_incremental_compaction_skips_unchanged_partitions(namespace):
    append_silver(namespace, clean("settled", 0), clean("recent", 1440))
    silver = namespace.append_table(SILVER)
    first_version = compact_by_day(namespace)
    assert compact_by_day(namespace) == first_version
    (unchanged_uri,) = read_day(namespace, date(2024, 2, 28)).inputFiles()
    unchanged_path = Path(unchanged_uri.removeprefix("file:"))
    content = unchanged_path.read_bytes()

    # Corrupt the data but keep the Parquet footer, so compaction fails if it reads these rows.
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    checksum_block_start = footer_start // 512 * 512
    assert checksum_block_start > 0
    unchanged_path.write_bytes(content[checksum_block_start:].rjust(len(content)))
    for i in range(2):
        append_silver(namespace, clean(f"late {i}", 1441))
        compact_by_day(namespace)
    unchanged_path.write_bytes(content)

    assert rows(silver.read(), "order_id") == ["late 0", "late 1", "recent", "settled"]
    assert rows(files_per_day(silver.read()), "files") == [1, 1]
    assert read_day(namespace, date(2024, 2, 28)).inputFiles() == [unchanged_uri]
    assert rows(silver.read(first_version.number), "order_id") == ["recent", "settled"]
    partition_dir, second_compaction_dir = silver.superseded_folders()
    assert partition_dir.endswith("=2024-02-29") and second_compaction_dir.endswith(
        ".partly_compacted"
    )

    compact_by_day(namespace, every_day=True)
    assert (
        unchanged_uri not in silver.read().inputFiles() and silver.read().count() == 4
    )
    assert len(silver.superseded_folders()) == 3


def test_splits_bronze_ingest_date_partition_despite_key_skew(namespace):
    for batch in range(3):
        append_bronze(namespace, *(raw(50 * batch + i, "hot") for i in range(50)))
    table_bytes = namespace.append_table(BRONZE).version().size
    compact_by_day(namespace, BRONZE, "_ingest_ts", target_file_bytes=table_bytes - 1)
    day_df = read_day(namespace, date(2024, 2, 28), BRONZE, "_ingest_ts")
    assert (day_df.count(), len(day_df.inputFiles())) == (150, 2)


def test_read_day_handles_table_partitioned_by_another_timestamp(namespace):
    append_silver(namespace, clean("late", 0, _ingest_ts=timestamp_at(5000)))
    compact_by_day(namespace, by="_ingest_ts")
    assert rows(read_day(namespace, date(2024, 2, 28)), "order_id") == ["late"]
