"""Small-file compaction for append tables, with output partitioned by day."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from tillstream.functions.times import DAY, utc_day
from tillstream.operators.dedup import arrival_order
from tillstream.schemas import SILVER
from tillstream.tables import Namespace, Version

ORDER_TIME = "order_timestamp"
TARGET_FILE_BYTES = 256 << 20

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact_by_day(
    namespace: Namespace,
    table_name: str = SILVER,
    by: str = ORDER_TIME,
    target_file_bytes: int = TARGET_FILE_BYTES,
    every_day: bool = False,
) -> Version:
    """Compact a table, partitioning by the UTC day of ``by``, and return the new version.

    Each day's file count is proportional to its share of the rows, capped at its previous file
    count. Each file is written by its own task. Streaming readers do not reprocess the rows.

    Partitions with no new rows since their last compaction are skipped. Set ``every_day`` to force
    a full rewrite, e.g. after changing ``target_file_bytes``.
    """
    table = namespace.append_table(table_name)
    version = table.version()
    day_col = _day_partition_column(by)
    if every_day:
        df, unchanged = table.read(version.number), {}
    else:
        uncompacted_days = table.read_partitions(version, day_col, []).select(
            utc_day(by).cast("string")
        )
        changed_days = {
            value or _NULL_PARTITION
            for (value,) in uncompacted_days.distinct().collect()
        }
        df = table.read_partitions(version, day_col, changed_days)
        unchanged = table.other_partitions(version, day_col, changed_days)
    # Both collects and the broadcast below are bounded at one row per day.
    daily_stats = (
        files_per_day(df, by).select(unix_date("day"), "rows", "files").collect()
    )
    if not daily_stats:
        return version

    day_numbers, row_counts, old_file_counts = zip(*daily_stats)
    files_per_row = (
        (version.size - sum(unchanged.values())) / sum(row_counts) / target_file_bytes
    )
    file_counts = [
        min(math.ceil(n * files_per_row), cap)
        for n, cap in zip(row_counts, old_file_counts)
    ]
    layout = pa.table(
        {
            "_day_number": pa.array(day_numbers, pa.int32()),
            "_files": file_counts,
            "_first_file": list(accumulate(file_counts[:-1], initial=0)),
        }
    )
    join_condition = unix_date(day_col).eqNullSafe(col("_day_number"))
    row_hash = xxhash64("order_id", *arrival_order(df))
    file_number = col("_first_file") + pmod(row_hash, col("_files"))
    compacted_df = (
        df.withColumn(day_col, utc_day(by))
        .join(broadcast(namespace.spark.createDataFrame(layout)), join_condition)
        .repartitionById(sum(file_counts), file_number.cast("int"))
        .drop(*layout.column_names)
        .sortWithinPartitions(day_col, by)
    )
    return table.rewrite(version, compacted_df, partition_by=day_col, spared=unchanged)


def read_day(
    namespace: Namespace, day: date, table_name: str = SILVER, by: str = ORDER_TIME
) -> DataFrame:
    """Read one day from a table compacted on the ``by`` column, pruning other days' partitions."""
    midnight = (day - date(1970, 1, 1)).days * DAY
    start, end = (
        timestamp_seconds(lit(second)) for second in (midnight, midnight + DAY)
    )
    table = namespace.append_table(table_name)
    df = table.read_partitions(
        table.version(), _day_partition_column(by), [day.isoformat()]
    )
    return df.where((col(by) >= start) & (col(by) < end))


def files_per_day(df: DataFrame, by: str = ORDER_TIME) -> DataFrame:
    """Count ``rows`` and ``files`` per ``day``. ``df`` must be read directly from files."""
    return (
        df.groupBy(utc_day(by).alias("day"), "_metadata.file_path")
        .count()
        .groupBy("day")
        .agg(F.sum("count").alias("rows"), count("*").alias("files"))
    )


def _day_partition_column(by: str) -> str:
    return f"day_of_{by}"
