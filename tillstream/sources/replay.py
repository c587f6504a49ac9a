"""Replay recorded rows and files to a stream in their original arrival order."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros

from tillstream.folders import StagingFolder, Folder
from tillstream.functions.times import DAY, period_number
from tillstream.sources.landing import PACKED_DIR, list_landed_files

_PORTABLE_FILE_NAME = r"\A[A-Za-z0-9][\w.-]{0,200}\.json(\.gz)?\z"


def daily_delivery_number(timestamp_col: str) -> Column:
    """Assign one delivery per UTC day, numbered by days since the epoch."""
    return period_number(timestamp_col, DAY)


def interval_delivery_number(
    df: DataFrame, timestamp_col: str, num_intervals: int
) -> Column:
    """Assign deliveries by splitting the time range of ``df`` into equal-width intervals."""
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return lit(0)
    return floor(
        (micros - min_micros) / ((max_micros - min_micros) // num_intervals + 1)
    )


def replay_deliveries(df: DataFrame, target_folder: Folder) -> Iterator[int]:
    """Partition ``df`` by ``delivery`` and move one partition to ``target_folder`` per iteration.

    A single job writes all partitions without a shuffle, so each delivery is just a rename.
    """
    with StagingFolder(target_folder) as staging:
        staging.write_parquet(df, partition_by="delivery", short_lived=True)
        for delivery in sorted(
            int(name.partition("=")[2]) for name in staging.children()
        ):
            (staging / f"delivery={delivery}").move_to(
                target_folder / f"delivery-{delivery}"
            )
            yield delivery


def land_files(files_df: DataFrame, landing: Folder, packed: bool = False) -> None:
    """Write recorded files to ``landing``, individually like the order system, or ``packed``.

    File names must be unique. In both forms, existing names are skipped and ``landed_at`` is
    preserved. Individual files store it as their modification time, which Spark reads with
    millisecond precision and which can only be set on a mounted file system. Files whose names
    a file system or Spark would not accept as JSON file names are always packed.
    """
    if landing.children() or (landing / PACKED_DIR).children():
        files_df = files_df.join(list_landed_files(landing), "file_name", "left_anti")
    is_individual = lit(not packed) & col("file_name").rlike(_PORTABLE_FILE_NAME)
    if not packed:
        _write_individual_files(files_df.where(is_individual), landing.create())
    land_packed_files(files_df.where(~is_individual), landing)


def land_packed_files(files_df: DataFrame, landing: Folder) -> None:
    """Atomically write files in packed form. Their names must not already exist in ``landing``."""
    packed_folder = landing / PACKED_DIR
    with StagingFolder(packed_folder) as staging:
        staging.write_parquet(files_df.select("file_name", "landed_at", "body"))
        staging.move_to(packed_folder / uuid.uuid4().hex)


def _write_individual_files(files_df: DataFrame, landing: Folder) -> None:
    """Write the files from the executors using Arrow, staging each under a hidden name first."""
    scheme, authority, directory = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", landing.uri
    ).groups()
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        folder = base_path.rstrip("/") + directory
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        for batch in batches:
            names, bodies, timestamps = batch.columns
            for name, body, micros in zip(
                names.to_pylist(), bodies, timestamps.to_pylist()
            ):
                if not file_system.get_file_info(f"{folder}/{name}").is_file:
                    compression = "gzip" if name.endswith(".gz") else None
                    with file_system.open_output_stream(temp_path, compression) as file:
                        file.write(body.as_buffer())
                    if isinstance(file_system, LocalFileSystem):
                        os.utime(temp_path, ns=(1000 * micros, 1000 * micros))
                    file_system.move(temp_path, f"{folder}/{name}")
            yield batch.select(["file_name"])

    payload_df = files_df.select(
        "file_name", "body", unix_micros("landed_at").alias("micros")
    )
    # Per-file overhead dominates, so use every core even for a few megabytes of data.
    repartitioned_df = payload_df.repartition(
        landing.spark.sparkContext.defaultParallelism, "file_name"
    )
    repartitioned_df.mapInArrow(write_files, "file_name string").write.format(
        "noop"
    ).mode("append").save()
