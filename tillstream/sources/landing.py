"""Readers for the landing folder, where the order system writes JSON Lines files.

A file is stored either *individually*, optionally compressed, or *packed*, as one ``(file_name,
landed_at, body)`` row of a Parquet file under ``_packed/``. Both forms yield the same lines,
regardless of file size. Each file holds only a few orders, so a large backlog should be landed
packed: listing and opening small files costs far more than parsing them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    row_number,
    split,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from tillstream.folders import Folder
from tillstream.session import create_tuned_session
from tillstream.tables.append import UNLIMITED_FILE_AGE_OPTIONS

PACKED_DIR = "_packed"
FILE_SCHEMA = "file_name string, landed_at timestamp, body string"

# Spark's default file open cost is 4 MB, which limits each task to 32 files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def stream_lines(
    landing: Folder, max_batch_bytes: int | None = None, subfolders: str = ""
) -> DataFrame:
    """Stream the lines of the landed files, reading each file once, oldest first.

    ``subfolders`` is a glob such as ``2025-03-0[89]``; individual files outside it are not listed.
    Pass each batch through ``with_read_order`` and then through ``with_line_numbers``.
    """
    options = {"recursiveFileLookup": True, **UNLIMITED_FILE_AGE_OPTIONS}
    if max_batch_bytes:
        options["maxBytesPerTrigger"] = max_batch_bytes
    spark = landing.spark
    packed_folder = (landing / PACKED_DIR).create()
    packed_df = spark.readStream.load(
        f"{packed_folder}/[^_.]*", "parquet", FILE_SCHEMA, **options
    )
    # A file source always reads its settings from the session that defined it.
    reader = create_tuned_session(spark, _SMALL_FILE_SETTINGS).readStream
    individual_df = reader.load(
        f"{landing}/{subfolders}", "text", lineSep="\n", **options
    ).select(
        _relative_file_name(landing),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_block_start").alias("block"),
        _strip_carriage_return(col("value")),
    )
    return _explode_packed_lines(packed_df).unionByName(
        individual_df, allowMissingColumns=True
    )


def with_read_order(batch_df: DataFrame) -> DataFrame:
    """Record the read order in a ``position`` column, then repartition the lines if needed."""
    return _repartition_if_needed(
        batch_df.withColumn("position", monotonically_increasing_id()), "position"
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines of each file and drop the blank ones.

    ``lines_df`` must be cached. ``line_no`` is 1-based and counts blank lines.
    """
    packed_df = lines_df.where("block IS NULL")
    individual_df = lines_df.where("block IS NOT NULL")
    max_block_start = individual_df.agg(F.max("block")).first()[0]
    if max_block_start is None:
        return packed_df
    block_keys = ["file_name", "block"]
    line_no = row_number().over(Window.partitionBy(*block_keys).orderBy("position"))
    if max_block_start:
        # Large files are read in blocks, so offset each block by the preceding blocks' line count.
        running_total = F.sum("count").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        offsets_df = (
            individual_df.groupBy(*block_keys)
            .count()
            .withColumn("before", running_total - col("count"))
        )
        individual_df = individual_df.join(
            offsets_df.where("before > 0"), block_keys, "left"
        )
        line_no += zeroifnull("before").cast("int")
    individual_df = individual_df.withColumn("line_no", line_no).where(_is_non_blank())
    return packed_df.union(individual_df.select(*packed_df.columns))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split ``FILE_SCHEMA`` rows into non-blank lines, numbered the same way as landed files."""
    return _repartition_if_needed(
        _explode_packed_lines(files_df), "file_name", "line_no"
    )


def list_landed_files(landing: Folder) -> DataFrame:
    """Return the ``file_name`` of every file in the landing folder, individual or packed."""
    reader = landing.spark.read
    packed_folder = (landing / PACKED_DIR).create()
    packed_df = reader.load(
        packed_folder.uri, "parquet", FILE_SCHEMA, recursiveFileLookup=True
    )
    individual_df = landing.spark.read.load(
        landing.uri, "binaryFile", recursiveFileLookup=True
    )
    return packed_df.select("file_name").union(
        individual_df.select(_relative_file_name(landing))
    )


def _explode_packed_lines(files_df: DataFrame) -> DataFrame:
    body = col("body")
    body_without_bom = substr(body, 1 + body.startswith("\ufeff").cast("int"))
    exploded_lines = posexplode(split(body_without_bom, "\n")).alias("offset", "line")
    line_no = (col("offset") + 1).alias("line_no")
    return (
        files_df.select("file_name", "landed_at", exploded_lines)
        .select("file_name", "landed_at", line_no, _strip_carriage_return(col("line")))
        .where(_is_non_blank())
    )


def _repartition_if_needed(lines_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition when there are few partitions, so one large file cannot bottleneck parsing.

    With many partitions, the shuffle is not worth its cost.
    """
    cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(*partition_cols)
        if lines_df.rdd.getNumPartitions() < 4 * cores
        else lines_df
    )


def _relative_file_name(landing: Folder) -> Column:
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(path, lit(len(landing.uri) + 2)).alias("file_name")


def _strip_carriage_return(line: Column) -> Column:
    stripped = left(line, length(line) - 1)
    return when(line.endswith("\r"), stripped).otherwise(line).alias("line")


def _is_non_blank() -> Column:
    return col("line").rlike(r"\S")
