"""Run this package's NumPy code on executors, whether or not the package is installed there."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstream.llm.frames import with_struct_fields
from tillstream.session import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Executors hold several off-heap copies of each batch, so stay below Spark's 64 MB default.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's sources to the executors, once per application."""
    with _ship_lock:
        # A library imported from an archive was already distributed with --py-files.
        if spark.sparkContext in _shipped_contexts or not _LIBRARY.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_LIBRARY.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_LIBRARY.parent)), source.read_bytes()
                )
        folder = create_scratch_folder(spark, _LIBRARY.name)
        folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{folder.name}.zip")
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _prepare_session(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., pa.StructArray], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from Arrow arrays of ``inputs``.

    The other columns never leave the JVM.
    """
    _prepare_session(df.sparkSession)

    def compute(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_memory()
        return result

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    return with_struct_fields(
        df, arrow_udf(compute, schema).asNondeterministic()(*inputs)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and set the Arrow batch size limit unless it is already configured.

    The limit stays set on the session because results are evaluated lazily.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain each pool's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
