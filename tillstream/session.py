"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstream.folders import StagingFolder, Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single pipeline run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column costs more than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streaming checkpoints on a mounted file system.
MOUNTED_CHECKPOINT_SETTINGS = {
    # On these file systems, the default manager spawns a process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes its own checksums on these file systems.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "passing_scratch", default=None
)


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a UTC session with the recommended settings, for jobs that own their application."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map=_APPLICATION_SETTINGS | dict(settings or {})
    ).getOrCreate()
    for key, value in _filter_unset_settings(
        spark, recommended_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return performance-only settings. These never override a value set by the user."""
    cores = spark.sparkContext.defaultParallelism
    settings = {
        # Unlike the legacy INT96 encoding, this has min/max statistics, so time filters skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # As fast as the default (snappy), with files that are a third smaller.
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        # Spark otherwise starts one listing task per landed file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
        # An isolated stream gets its own class loader and recompiles all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Lets Spark coalesce the partitions of a small cached batch, producing fewer files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # A batch is cached for seconds and read twice, so compression is not worth the cost.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        # The JVM does not JIT-compile larger methods, so have Spark split up wide stages.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if _is_local(spark):
        # This permanently sets the number of state store partitions, which AQE cannot coalesce.
        settings[SHUFFLE_PARTITIONS] = str(cores)
        settings |= MOUNTED_CHECKPOINT_SETTINGS
    return settings


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_recommended_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Temporarily apply the recommended settings and ``extra_settings`` where not already set."""
    return overridden(
        spark,
        _filter_unset_settings(
            spark, recommended_settings(spark) | dict(extra_settings or {})
        ),
    )


def create_tuned_session(
    spark: SparkSession, extra_settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that permanently uses the settings ``use_recommended_settings`` applies."""
    new_session = spark.newSession()
    merged_settings = (
        recommended_settings(spark) | dict(extra_settings) | spark.conf.getAll
    )
    for key, value in merged_settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    root = _scoped_scratch_folder.get() or _scratch_root(spark)
    return Folder(spark, f"{root}/{prefix}_{uuid.uuid4().hex[:12]}")


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Store data materialized in this context in a temporary folder that is discarded on exit."""
    with StagingFolder(Folder(spark, _scratch_root(spark))) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into shared scratch storage, so the result survives executor loss."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    folder.write_parquet(rows, short_lived=True)
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root and not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
        )
    return root or _local_scratch_root()


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillstream-")
