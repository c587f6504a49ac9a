"""Folder operations on the Hadoop-compatible file system configured for the Spark session."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from functools import cache, cached_property
from pathlib import PurePath
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(
        self, spark: SparkSession, path: Location, parent: Folder | None = None
    ):
        """Resolve ``path``, relative to ``parent`` if given."""
        self.spark = spark
        if parent:
            self._fs = parent._fs
            self.uri = f"{parent.uri}/{path}"
        else:
            hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
            self._fs = hadoop_path.getFileSystem(
                spark.sparkContext._jsc.hadoopConfiguration()
            )
            self.uri = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, name, self)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def children(self) -> list[str]:
        """Return sorted entry names, excluding those Spark ignores (``_`` or ``.`` prefix)."""
        if not self.exists():
            return []
        # Format the listing as "{path,path}" in the JVM to avoid several Py4J calls per entry.
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = (entry[:-1] for entry in listing.split(f"{self.uri}/")[1:])
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str) -> bytes:
        with closing(self._fs.open((self / name)._path)) as stream:
            return self._java("org.apache.commons.io.IOUtils").toByteArray(stream)

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._fs.create((self / name)._path, False)) as stream:
            stream.write(content)

    def write_parquet(
        self, df: DataFrame, partition_by: str | None = None, short_lived: bool = False
    ) -> None:
        """Write ``df`` as Parquet to this folder, which must not exist yet.

        ``short_lived`` disables dictionary encoding, which accounts for a third of the write time.
        """
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if short_lived:
            writer = writer.option("parquet.enable.dictionary", "false")
        writer.parquet(self.uri, partitionBy=partition_by)

    def has_rows(self) -> bool:
        """Check whether ``write_parquet`` wrote any rows, without running a Spark job."""
        # Only a job's first task writes a file for an empty partition.
        names = self.children()
        if len(names) != 1:
            return bool(names)
        reader_class = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(self._fs.getConf(), (self / names[0])._path)
        ) as reader:
            return reader.getRecordCount() > 0

    def move_to(self, target: Folder) -> None:
        """Rename the folder atomically; fail if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        # If the target was created after the check above, Hadoop moves the folder *into* it.
        if (target / self.name).exists():
            raise FileExistsError(target.uri)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    def _java(self, class_name: str) -> Any:
        return _get_java_class(self.spark._jvm, class_name)


Location = str | PurePath | Folder
"""A path or URI accepted as a job argument."""


class StagingFolder(Folder):
    """A hidden folder for staging output before committing it with ``move_to``.

    When used as a context manager, it is deleted on exit unless it was committed.
    """

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"_draft-{uuid.uuid4().hex}", parent)

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)


@cache
def _get_java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)
