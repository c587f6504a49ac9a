"""Append-only tables with additive schema evolution and streaming reads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillstream.folders import Folder
from tillstream.tables.versioned import (
    COMPACTED,
    NEW_ROWS,
    PARTLY_COMPACTED,
    BatchTag,
    Table,
    Version,
    from_number,
)

# Spark's file source silently skips files a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Select each partition's latest folder from ``listed``, unless a full rewrite has superseded it.
_CURRENT_PARTITIONS_SQL = rf"""
    SELECT explode(filter(folders, folder -> folder > replaced_by)) FROM (
        SELECT collect_list(folder) AS folders, max(whole_generation) AS replaced_by FROM (
            SELECT max(regexp_extract(path, r'/(\d+-\d+/[^/]+/[^/]+=[^/]+)/[^/]+$')) AS folder,
                max(regexp_extract(path, r'/(\d+-(\d+))/\2\.({NEW_ROWS}|{COMPACTED})/'))
                    AS whole_generation
            FROM listed GROUP BY regexp_extract(path, '/([^/]+=[^/]+)/[^/]+$')))"""


class AppendTable(Table):
    """An append-only table."""

    def write(self, df: DataFrame, tag: BatchTag | None = None) -> Version | None:
        """Append ``df``. New columns are added to the schema and read as null for existing rows."""
        head = self.head()
        is_new_edition = head is None or (
            tag is not None and tag.edition > head.edition
        )
        existing_schema = StructType() if is_new_edition else head.schema
        return self._commit(df, head, self._widened(existing_schema, df.schema), tag)

    def read(self, number: int | None = None, since: int = 0) -> DataFrame:
        """Read a table version. With ``since``, return only rows appended from that version on."""
        version = self.version(number)
        paths = self._appended(since, version) if since else self._paths(version)
        return self._scan(paths, version.schema)

    def rows_added_by(self, version: Version) -> DataFrame:
        return self._scan(
            [f"{self.location}/{version.generation}/{version.name}"], version.schema
        )

    def stream(self, schema: StructType | None = None, since: int = 0) -> DataFrame:
        """Stream each appended row once, in whole versions, skipping compaction output.

        Versions before ``since`` are not read. Given a ``schema``, the stream can be started
        before the table exists.
        """
        head = self.head()
        generation_glob = f"{self.location}/{head.edition if head else 0:04d}-*"
        reader = self.spark.readStream.schema(schema or self.version().schema)
        return reader.parquet(
            f"{generation_glob}/{from_number(since)}.{NEW_ROWS}",
            recursiveFileLookup=True,
        )

    def rewrite(
        self,
        version: Version,
        df: DataFrame,
        partition_by: str,
        spared: dict[str, int] | None = None,
    ) -> Version:
        """Rewrite ``df``, the rows of the latest ``version``, partitioned by ``partition_by``.

        If ``df`` comes from ``read_partitions``, pass the ``other_partitions`` as ``spared``.
        """
        kind = PARTLY_COMPACTED if spared else COMPACTED
        return self._commit(
            df, version, version.schema, None, kind, partition_by, spared
        )

    def overwrite(self, df: DataFrame) -> Version:
        """Replace all rows. Use only on tables that are not streaming sources."""
        return self._commit(df, self.head(), df.schema, kind=COMPACTED)

    def read_partitions(
        self, version: Version, column: str, values: Collection[str]
    ) -> DataFrame:
        """Read ``version``, pruning to ``values`` wherever it is partitioned by ``column``."""
        paths = self._paths(version)
        if folders := self._partitions(version, column):
            selected = (
                f"{self.location}/{folders[value]}"
                for value in values
                if value in folders
            )
            paths[: len(version.carried) + 1] = selected
        return self._scan(paths, version.schema)

    def other_partitions(
        self, version: Version, column: str, values: Collection[str]
    ) -> dict[str, int]:
        """Return the size in bytes of each partition folder pruned by ``read_partitions``."""
        return {
            folder: version.carried.get(folder) or (self.location / folder).size()
            for value, folder in self._partitions(version, column).items()
            if value not in values
        }

    def superseded_folders(self) -> list[str]:
        """List superseded folders, excluding the current edition's appends, which streams need."""
        version, folders = self.version(), []
        for generation in self.location.children():
            if generation < f"{version.edition:04d}-":
                folders.append(generation)
            elif generation < version.generation:
                for version_folder in self._below(generation):
                    if version_folder.endswith((COMPACTED, PARTLY_COMPACTED)):
                        children = self._below(version_folder)
                        unreferenced = [
                            child for child in children if child not in version.carried
                        ]
                        folders += (
                            [version_folder]
                            if unreferenced == children
                            else unreferenced
                        )
        return [f"{self.location}/{folder}" for folder in folders]

    def _appended(self, since: int, version: Version) -> list[str]:
        """List the folders appended from ``since`` through ``version``, within its edition."""
        return [
            f"{self.location}/{generation}/{name}"
            for generation in self.location.children()
            if generation.startswith(f"{version.edition:04d}-")
            for name in (self.location / generation).children()
            if name.endswith(NEW_ROWS)
            and since <= int(name.partition(".")[0]) <= version.number
        ]

    def _partitions(self, version: Version, column: str) -> dict[str, str]:
        folders = (
            *version.carried,
            *self._below(f"{version.generation}/{version.first_name}"),
        )
        return {
            folder.rpartition("=")[2]: folder
            for folder in folders
            if f"/{column}=" in folder
        }

    def _below(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in (self.location / folder).children()]

    def _widened(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        types = {field.name: field.dataType for field in existing_schema}
        for field in incoming_schema.toNullable():
            if types.setdefault(field.name, field.dataType) != field.dataType:
                raise TypeError(
                    f"{self.name}.{field.name} is {types[field.name].simpleString()}, "
                    f"not {field.dataType.simpleString()}"
                )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def _view(self, version: Version) -> str:
        patterns = (*version.carried, f"*-{from_number(version.first)}")
        folder = (
            "substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3)"
        )
        # Both predicates share one file listing, so they stay consistent while a rewrite commits.
        return (
            f"WITH listed AS (SELECT path FROM {self._files_sql(*patterns, reader='binaryFile')}) "
            f"SELECT * FROM {self._files_sql(*patterns, options=', mergeSchema = true')} "
            f"WHERE {self._in_newest_sql('listed', len(version.generation))} "
            f"OR {folder} IN ({_CURRENT_PARTITIONS_SQL})"
        )
