"""A catalog database and the storage location of its tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.folders import Folder, Location
from tillstream.functions.names import to_sql_literal
from tillstream.tables.append import UNLIMITED_FILE_AGE_OPTIONS, AppendTable
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.versioned import Table, find_version

DEFAULT_COMMENT = (
    "Orders from the shop's landing folder, refined into live business tables."
)


class Namespace:
    """Resolves table names. Jobs take a namespace and the names of the tables they use.

    Dropping a namespace deletes no files. It writes a drop marker, so a recreated namespace
    starts in a new subdirectory.
    """

    def __init__(self, spark: SparkSession, name: str, location: Location):
        self.spark = spark
        self.name = _validate_name(name)
        self.root = Folder(spark, location)
        # Give the database its own empty directory so that DROP DATABASE deletes no table files.
        self._home = self.root / "_catalog"
        self._drops = self.root / "_dropped"
        self._tables: dict[tuple[str, tuple[str, ...]], Table] = {}
        self._file_patterns: dict[str, str] = {}
        self._set_up_no = len(self._drops.children())

    @property
    def location(self) -> Folder:
        """The current storage directory for tables, which changes after each drop."""
        return self.root / self._subfolder if self._set_up_no else self.root

    def place_of(self, name: str) -> str:
        """Return a relative path for a table, checkpoint or schema, never reused after a drop."""
        return f"{self._subfolder}/{name}" if self._set_up_no else name

    def create(self, comment: str = DEFAULT_COMMENT) -> Namespace:
        """Create the database if it does not exist and register the tables stored at its location.

        This also restores the tables in a new session that uses an in-memory catalog.
        """
        self._notice_drops()
        self.location.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} COMMENT {to_sql_literal(comment)} "
            f"LOCATION {to_sql_literal(self._home.uri)}"
        )
        for table in self.tables():
            table.register()
        return self

    def drop(self) -> None:
        """Drop the database and all its tables. Data files are left for the owner to clean up."""
        catalog = self.spark.catalog
        if catalog.databaseExists(self.name):
            database_uri = unquote(catalog.getDatabase(self.name).locationUri)
            if Folder(self.spark, database_uri).uri != self._home.uri:
                raise ValueError(
                    f"{self.name} is a database at {database_uri}, not this namespace"
                )
            self.spark.sql(f"DROP DATABASE {self.name} CASCADE")
        if self.location.exists():
            (self._drops / str(self._set_up_no)).create()
        self._notice_drops()

    def qualified(self, table_name: str) -> str:
        return f"{self.name}.{_validate_name(table_name)}"

    def exists(self, table_name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table_name))

    def append_table(self, name: str, comment: str = "") -> AppendTable:
        return self._table(name, (), comment)

    def keyed_table(
        self, name: str, keys: Sequence[str], comment: str = ""
    ) -> KeyedTable:
        if not keys:
            raise ValueError(f"{name} needs at least one key column")
        return self._table(name, tuple(keys), comment)

    def stored_table(self, name: str) -> Table | None:
        """Return the keyed or append-only table stored under ``name``, or None if there is none."""
        cached_tables = [
            table
            for (cached_name, _), table in self._tables.copy().items()
            if cached_name == name
        ]
        head = (
            cached_tables[0].head()
            if cached_tables
            else find_version(self.location / name)
        )
        return self._table(name, tuple(head.keys), "") if head else None

    def tables(self) -> list[Table]:
        """List the tables stored at this location."""
        return list(filter(None, map(self.stored_table, self.location.children())))

    def attach(
        self, name: str, path: Location, schema: StructType | None = None
    ) -> None:
        """Register a Parquet file or directory written by another process as an external table."""
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(source.uri)
        if source.is_file():
            # A streaming source cannot be a single file, but it can be a glob that matches one.
            self._file_patterns[name] = (
                f"{source.uri.removesuffix(source.name)}{{{source.name}}}"
            )
        self.spark.catalog.createTable(
            self.qualified(name),
            source.uri,
            "parquet",
            schema,
            recursiveFileLookup="true",
        )

    def read(self, name: str, since: int = 0) -> DataFrame:
        """Return a snapshot of a stored or external table, unaffected by later writes.

        For append-only tables, ``since`` selects only rows added in that version or later.
        """
        table = self.stored_table(name)
        if isinstance(table, AppendTable):
            return table.read(since=since)
        if since:
            raise ValueError(
                f"{name} is no stored append-only table, so it is only read whole"
            )
        if table:
            return table.read()
        # Refresh first, because Spark caches a table's file listing.
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def stream(self, name: str, since: int = 0) -> DataFrame:
        """Stream an external table, or an append-only table starting at version ``since``."""
        table = self.stored_table(name)
        if table and table.keys:
            raise ValueError(f"{name} is upserted, so it cannot be read as a stream")
        if table:
            return table.stream(since=since)
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if pattern := self._file_patterns.get(name):
            return reader.schema(self.spark.table(self.qualified(name)).schema).parquet(
                pattern
            )
        return reader.table(self.qualified(name))

    def edition(self, *names: str) -> int:
        """Return the highest edition among the given tables. It increases with every rebuild."""
        tables = filter(None, map(self.stored_table, names))
        return max((table.version().edition for table in tables), default=0)

    @property
    def _subfolder(self) -> str:
        return f"set-up-{self._set_up_no}"

    def _notice_drops(self) -> None:
        if (drop_count := len(self._drops.children())) != self._set_up_no:
            self._set_up_no = drop_count
            self._tables.clear()

    def _table(self, name: str, keys: tuple[str, ...], comment: str) -> Table:
        if (name, keys) not in self._tables:
            table_args = (self.qualified(name), self.root, self.place_of(name))
            self._tables[name, keys] = (
                KeyedTable(*table_args, keys) if keys else AppendTable(*table_args)
            )
        table = self._tables[name, keys]
        table.comment = table.comment or comment
        return table


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name
