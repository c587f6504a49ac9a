"""Keyed upserts on plain Parquet: update matching keys and insert new ones.

An upsert writes only the rows in its batch, so its cost is independent of the table size.
Reads return the latest row per key (merge-on-read). Compaction is size-tiered: every few upserts,
the deltas are merged, and older parts are included only if they are not much larger. Each part is
therefore more than twice the size of the next, and a table of any size has a few dozen at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructField, StructType

from tillstream.folders import Folder
from tillstream.functions.names import column, quoted
from tillstream.operators.joins import join_on_keys, prefilter_by_keys
from tillstream.tables.versioned import (
    COMPACTED,
    BatchTag,
    Table,
    Version,
    empty_frame,
    from_number,
)

DELETED = "_deleted"
_VERSION = "_version"

MERGE_AFTER_UPSERTS = 16
# Up to this size, skipping a part costs more than reading it. Affects query plans, not results.
SMALL_BYTES = 8 << 20

# Maximum number of keys in a lookup's IN filter, which lets Parquet skip non-matching row groups.
_MAX_IN_LIST_KEYS = 500
_IN_LIST_TYPES = ("string", "int", "bigint")


class KeyedTable(Table):
    """A table with one row per key, using null-safe key equality."""

    def __init__(
        self,
        name: str,
        root: Folder,
        relative_path: str,
        keys: Sequence[str],
        comment: str = "",
    ):
        super().__init__(name, root, relative_path, comment)
        self.keys = tuple(keys)

    def create(self, schema: StructType | str) -> None:
        if self.head() is None:
            empty_df = empty_frame(self.spark, schema)
            self._commit(
                _with_change_metadata(empty_df, 0),
                None,
                empty_df.schema,
                kind=COMPACTED,
            )

    def write(self, df: DataFrame, tag: BatchTag | None = None) -> Version | None:
        """Upsert ``df``, which must have unique keys. The first write creates the table.

        A row whose optional ``_deleted`` column is true is a tombstone and deletes its key.
        """
        head = self.head()
        schema = StructType(
            [StructField(f.name, f.dataType) for f in df.drop(DELETED).schema]
        )
        if head and (tag is None or tag.edition == head.edition):
            self._check_fit(head, schema)
            schema = head.schema
        version = self._commit(
            _with_change_metadata(df, head.number + 1 if head else 0), head, schema, tag
        )
        if version and version.number - version.first >= MERGE_AFTER_UPSERTS:
            self._merge(version, _get_parts_to_retain(version))
        return version

    def read(self, version_number: int | None = None) -> DataFrame:
        version = self.version(version_number)
        (base_path, *delta_paths), schema = self._paths(version), _stored_schema(
            version
        )
        if not delta_paths:
            return _drop_tombstones(self._scan([base_path], schema))
        if _should_compact_base(version):
            return _drop_tombstones(
                self._newest(self._scan([base_path, *delta_paths], schema))
            )
        # If the changes are small enough to broadcast, the anti join avoids shuffling the base.
        changes_df = self._scan(delta_paths, schema)
        unchanged_df = join_on_keys(
            self._scan([base_path], schema), changes_df, self.keys, "left_anti"
        )
        return _drop_tombstones(unchanged_df.unionByName(self._newest(changes_df)))

    def lookup(self, keys_df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all of the key columns.

        ``predicate`` is pushed down to the file scan. If it is true for one version of a row, it
        must also be true for all later versions. Any predicate on key columns satisfies this.
        """
        version = self.version()
        df = self._scan(self._paths(version), _stored_schema(version))
        if predicate is not None:
            df = df.where(predicate)
        if version.size > SMALL_BYTES:
            keys_df = keys_df.to(
                StructType([version.schema[name] for name in keys_df.columns])
            )
            df = prefilter_by_keys(df.where(self._leading_key_in(keys_df)), keys_df)
        matched_df = join_on_keys(df, keys_df.distinct(), keys_df.columns, "left_semi")
        return _drop_tombstones(self._newest(matched_df))

    def compact(self) -> Version:
        """Compact the whole table into one part, sorted by key so lookups can skip files."""
        return self._merge(self.version(), {})

    def _merge(self, head: Version, retained_parts: dict[str, int]) -> Version:
        """Merge all parts into one, except the oldest (``retained_parts``), which are not read."""
        if retained_parts:
            # Keep tombstones, because the retained parts still contain the deleted keys.
            merged_df = self._newest(
                self._scan(
                    self._paths(head)[len(retained_parts) :], _stored_schema(head)
                )
            )
        else:
            merged_df = _with_change_metadata(self.read(head.number), head.number + 1)
        sorted_df = merged_df.orderBy(*map(column, self.keys))
        return self._commit(
            sorted_df, head, head.schema, kind=COMPACTED, carried=retained_parts
        )

    def _leading_key_in(self, keys_df: DataFrame) -> Column:
        key = column(self.keys[0])
        if dict(keys_df.dtypes).get(self.keys[0]) in _IN_LIST_TYPES:
            values = keys_df.select(key).dropna().distinct().take(_MAX_IN_LIST_KEYS + 1)
            if len(values) <= _MAX_IN_LIST_KEYS:
                return key.isin([value for (value,) in values]) | key.isNull()
        return lit(True)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        # Each key has at most one row per version, so no window partition is too large for a task.
        latest_first = Window.partitionBy(*map(column, self.keys)).orderBy(
            desc(_VERSION)
        )
        ranked_df = changes_df.withColumn("_age", row_number().over(latest_first))
        return ranked_df.where(col("_age") == 1).drop("_age")

    def _check_fit(self, head: Version, incoming_schema: StructType) -> None:
        if {f.simpleString() for f in incoming_schema} != {
            f.simpleString() for f in head.schema
        }:
            raise TypeError(
                f"{self.name} holds {head.schema.simpleString()}, not {incoming_schema.simpleString()}"
            )

    def _view(self, version: Version) -> str:
        generation_glob = f"*-{from_number(version.first)}"
        columns_sql, keys_sql = (
            ", ".join(map(quoted, names)) for names in (version.schema.names, self.keys)
        )
        file_listing_sql = self._files_sql(generation_glob, reader="binaryFile")
        edition_filter = self._in_newest_sql(
            file_listing_sql, version.generation.index("-") + 1
        )

        def build_scan_sql(*patterns: str) -> str:
            return (
                f"(SELECT * FROM {self._files_sql(*patterns)} WHERE {edition_filter})"
            )

        def build_latest_rows_sql(*patterns: str) -> str:
            row_number_sql = f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY {_VERSION} DESC) AS _age"
            ranked_sql = f"SELECT *, {row_number_sql} FROM {build_scan_sql(*patterns)}"
            return f"SELECT {columns_sql} FROM ({ranked_sql}) WHERE _age = 1 AND {DELETED} IS NOT TRUE"

        (base_path, base_bytes), *newer_parts = _get_compacted_parts(version).items()
        if not SMALL_BYTES < base_bytes < version.size:
            return build_latest_rows_sql(*version.carried, generation_glob)
        delta_patterns = (
            *dict(newer_parts),
            f"{generation_glob}/{from_number(version.first + 1)}.*",
        )
        join_condition = " AND ".join(
            f"base.{key} <=> changes.{key}" for key in map(quoted, self.keys)
        )
        return (
            f"SELECT {columns_sql} FROM {build_scan_sql(base_path)} AS base "
            f"LEFT ANTI JOIN {build_scan_sql(*delta_patterns)} AS changes ON {join_condition} "
            f"WHERE {DELETED} IS NOT TRUE UNION ALL {build_latest_rows_sql(*delta_patterns)}"
        )


def _with_change_metadata(df: DataFrame, version_number: int) -> DataFrame:
    is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
    return df.withColumns(
        {DELETED: is_deleted, _VERSION: lit(version_number).cast("long")}
    )


def _stored_schema(version: Version) -> StructType:
    return version.schema.add(DELETED, "boolean").add(_VERSION, "long")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"{DELETED} IS NOT TRUE").drop(DELETED, _VERSION)


def _get_compacted_parts(version: Version) -> dict[str, int]:
    """Return the parts this generation's deltas apply to, oldest first, with sizes in bytes."""
    return version.carried | {
        f"{version.generation}/{version.first_name}": version.first_bytes
    }


def _should_compact_base(version: Version) -> bool:
    base_bytes = next(iter(_get_compacted_parts(version).values()))
    return 2 * (version.size - base_bytes) >= base_bytes


def _get_parts_to_retain(version: Version) -> dict[str, int]:
    parts = _get_compacted_parts(version)
    merged_bytes = version.later_bytes
    while parts and next(reversed(parts.values())) <= max(
        2 * merged_bytes, SMALL_BYTES
    ):
        merged_bytes += parts.popitem()[1]
    return parts
