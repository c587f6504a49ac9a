"""Persist the landing folder's schema between runs and evolve it as new fields appear."""

from __future__ import annotations

from collections.abc import Collection, Container, Mapping
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from tillstream.folders import StagingFolder, Folder
from tillstream.schemas import ORDER_FIELDS

# Columns added by the pipeline. JSON fields must not be mapped to these names.
RESERVED_COLUMNS = (
    "_ingest_ts",
    "_source_file",
    "_landed_at",
    "_line_no",
    "_rescued",
    "_corrupt_line",
    "_reject_reasons",
    "day_of_order_timestamp",
    "day_of__ingest_ts",
    "_metadata",
)

# Nested values are stored as variants, so changes to their inner fields need no schema change.
_COLUMN_TYPES = {"struct": "variant", "array": "variant"}


@dataclass(frozen=True)
class Field:
    """A top-level JSON field and the Bronze column it maps to."""

    name: str
    column: str
    type: str
    schema_version: int
    first_seen_micros: int | None = None

    @property
    def column_type(self) -> str:
        return _COLUMN_TYPES.get(self.type, self.type)


class SchemaStore:
    """Stores numbered schema versions in a folder. Version 0 holds the declared fields.

    Fields are never removed, and keep their initial type unless they are widened.
    """

    def __init__(self, location: Folder):
        self.location = location

    def versions(self) -> list[int]:
        return [int(name) for name in self.location.children()]

    def fields(self, version: int | None = None) -> list[Field]:
        """Return the fields of a schema version, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return []
        return [
            Field(**field) for field in self._folder(version).read_json("fields.json")
        ]

    def declare(self, field_types: Mapping[str, str]) -> list[Field]:
        """Initialize the schema from ``field_types``, unless one is already stored."""
        if not self.versions():
            self._save(
                0, [Field(name, name, type_, 0) for name, type_ in field_types.items()]
            )
        return self.fields()

    def extend(self, detected_df: DataFrame) -> list[Field]:
        """Add any new fields from ``detected_df`` (field_name, inferred_type, first_seen)."""
        fields = self.fields()
        version = max(self.versions(), default=0) + 1
        new_fields = (
            detected_df.where(~col("field_name").isin([field.name for field in fields]))
            .orderBy("first_seen", "field_name")
            .select("field_name", "inferred_type", unix_micros("first_seen"))
            .collect()
        )
        used_names = {
            name.casefold()
            for name in (*RESERVED_COLUMNS, *(f.column for f in fields), "")
        }
        for name, inferred_type, first_seen in new_fields:
            column = _unique_column_name(name, used_names)
            used_names.add(column.casefold())
            fields.append(Field(name, column, inferred_type, version, first_seen))
        if new_fields:
            self._save(version, fields)
        return fields

    def widen(self, names: Collection[str]) -> list[Field]:
        """Widen the named fields to string, which accepts any value, and return them."""
        fields = self.fields()
        widened = [replace(f, type="string") if f.name in names else f for f in fields]
        if widened != fields:
            self._save(max(self.versions()) + 1, widened)
        return [field for field in widened if field.name in names]

    def _folder(self, version: int) -> Folder:
        return self.location / f"{version:06d}"

    def _save(self, version: int, fields: list[Field]) -> None:
        with StagingFolder(self.location) as staging:
            staging.write_json("fields.json", [asdict(field) for field in fields])
            staging.move_to(self._folder(version))


def _unique_column_name(name: str, used_names: Container[str]) -> str:
    """Return ``name``, adding a numeric suffix on a collision (case-insensitive, as in Spark).

    The column names of the order fields are reserved even before those fields appear.
    """
    collides_with_order_field = (
        name.casefold() in ORDER_FIELDS and name not in ORDER_FIELDS
    )
    candidates = (
        name if n == 1 else f"{name}_{n}" for n in count(1 + collides_with_order_field)
    )
    return next(
        candidate for candidate in candidates if candidate.casefold() not in used_names
    )
