"""Bronze layer: ingest every raw line of every landed file exactly once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.folders import Folder, Location
from tillstream.functions.names import quoted
from tillstream.schemas import BRONZE, TABLE_COMMENTS, TEXT_TYPES
from tillstream.session import cached
from tillstream.sources.landing import with_line_numbers, stream_lines, with_read_order
from tillstream.sources.parsing import (
    LINEAGE_SCHEMA,
    build_bronze_rows,
    detect_new_fields,
)
from tillstream.sources.schema_store import RESERVED_COLUMNS, SchemaStore
from tillstream.streaming.runner import StreamOptions, start_stream
from tillstream.tables import AppendTable, BatchTag, Namespace

# Allow JSON objects with duplicate keys to be parsed as variants.
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def create_bronze(
    namespace: Namespace,
    types: Mapping[str, str] = TEXT_TYPES,
    name: str = BRONZE,
    comment: str = TABLE_COMMENTS[BRONZE],
) -> AppendTable:
    """Create an empty Bronze table with the given column types if it does not exist."""
    table = namespace.append_table(name, comment)
    column_defs = [
        f"{quoted(column)} {column_type}" for column, column_type in types.items()
    ]
    table.create(", ".join([*column_defs, LINEAGE_SCHEMA]))
    return table


def start_bronze(
    namespace: Namespace,
    options: StreamOptions,
    landing: Location,
    schema_location: Location,
    target: str = BRONZE,
    declared: Mapping[str, str] = TEXT_TYPES,
    infer_types: bool = False,
    max_batch_bytes: int | None = None,
    subfolders: str = "",
) -> StreamingQuery:
    """Ingest each file in the ``landing`` folder into ``target`` exactly once.

    The initial schema comes from ``schema_location``, falling back to the existing table and
    then to ``declared``. A new field is added as a column in the batch where it first appears,
    as a string or, with ``infer_types``, with the type inferred from that batch. Ingestion never
    changes a column's type; values that cannot be cast are kept as text in ``_rescued``.

    A line that is not a JSON object produces a row of nulls, with the line in ``_corrupt_line``.
    If the producer writes to dated folders, select the recent ones with the ``subfolders`` glob.
    """
    spark = namespace.spark
    landing_folder = Folder(spark, landing)
    schema_store = SchemaStore(Folder(spark, schema_location))
    if head := namespace.append_table(target).head():
        data_fields = (
            field for field in head.schema if field.name not in RESERVED_COLUMNS
        )
        declared = {field.name: field.dataType.simpleString() for field in data_fields}
    known_fields = schema_store.declare(declared)
    bronze_table = create_bronze(
        namespace, {field.column: field.type for field in known_fields}, target
    )

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        with cached(with_read_order(batch_df)) as lines_df:
            known_names = [field.name for field in schema_store.fields()]
            fields = schema_store.extend(
                detect_new_fields(lines_df, known_names, infer_types)
            )
            bronze_table.write(
                build_bronze_rows(with_line_numbers(lines_df), fields), tag
            )

    source_df = stream_lines(landing_folder, max_batch_bytes, subfolders)
    return start_stream(
        source_df,
        bronze_table,
        options,
        write_batch,
        "append",
        _ALLOW_DUPLICATE_KEYS_SETTINGS,
        starts_over=False,
    )


def get_corrupt_lines(bronze_df: DataFrame) -> DataFrame:
    """Return the lines that are not valid JSON objects, with their file name and line number."""
    return bronze_df.where(col("_corrupt_line").isNotNull()).select(
        col("_source_file").alias("file_name"),
        col("_line_no").alias("line_no"),
        col("_corrupt_line").alias("raw_line"),
    )
