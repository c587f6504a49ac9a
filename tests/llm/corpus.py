"""Test data builders and comparison helpers. All text in this module is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.session import SHUFFLE_PARTITIONS

MANY_TASKS_CONF = {
    SHUFFLE_PARTITIONS: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "X\0",
    "two  Words",
    "ÉCOLE école \u00a0\u2003 İK \U0001f381\U0001f381",
    "y" * 5000,
    "la " * 3000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "length",
    "digest",
    "place",
    "row",
    "spans",
    "kept",
    "rows",
    "size",
    "a.b` c",
]

_SYLLABLES = "ka lo mi nu pe ra si to vu wa ze bé çi".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: DataFrame) -> bool:
    """Return whether the ``with_conflicting_columns`` columns are intact, with no extra columns."""
    actual = rows.toArrow()
    values = {
        value for name in CONFLICTING_COLUMNS for value in actual[name].to_pylist()
    }
    return actual.column_names == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and values == {"mine"}


def load_texts(data_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
    return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, using the first column as the sort key."""
    actual = actual_df.toArrow()
    key = expected.column_names[0]
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.sort_by(key).to_pylist() == expected.sort_by(key).to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
