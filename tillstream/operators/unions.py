"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def with_placeholder_rows(
    df: DataFrame, key: str, values: Iterable[object]
) -> DataFrame:
    """Add an otherwise null row for each of ``values``, so grouping by ``key`` includes them all."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        [df, single_row_df.select(explode(lit(list(values))).alias(key))]
    )
