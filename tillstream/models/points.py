"""Compress training sets by aggregating identical feature vectors into weighted rows.

An iterative fit scans its input dozens of times. Quantized features have a limited number of
distinct values, so after one aggregation pass the cost of fitting is independent of the row count.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, rint

from tillstream.session import materialize


def quantize(value: Column, step: float) -> Column:
    """Round ``value`` to the nearest multiple of ``step``."""
    return rint(value / step) * step


def weighted_points(
    df: DataFrame, features: Sequence[Column], also: Sequence[str] = ()
) -> DataFrame:
    """Group by the ``features`` vector and the ``also`` columns, adding each group's ``count``."""
    counts_df = materialize(
        df.groupBy(array(*features).alias("features"), *also).count()
    )
    return counts_df.withColumn("features", array_to_vector("features"))
