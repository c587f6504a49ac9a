"""A sum of doubles that supports retractions.

Subtracting from a double total accumulates rounding error and cannot recover from NaN, infinity or
an extremely large amount. The sum is therefore stored as components that are accumulated and
retracted independently.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from tillstream.functions.casts import is_finite

PART_TYPES = {
    "amounts": "bigint",
    "exact_sum": "decimal(38,10)",
    "outsized_amounts": "bigint",
    "outsized_sum": "double",
    "positive_infinities": "bigint",
    "negative_infinities": "bigint",
}

# Amounts below this are summed exactly; 10^13 of them fit in the decimal without overflow.
_OVERFLOW_THRESHOLD = 1e15
_INFINITY = float("inf")


def part_deltas(amount: Column, sign: Column) -> dict[str, Column]:
    """Return per-component deltas that add (``sign`` 1) or retract (``sign`` -1) ``amount``."""
    is_oversized = is_finite(amount) & (F.abs(amount) >= _OVERFLOW_THRESHOLD)

    def count_delta(condition: Column) -> Column:
        return when(condition, sign).otherwise(0)

    # Count NaN as both +inf and -inf, since their sum is NaN.
    deltas = {
        "amounts": count_delta(amount.isNotNull()),
        "exact_sum": when(F.abs(amount) < _OVERFLOW_THRESHOLD, sign * amount).otherwise(
            0
        ),
        "outsized_amounts": count_delta(is_oversized),
        "outsized_sum": when(is_oversized, sign * amount).otherwise(0),
        "positive_infinities": count_delta(isnan(amount) | (amount == _INFINITY)),
        "negative_infinities": count_delta(isnan(amount) | (amount == -_INFINITY)),
    }
    return {name: delta.cast(PART_TYPES[name]) for name, delta in deltas.items()}


def total() -> Column:
    """Combine the component columns into the total, or null if no amounts remain."""

    def value_or_zero(count_col: str, value: Column | float) -> Column:
        return when(col(count_col) > 0, value).otherwise(0.0)

    return when(
        col("amounts") > 0,
        col("exact_sum").cast("double")
        + value_or_zero("outsized_amounts", col("outsized_sum"))
        + value_or_zero("positive_infinities", _INFINITY)
        + value_or_zero("negative_infinities", -_INFINITY),
    )
