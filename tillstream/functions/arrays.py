"""Array column expressions that Spark does not provide."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per reference."""
    return get(transform(F.array(value), func), 0)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an integer array with ``combine`` (sum by default).

    The stride doubles at each step, since appending one total at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind_once(values.cast("array<int>"), scan)
