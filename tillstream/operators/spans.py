"""Time ranges covered by a DataFrame, expressed as literals to allow predicate pushdown."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillstream.functions.times import HOUR, period_number, add_seconds

# Maximum number of ranges in a filter. Beyond this, the closest ranges are merged.
_MAX_TIME_RANGES = 32


def time_span(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> tuple[Column, Column]:
    """Return the min and max of ``time_col``, padded by a margin. Both are null for empty input."""
    bounds = df.agg(unix_micros(F.min(time_col)), unix_micros(F.max(time_col))).first()
    start, end = (timestamp_micros(lit(micros).cast("long")) for micros in bounds)
    return add_seconds(start, -margin_seconds), add_seconds(end, margin_seconds)


def overlaps_time_ranges(
    df: DataFrame, time_col: str, start_col: str, end_col: str, margin_seconds: int = 0
) -> Column:
    """Build a predicate for whether ``[start_col, end_col]`` overlaps a time range in ``df``.

    Ranges are the hourly min and max of ``time_col``, padded by the margin, so a single old row
    adds only its own hour to the scan.
    """
    micros = unix_micros(time_col)
    margin = margin_seconds * 1_000_000
    by_hour = df.where(micros.isNotNull()).groupBy(period_number(time_col, HOUR))
    # Safe to collect: at most one row per hour.
    hourly_ranges = sorted(
        by_hour.agg(F.min(micros) - margin, F.max(micros) + margin).collect()
    )
    if not hourly_ranges:
        return lit(False)
    _, starts, ends = zip(*hourly_ranges)
    gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    gap_bounds = (ts for end, start in gaps if start > end for ts in (end, start))
    bounds = [
        timestamp_micros(lit(ts)) for ts in sorted([starts[0], *gap_bounds, ends[-1]])
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return reduce(
        or_,
        ((col(end_col) >= start) & (col(start_col) <= end) for start, end in ranges),
    )
