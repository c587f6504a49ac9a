"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000


def period_start(instant: Column | str, seconds: int, utc_offset: int = 0) -> Column:
    """Truncate ``instant`` to a ``seconds``-long period, aligned to UTC plus ``utc_offset``."""
    micros = unix_micros(instant)
    return timestamp_micros(
        micros
        - pmod(micros + utc_offset * _MICROS_PER_SECOND, seconds * _MICROS_PER_SECOND)
    )


def period_number(instant: Column | str, seconds: int) -> Column:
    """Return the number of complete ``seconds``-long periods from the epoch to ``instant``."""
    return floor(unix_seconds(instant) / seconds)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_hour_of_day(instant: Column | str) -> Column:
    return pmod(period_number(instant, HOUR), 24).cast("int")


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("long") * _MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND
