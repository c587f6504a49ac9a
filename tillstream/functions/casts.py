"""Strict parsers for numbers and timestamps in raw order data.

Invalid input becomes null. Spark's casts are too permissive on their own: they accept
``NaN``, ``1d`` and ``0x1p3`` as numbers and ``2025`` or ``10:15`` as timestamps, and they interpret
timestamps without an offset in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, rpad, substr, trim, when

_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

_DATE = r"\d\d\d\d-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r"(?::\d\d(?:\.\d++)?+)"
_OFFSET = r"(?:Z|[+-]\d\d(?::?+\d\d)?+)"
_FULL_TIMESTAMP = rf"\A{_DATE}{_MINUTES}{_SECONDS}{_OFFSET}\z"
_ANY_TIMESTAMP = rf"\A *+{_DATE}(?:{_MINUTES}{_SECONDS}?+{_OFFSET}?+)?+ *+\z"
_MINUTE_PREFIX_LENGTH = len("2000-01-01T00:00")


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def read_amount(raw: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a finite double."""
    text = raw.cast("string")
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_NUMBER), number)


def read_quantity(raw: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, truncating any fractional part."""
    text = raw.cast("string")
    return when(text.rlike(_NUMBER), text.try_cast("double").try_cast("int"))


def read_instant(raw: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset."""
    text = raw.cast("string")
    normalized = when(text.rlike(_FULL_TIMESTAMP), text).when(
        text.rlike(_ANY_TIMESTAMP), _fill_timestamp_defaults(text)
    )
    return normalized.try_cast("timestamp")


def _fill_timestamp_defaults(text: Column) -> Column:
    """Fill missing timestamp components with their defaults: midnight, zero seconds and UTC."""
    suffix = substr(trim(text), lit(_MINUTE_PREFIX_LENGTH + 1))
    return concat(
        rpad(trim(text), _MINUTE_PREFIX_LENGTH, "T00:00"),
        regexp_replace(
            regexp_replace(suffix, r"\A(?!:)", ":00"), r"\A[^Z+-]++\z", "$0Z"
        ),
    )
