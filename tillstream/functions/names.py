"""SQL quoting helpers. Column names come from source JSON and may contain any character."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating dots as literal characters."""
    return col(quoted(name))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that avoids collisions with existing columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"
