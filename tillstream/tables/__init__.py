"""Parquet tables with atomic commits and exactly-once writes from ``foreachBatch``.

Spark's native Parquet tables lack ``MERGE``, expose partial writes, and duplicate replayed batches.
This package adds a directory layout that solves all three problems. Spark still does all reading,
writing and merging, and every table is registered in its catalog for SQL queries.
"""

from tillstream.tables.append import AppendTable
from tillstream.tables.keyed import DELETED, KeyedTable
from tillstream.tables.namespace import Namespace

__all__ = [
    "DELETED",
    "AppendTable",
    "KeyedTable",
    "Namespace",
]
