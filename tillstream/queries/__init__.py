"""Entry points for running every job and report against a directory of recorded data.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the
Parquet tables named in ``recorded``. Queries that run streams or write tables do so in a sandbox
under ``spark.checkpoint.dir``, so they can backtest a change without touching production tables.

Each ``*_sql`` module provides the DuckDB SQL equivalent of its sibling module, for cross-checking.
"""
