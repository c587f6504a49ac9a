"""DuckDB SQL equivalents of the queries in ``queries.gold``."""

from tillstream.queries.common_sql import WINDOW_START


def _window_revenue_sql(orders_table: str) -> str:
    return f"""
    SELECT {WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
           category, sum(total_amount) AS revenue, count(*) AS order_count
    FROM {orders_table} GROUP BY ALL
    """


def _order_lateness_sql(run_expr: str) -> str:
    """Build CTEs for order lateness: prior runs' max event time minus window end (microseconds)."""
    return f"""
    runs AS (
        SELECT {run_expr} AS run, max(max(order_timestamp)) OVER (
            ORDER BY {run_expr} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen_before
        FROM clean_orders GROUP BY {run_expr}
    ),
    timed AS (
        SELECT *, epoch_us(seen_before) - epoch_us({WINDOW_START}) - 300000000 AS overdue
        FROM clean_orders JOIN runs ON {run_expr} = run
    )
    """


_DAILY_RUNS = f"""
{_order_lateness_sql("_ingest_ts::DATE")},
in_time AS (SELECT * FROM timed WHERE overdue IS NULL OR overdue < 600000000)
"""

REVENUE_WINDOWS = _window_revenue_sql("clean_orders")

REGION_TOTALS = """
SELECT region, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM clean_orders GROUP BY ALL
"""

PRODUCT_TOTALS = """
SELECT product_name, category, sum(total_amount) AS total_revenue,
       sum(quantity)::BIGINT AS total_units_sold
FROM clean_orders GROUP BY ALL
"""

REVENUE_WITHOUT_LATE_ORDERS = f"WITH {_DAILY_RUNS} {_window_revenue_sql('in_time')}"

CLOSED_WINDOWS = f"""
SELECT * FROM ({REVENUE_WINDOWS})
WHERE window_end <= (SELECT max(order_timestamp) - INTERVAL 10 MINUTE FROM clean_orders)
"""

PRODUCT_UPDATES = """
SELECT batch_day, product_name, category, sum(sum(total_amount)) OVER so_far AS total_revenue,
       (sum(sum(quantity)) OVER so_far)::BIGINT AS total_units_sold
FROM (SELECT *, _ingest_ts::DATE AS batch_day FROM clean_orders)
GROUP BY batch_day, product_name, category
WINDOW so_far AS (PARTITION BY product_name, category ORDER BY batch_day)
"""

BACKFILLED_WINDOWS = f"""
WITH {_DAILY_RUNS}
SELECT whole.window_start, whole.category, coalesce(stored.order_count, 0) AS old_order_count,
       stored.revenue AS old_revenue, whole.order_count, whole.revenue
FROM ({REVENUE_WINDOWS}) whole LEFT JOIN ({_window_revenue_sql("in_time")}) stored
  ON whole.window_start = stored.window_start
 AND whole.category IS NOT DISTINCT FROM stored.category
WHERE whole.order_count > coalesce(stored.order_count, 0)
"""

RECONCILIATION = f"""
WITH {_DAILY_RUNS},
sides AS (
    SELECT 'revenue_by_category_5min' AS gold_table, (SELECT count(*) FROM in_time) AS gold_count,
           count(*) AS silver_count, (SELECT sum(total_amount) FROM in_time) AS gold_revenue,
           sum(total_amount) AS silver_revenue
    FROM clean_orders
    UNION ALL
    SELECT 'orders_by_region', count(*), count(*), sum(total_amount), sum(total_amount)
    FROM clean_orders
    UNION ALL
    SELECT 'top_products', coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(quantity), 0)::BIGINT,
           sum(total_amount), sum(total_amount)
    FROM clean_orders
)
SELECT *, gold_count = silver_count AS agrees FROM sides
"""

WATERMARK_LOSSES = f"""
WITH {_order_lateness_sql("time_bucket(INTERVAL 5 MINUTE, _ingest_ts)")}
SELECT allowance_minutes, count(order_id) AS dropped_orders,
       coalesce(sum(total_amount), 0) AS dropped_revenue,
       count(DISTINCT {WINDOW_START}) AS affected_windows
FROM (SELECT unnest([0, 5, 10, 30, 60, 1440]) AS allowance_minutes)
LEFT JOIN timed ON overdue >= allowance_minutes::BIGINT * 60000000
GROUP BY allowance_minutes
"""

SORTED_LAGS = """
SELECT _ingest_ts::DATE AS ingest_day,
       list_sort(list((epoch_us(_ingest_ts) - epoch_us(order_timestamp)) / 1e6)) AS lags
FROM clean_orders GROUP BY ROLLUP (ingest_day)
"""
