"""DuckDB SQL equivalents of the queries in ``queries.sales``."""

from tillstream.queries.common_sql import PRODUCT_RANK_ORDER
from tillstream.queries.gold_sql import REVENUE_WINDOWS

LOCAL_ROLLUP = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain,
           date_trunc('{grain}', order_timestamp + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE
               AS period_start,
           category, sum(total_amount) AS revenue, count(*) AS order_count
    FROM clean_orders GROUP BY period_start, category
    """ for grain in ("hour", "day"))

GAP_FILLED_SERIES = f"""
WITH days AS (
    SELECT DISTINCT date_trunc('day', order_timestamp) AS midnight, category FROM clean_orders
),
grid AS (SELECT *, midnight + to_minutes(unnest(range(0, 1440, 5))) AS window_start FROM days)
SELECT grid.window_start, grid.category, coalesce(sold.order_count, 0) AS order_count,
       coalesce(sold.revenue, 0) AS revenue,
       sum(coalesce(sold.revenue, 0)) OVER (
           PARTITION BY midnight, grid.category ORDER BY grid.window_start
       ) AS day_revenue
FROM grid LEFT JOIN ({REVENUE_WINDOWS}) sold
  ON grid.window_start = sold.window_start AND grid.category IS NOT DISTINCT FROM sold.category
"""

RATE_SPIKES = f"""
SELECT window_start, category, order_count, revenue, coalesce(sum(order_count) OVER (
    PARTITION BY category ORDER BY epoch(window_start) RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
), 0)::BIGINT AS previous_hour_orders
FROM ({REVENUE_WINDOWS}) QUALIFY order_count >= 3 AND 4 * order_count >= previous_hour_orders
"""

REGIONAL_BEST_SELLERS = f"""
WITH totals AS (
    SELECT region, product_name, category, sum(total_amount) AS total_revenue,
           sum(quantity)::BIGINT AS total_units_sold
    FROM clean_orders GROUP BY ALL
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY {PRODUCT_RANK_ORDER}))::INTEGER AS place,
       * EXCLUDE (region),
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY region), 0) AS share
FROM totals QUALIFY place <= 10
"""

SALES_CUBE = """
SELECT grouping(region, category, payment_method, order_status)::INTEGER AS rolled_up,
       region, category, payment_method, order_status, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
FROM clean_orders GROUP BY CUBE (region, category, payment_method, order_status)
HAVING count(*) > 0
"""

CATEGORY_CONFLICTS = """
WITH pairs AS (
    SELECT product_name, category, count(*) AS order_count, sum(total_amount) AS revenue
    FROM clean_orders WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT *, first(category) OVER (
    PARTITION BY product_name ORDER BY category IS NULL, order_count DESC, category
) AS main_category
FROM pairs QUALIFY count(*) OVER (PARTITION BY product_name) > 1
"""

_LAST_LOAD_DAY = "(SELECT date_trunc('day', max(_ingest_ts)) FROM clean_orders)"

LAST_DAY_HOURS = f"""
WITH hourly AS (
    SELECT date_trunc('hour', order_timestamp) AS hour_start, category, sum(total_amount) AS revenue
    FROM clean_orders GROUP BY ALL
),
hours AS (
    SELECT {_LAST_LOAD_DAY} + to_hours(unnest(range(24))) AS hour_start, category
    FROM (SELECT DISTINCT category FROM hourly WHERE hour_start < {_LAST_LOAD_DAY})
)
SELECT hours.*, coalesce(actual.revenue, 0) AS actual_revenue,
       coalesce(earlier.revenue, 0) AS previous_day_revenue
FROM hours
LEFT JOIN hourly actual
  ON actual.category IS NOT DISTINCT FROM hours.category AND actual.hour_start = hours.hour_start
LEFT JOIN hourly earlier
  ON earlier.category IS NOT DISTINCT FROM hours.category
 AND earlier.hour_start = hours.hour_start - INTERVAL 24 HOUR
"""

BASELINE_RISKS = f"""
WITH labelled AS (SELECT *, order_status = 'CANCELLED' AS cancelled FROM clean_orders),
training AS (SELECT * FROM labelled WHERE _ingest_ts < {_LAST_LOAD_DAY}),
rates AS (SELECT payment_method AS method, avg(cancelled::INT) AS rate FROM training GROUP BY ALL)
SELECT order_id, cancelled,
       coalesce(rate, (SELECT avg(cancelled::INT) FROM training), 0) AS baseline_risk
FROM labelled LEFT JOIN rates ON method IS NOT DISTINCT FROM payment_method
WHERE _ingest_ts >= {_LAST_LOAD_DAY}
"""

CUSTOMER_RFM = """
SELECT customer_name, count(*) AS order_count, coalesce(sum(total_amount), 0) AS spend,
       (max(max(epoch_us(order_timestamp))) OVER () - max(epoch_us(order_timestamp))) / 86400e6
           AS recency_days
FROM clean_orders GROUP BY customer_name
"""
