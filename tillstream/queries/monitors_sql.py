"""DuckDB SQL equivalents of the queries in ``queries.monitors``."""

from tillstream.queries.common_sql import PRODUCT_RANK_ORDER, TYPED_RAW_ORDERS, IS_VALID

TRAILING_ORDERS = """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS order_count,
       sum(total_amount) AS revenue
FROM (
    SELECT date_trunc('minute', order_timestamp) - to_minutes(unnest(range(5))) AS window_start,
           total_amount
    FROM clean_orders
) GROUP BY window_start
"""

QUARANTINE_RATE = f"""
WITH {TYPED_RAW_ORDERS}
SELECT time_bucket(INTERVAL 5 MINUTE, _ingest_ts) AS window_start, count(*) AS row_count,
       count(*) - count(order_id) AS bad_order_id, count(*) - count(customer_name) AS bad_customer,
       count(*) - count(*) FILTER (quantity > 0) AS bad_quantity,
       count(*) - count(order_timestamp) AS bad_timestamp,
       count(*) FILTER (NOT {IS_VALID}) AS quarantined_rows,
       quarantined_rows / row_count AS quarantine_rate
FROM typed GROUP BY window_start
"""

HOURLY_TOP_PRODUCTS = f"""
WITH totals AS (
    SELECT date_trunc('hour', order_timestamp) AS hour_start, product_name, category,
           sum(total_amount) AS total_revenue, sum(quantity)::BIGINT AS total_units_sold
    FROM clean_orders GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY {PRODUCT_RANK_ORDER}))::INTEGER AS place,
       * EXCLUDE (hour_start)
FROM totals QUALIFY place <= 10
"""

DOUBLE_SUBMITS = """
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_name,
       (epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER alike)) / 1e6 AS gap_seconds
FROM clean_orders
WINDOW alike AS (
    PARTITION BY customer_name, product_name, quantity, total_amount
    ORDER BY order_timestamp, order_id
)
QUALIFY gap_seconds <= 600
"""

CUSTOMER_SESSIONS = """
WITH marked AS (
    SELECT *, epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER (
        PARTITION BY customer_name ORDER BY order_timestamp
    )) > 1800000000 AS after_pause
    FROM clean_orders
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY customer_name ORDER BY order_timestamp
    ) AS session_no
    FROM marked
)
SELECT customer_name, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
       count(*) AS order_count, sum(total_amount) AS revenue
FROM numbered GROUP BY customer_name, session_no
"""

EXACT_CUSTOMERS = """
SELECT if(grouping(region) = 1, 'all', 'region') AS scope, region, count(*) AS order_count,
       count(DISTINCT customer_name) AS customers
FROM clean_orders GROUP BY ROLLUP (region)
"""

VALUE_COUNTS = """
SELECT column_name, key_value, count(*) AS orders
FROM (UNPIVOT clean_orders ON product_name, customer_name INTO NAME column_name VALUE key_value)
GROUP BY ALL
"""
