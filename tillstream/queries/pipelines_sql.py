"""DuckDB SQL equivalents of the queries in ``queries.pipelines``."""

from tillstream.queries.common_sql import (
    DRIFTING_VALUES,
    DEDUPLICATED_CHECKED_ORDERS,
    DEDUPLICATED_VALID_ORDERS,
    IS_FIRST_COPY,
    TYPED_LANDED_LINES,
    TYPED_RAW_ORDERS,
    IS_VALID,
    WINDOW_START,
    typed_drifting_orders,
)
from tillstream.schemas import ORDER_FIELDS

_ALL_GOLD = f"""
SELECT 'revenue_by_category_5min' AS gold_table, {WINDOW_START} AS window_start, category,
       NULL::VARCHAR AS region, NULL::VARCHAR AS product_name, sum(total_amount) AS revenue,
       count(*) AS order_count, NULL::BIGINT AS units
FROM kept WHERE order_timestamp IS NOT NULL GROUP BY window_start, category
UNION ALL
SELECT 'orders_by_region', NULL, NULL, region, NULL, sum(total_amount), count(*), NULL
FROM kept GROUP BY region
UNION ALL
SELECT 'top_products', NULL, category, NULL, product_name, sum(total_amount), NULL,
       sum(quantity)::BIGINT
FROM kept GROUP BY product_name, category
"""

_SILVER_FROM_FILES = f"{TYPED_LANDED_LINES}, {DEDUPLICATED_VALID_ORDERS}"

GOLD_FROM_FILES = f"WITH {_SILVER_FROM_FILES} {_ALL_GOLD}"

DECLARED_GOLD_FROM_FILES = (
    f"WITH {TYPED_LANDED_LINES}, {DEDUPLICATED_CHECKED_ORDERS} {_ALL_GOLD}"
)

GOLD_FROM_BRONZE = f"WITH {TYPED_RAW_ORDERS}, {DEDUPLICATED_VALID_ORDERS} {_ALL_GOLD}"

TABLE_SIZES_BY_DAY = f"""
WITH {_SILVER_FROM_FILES}
SELECT run_day, count(typed.ingest_no) AS bronze_rows,
       count(typed.ingest_no) FILTER (NOT typed.is_valid) AS quarantine_rows,
       count(kept.ingest_no) AS silver_rows,
       count(DISTINCT [kept.region]) FILTER (kept.ingest_no IS NOT NULL) AS region_rows,
       count(DISTINCT [kept.product_name, kept.category]) FILTER (kept.ingest_no IS NOT NULL)
           AS product_rows,
       sum(kept.total_amount) AS total_revenue
FROM (SELECT DISTINCT landed_at::DATE AS run_day FROM order_files)
LEFT JOIN (SELECT *, {IS_VALID} AS is_valid FROM typed) typed ON typed.landed_at::DATE <= run_day
LEFT JOIN kept ON kept.ingest_no = typed.ingest_no
GROUP BY run_day
"""

TABLE_SIZES_BY_JOB = f"""
WITH {_SILVER_FROM_FILES},
jobs AS (
    SELECT run_day, job, run_day - (job = 'bronze')::INTEGER AS silver_day,
           run_day - (job <> 'gold')::INTEGER AS gold_day
    FROM (SELECT DISTINCT landed_at::DATE AS run_day FROM order_files),
         (SELECT unnest(['bronze', 'silver', 'gold']) AS job)
),
fates AS (
    SELECT landed_at::DATE AS day, total_amount, {IS_VALID} AS is_valid,
           ingest_no IN (SELECT ingest_no FROM kept) AS is_kept
    FROM typed
)
SELECT run_day, job, count(day) AS bronze_rows,
       count(day) FILTER (NOT is_valid AND day <= silver_day) AS quarantine_rows,
       count(day) FILTER (is_kept AND day <= silver_day) AS silver_rows,
       count(day) FILTER (is_kept AND day <= gold_day) AS gold_orders,
       coalesce(sum(total_amount) FILTER (is_kept AND day <= gold_day), 0) AS gold_revenue
FROM jobs LEFT JOIN fates ON day <= run_day
GROUP BY run_day, job
"""

LATER_FIELD_USE = f"""
WITH {_SILVER_FROM_FILES},
docs AS (
    SELECT row_number() OVER (ORDER BY landed_at, file_name, line_no) AS ingest_no, doc FROM lines
),
names AS (
    SELECT column_name, unnest(['orders_silver', 'orders_silver_quarantine']) AS table_name,
           '/' || replace(replace(column_name, '~', '~0'), '/', '~1') AS pointer
    FROM (SELECT DISTINCT unnest(json_keys(doc)) AS column_name FROM docs)
    WHERE column_name NOT IN {ORDER_FIELDS}
),
stored AS (
    SELECT 'orders_silver' AS table_name, doc FROM kept JOIN docs USING (ingest_no)
    UNION ALL
    SELECT 'orders_silver_quarantine', doc FROM typed JOIN docs USING (ingest_no) WHERE NOT {IS_VALID}
)
SELECT table_name, column_name, count(doc ->> pointer) AS filled_rows,
       count(stored.table_name) - filled_rows AS null_rows
FROM names LEFT JOIN stored USING (table_name) GROUP BY table_name, column_name
"""

PRODUCTS_WITHOUT_TYPE_MISMATCHES = f"""
WITH {DRIFTING_VALUES}, typed AS ({typed_drifting_orders("fits")}), {DEDUPLICATED_CHECKED_ORDERS}
SELECT product_name, category, sum(total_amount) AS total_revenue,
       sum(quantity)::BIGINT AS total_units_sold
FROM kept GROUP BY product_name, category
"""

RECOVERED_ORDERS = f"""
WITH {DRIFTING_VALUES},
drifted AS (FROM ({typed_drifting_orders("fits")}) WHERE {IS_VALID} QUALIFY {IS_FIRST_COPY}),
whole AS (FROM ({typed_drifting_orders("true")}) WHERE {IS_VALID} QUALIFY {IS_FIRST_COPY})
SELECT order_id, drifted.order_id IS NULL AS added, whole.quantity, whole.unit_price,
       whole.total_amount, drifted.total_amount AS old_total_amount
FROM whole LEFT JOIN drifted USING (order_id)
WHERE (whole.quantity, whole.unit_price, whole.total_amount)
      IS DISTINCT FROM (drifted.quantity, drifted.unit_price, drifted.total_amount)
"""

FINAL_TABLE_SIZES = f"""
WITH {_SILVER_FROM_FILES}
SELECT 'raw_orders_bronze' AS table_name, count(*) AS row_count, NULL::DOUBLE AS revenue FROM typed
UNION ALL
SELECT 'orders_silver_quarantine', count(*), sum(total_amount) FROM typed WHERE NOT {IS_VALID}
UNION ALL
SELECT 'orders_silver', count(*), sum(total_amount) FROM kept
UNION ALL
SELECT 'orders_by_region', count(DISTINCT [region]), sum(total_amount) FROM kept
UNION ALL
SELECT 'top_products', count(DISTINCT [product_name, category]), sum(total_amount) FROM kept
"""

REGIONS_FROM_FILES = f"""
WITH {_SILVER_FROM_FILES}
SELECT region, count(*) AS order_count, sum(total_amount) AS total_revenue FROM kept GROUP BY region
"""

STREAM_INPUTS = f"""
WITH {TYPED_RAW_ORDERS}, {DEDUPLICATED_VALID_ORDERS}
SELECT unnest(['orders_silver', 'orders_silver_quarantine']) AS target, count(*) AS input_rows
FROM typed
UNION ALL
SELECT unnest(['revenue_by_category_5min', 'orders_by_region', 'top_products']), count(*) FROM kept
"""
