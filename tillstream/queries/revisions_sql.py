"""DuckDB SQL equivalents of the queries in ``queries.revisions``."""

from tillstream.queries.common_sql import FIELDS

_ALL_VERSIONS = f"""
versions AS (
    SELECT {FIELDS}, _ingest_ts, _source_file, NULL::BIGINT AS revision_no, NULL::DATE AS merged_on
    FROM clean_orders
    UNION ALL
    SELECT {FIELDS}, _ingest_ts, _source_file, revision_no, _ingest_ts::DATE
    FROM order_revisions WHERE order_id IS NOT NULL
)
"""

_LAST_MERGED_FIRST = "merged_on DESC NULLS LAST, revision_no DESC"

UPSERTED_ORDERS = f"""
WITH {_ALL_VERSIONS}
SELECT * EXCLUDE (merged_on) FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_LAST_MERGED_FIRST}) = 1
"""

STATUS_TOTALS_BY_DAY = f"""
WITH {_ALL_VERSIONS},
states AS (
    SELECT * FROM (SELECT DISTINCT merged_on AS batch_day FROM versions WHERE merged_on IS NOT NULL)
    JOIN versions ON merged_on IS NULL OR merged_on <= batch_day
    QUALIFY row_number() OVER (PARTITION BY batch_day, order_id ORDER BY {_LAST_MERGED_FIRST}) = 1
)
SELECT batch_day, order_status, count(*) AS order_count, sum(total_amount) AS revenue
FROM states GROUP BY ALL
"""

MERGE_LOG = f"""
WITH dated AS (
    SELECT *, _ingest_ts::DATE AS merged_on,
           min(_ingest_ts::DATE) OVER (PARTITION BY order_id) AS inserted_on
    FROM order_revisions
),
states AS (
    SELECT * FROM (SELECT merged_on AS batch_day, count(*) AS source_rows FROM dated GROUP BY ALL)
    JOIN dated ON merged_on <= batch_day
    QUALIFY row_number() OVER (PARTITION BY batch_day, order_id ORDER BY {_LAST_MERGED_FIRST}) = 1
)
SELECT batch_day, source_rows, count(*) FILTER (inserted_on = batch_day) AS inserted_rows,
       count(*) FILTER (merged_on = batch_day AND inserted_on < batch_day) AS updated_rows,
       count(*) AS stored_rows, sum(total_amount) AS stored_revenue
FROM states GROUP BY batch_day, source_rows
"""

REVISED_REGION_TOTALS = f"""
WITH {_ALL_VERSIONS},
newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_no DESC NULLS LAST) = 1
)
SELECT region, count(*) AS order_count,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
       sum(total_amount) AS total_revenue
FROM newest GROUP BY region
"""

TOTALS_BY_ORDER_DATE = """
SELECT order_timestamp::DATE AS order_date, count(*) AS order_count, sum(total_amount) AS revenue,
       min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
FROM clean_orders GROUP BY order_date
"""

OUTDATED_ORDERS = f"""
WITH {_ALL_VERSIONS}
SELECT order_id, first(revision_no ORDER BY {_LAST_MERGED_FIRST}) AS stored_revision_no,
       max(revision_no) AS newest_revision_no
FROM versions GROUP BY order_id HAVING stored_revision_no < newest_revision_no
"""
