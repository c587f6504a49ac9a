"""DuckDB SQL equivalents of the queries in ``queries.silver``."""

from tillstream.queries.common_sql import (
    FAILED_RULES,
    MEETS_EXPECTATIONS,
    DEDUPLICATED_CHECKED_ORDERS,
    FIELDS,
    DEDUPLICATED_VALID_ORDERS,
    IS_FIRST_COPY,
    TYPED_RAW_ORDERS,
    IS_VALID,
)

TYPED_ROWS = f"WITH {TYPED_RAW_ORDERS} SELECT * FROM typed"

ACCEPTED_ORDERS = (
    f"WITH {TYPED_RAW_ORDERS}, {DEDUPLICATED_VALID_ORDERS} SELECT * FROM kept"
)

QUARANTINED_ROWS = f"""
WITH {TYPED_RAW_ORDERS} SELECT *, {FAILED_RULES} AS _reject_reasons FROM typed WHERE NOT {IS_VALID}
"""

ORDERS_MEETING_EXPECTATIONS = (
    f"WITH {TYPED_RAW_ORDERS}, {DEDUPLICATED_CHECKED_ORDERS} SELECT * FROM kept"
)

EXPECTATION_COUNTS = f"""
WITH {TYPED_RAW_ORDERS},
checked AS (SELECT * FROM typed QUALIFY {IS_FIRST_COPY}),
counts AS (
    SELECT unnest(['valid_order_id', 'valid_customer', 'valid_quantity']) AS expectation,
           unnest([count(order_id), count(customer_name), count(*) FILTER (quantity > 0)])
               AS passed,
           count(*) AS checked_rows, count(*) FILTER (NOT {MEETS_EXPECTATIONS}) AS dropped_rows
    FROM checked
)
SELECT expectation, passed AS passed_rows, checked_rows - passed AS failed_rows, dropped_rows
FROM counts
"""

REPAIRED_ORDERS = f"""
WITH {TYPED_RAW_ORDERS},
candidates AS (
    SELECT *, total_amount / unit_price AS ratio FROM typed
    WHERE {FAILED_RULES} = ['quantity'] AND unit_price > 0 AND total_amount > 0
      AND order_id NOT IN (SELECT order_id FROM typed WHERE {IS_VALID})
),
repaired AS (
    SELECT * REPLACE (round(ratio)::INTEGER AS quantity) FROM candidates
    WHERE round(ratio) BETWEEN 1 AND 2147483647 AND abs(ratio - round(ratio)) <= 1e-6
    QUALIFY {IS_FIRST_COPY}
)
SELECT ingest_no, {FIELDS}, raw_quantity
FROM repaired JOIN (SELECT ingest_no, quantity AS raw_quantity FROM raw_orders) USING (ingest_no)
"""

LATE_DUPLICATES = f"""
WITH {TYPED_RAW_ORDERS}
SELECT order_id, count(*) AS valid_rows,
       count(*) FILTER (_ingest_ts >= first_load + INTERVAL 10 MINUTE) AS far_copies
FROM (SELECT *, min(_ingest_ts) OVER (PARTITION BY order_id) AS first_load FROM typed WHERE {IS_VALID})
GROUP BY order_id
"""
