"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from tillstream.queries.common_sql import (
    FAILED_RULES,
    MEETS_EXPECTATIONS,
    FIELDS,
    IS_FIRST_COPY,
    TYPED_RAW_ORDERS,
    TYPED_VALUES,
    IS_VALID,
)
from tillstream.schemas import ORDER_FIELDS

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
           coalesce(sum(n) FILTER (regexp_full_match(v, ' *')), 0)::BIGINT AS blank_rows,
           count(v) AS distinct_values, max(length(v))::INTEGER AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
    FROM (SELECT {name} AS v, count(*) AS n FROM raw_orders GROUP BY v)
    """ for name in ORDER_FIELDS)

CAST_FAILURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count,
           min(ingest_no) AS first_ingest_no
    FROM raw_orders WHERE {name} IS NOT NULL AND ({cast_expr}) IS NULL GROUP BY {name}
    """ for name, cast_expr in TYPED_VALUES.items())

REASON_SUMMARY = f"""
WITH {TYPED_RAW_ORDERS},
judged AS (
    SELECT _ingest_ts::DATE AS ingest_day, array_to_string({FAILED_RULES}, ',') AS reasons,
           total_amount, count(*) OVER (PARTITION BY _ingest_ts::DATE) AS day_rows
    FROM typed
)
SELECT ingest_day, reasons, count(*) AS row_count, count(*) / max(day_rows) AS share,
       sum(total_amount) AS held_amount
FROM judged WHERE reasons <> '' GROUP BY ingest_day, reasons
"""

REJECTION_RESOLUTIONS = f"""
WITH {TYPED_RAW_ORDERS},
bad AS (
    SELECT order_id, count(*) AS quarantined_rows, min(ingest_no) AS first_bad_no,
           arg_min(epoch_us(_ingest_ts), ingest_no) AS rejected_at
    FROM typed WHERE order_id IS NOT NULL AND NOT {IS_VALID} GROUP BY order_id
),
good AS (
    SELECT order_id, min(ingest_no) AS accepted_no,
           arg_min(epoch_us(_ingest_ts), ingest_no) AS accepted_at
    FROM typed WHERE {IS_VALID} GROUP BY order_id
)
SELECT order_id, quarantined_rows, first_bad_no, accepted_no,
       CASE WHEN accepted_no IS NULL THEN 'open' WHEN accepted_no > first_bad_no THEN 'resent'
            ELSE 'already_accepted' END AS outcome,
       CASE WHEN outcome = 'resent' THEN (accepted_at - rejected_at) / 1e6 END AS wait_seconds
FROM bad LEFT JOIN good USING (order_id)
"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(ORDER_FIELDS)
)

DUPLICATE_CONFLICTS = f"""
WITH {TYPED_RAW_ORDERS}
SELECT order_id, count(*) AS valid_rows, count(DISTINCT ({FIELDS})) AS versions,
       list_filter([{_DIFFERING_FIELDS}], lambda name: name IS NOT NULL) AS differing_fields,
       min(ingest_no) AS kept_ingest_no
FROM typed WHERE {IS_VALID} GROUP BY order_id HAVING versions > 1
"""

DEDUP_ORDERING_DIFFERENCES = f"""
WITH {TYPED_RAW_ORDERS},
kept AS (
    SELECT order_id, min(ingest_no) FILTER ({IS_VALID}) AS checked_no,
           CASE WHEN arg_min({MEETS_EXPECTATIONS}, ingest_no) THEN min(ingest_no) END AS declarative_no
    FROM typed WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT *, CASE WHEN declarative_no IS NULL THEN 'only_checked'
               WHEN checked_no IS NULL THEN 'only_declarative' ELSE 'different_row' END AS kind
FROM kept WHERE checked_no IS DISTINCT FROM declarative_no
"""

AMOUNT_PROBLEMS = """
SELECT order_id, quantity, unit_price, total_amount, quantity * unit_price AS expected_amount,
       CASE WHEN total_amount IS NULL THEN 'missing_total'
            WHEN unit_price IS NULL THEN 'missing_price'
            WHEN NOT isfinite(total_amount) OR NOT isfinite(expected_amount)
              OR abs(total_amount - expected_amount) > 0.005 THEN 'mismatch' END AS problem,
       _source_file
FROM clean_orders WHERE problem IS NOT NULL
"""

REVIEW_CANDIDATES = f"""
WITH {TYPED_RAW_ORDERS}
SELECT ingest_no, reasons, count(*) OVER (PARTITION BY reasons) AS group_rows, order_id,
       _source_file
FROM (SELECT *, array_to_string({FAILED_RULES}, ',') AS reasons FROM typed WHERE NOT {IS_VALID})
"""

STRICTER_RULE_EFFECTS = f"""
WITH {TYPED_RAW_ORDERS},
judged AS (
    SELECT *, concat_ws(
        ',', if(total_amount > 0, NULL, 'total_amount'), if(category IS NULL, 'category', NULL),
        if(region IS NULL, 'region', NULL)
    ) AS reasons
    FROM typed WHERE {IS_VALID}
),
present AS (SELECT * FROM judged QUALIFY {IS_FIRST_COPY}),
rebuilt AS (SELECT * FROM judged WHERE reasons = '' QUALIFY {IS_FIRST_COPY})
SELECT if(rebuilt.ingest_no IS NULL, 'lost', 'other_copy') AS change, present.reasons,
       count(*) AS orders, sum(present.total_amount) AS revenue_now,
       sum(rebuilt.total_amount) AS revenue_after
FROM present LEFT JOIN rebuilt USING (order_id) WHERE present.reasons <> '' GROUP BY ALL
"""
