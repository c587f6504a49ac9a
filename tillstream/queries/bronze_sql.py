"""DuckDB SQL equivalents of the queries in ``queries.bronze``."""

from tillstream.queries.common_sql import (
    DRIFTING_VALUES,
    FIELDS_AS_TEXT,
    LANDED_LINES,
    TYPED_RAW_ORDERS,
    IS_VALID,
)

_FIELD_OCCURRENCES = """
named AS (SELECT landed_at, doc, unnest(list_distinct(json_keys(doc))) AS name FROM lines),
occurrences AS (
    SELECT landed_at, name,
           nullif(json_type(doc, '/' || replace(replace(name, '~', '~0'), '/', '~1')), 'NULL')
               AS kind
    FROM named
)
"""

BRONZE_AS_TEXT = f"""
WITH {LANDED_LINES} SELECT {FIELDS_AS_TEXT}, file_name AS _source_file FROM lines
"""

BRONZE_WITH_DECLARED_TYPES = f"""
WITH {LANDED_LINES},
sent AS (SELECT {FIELDS_AS_TEXT}, file_name AS _source_file, doc FROM lines),
fitted AS (
    SELECT * REPLACE (
        CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(quantity AS INTEGER) END AS quantity,
        CASE WHEN json_type(doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(unit_price AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(doc, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(total_amount AS DOUBLE) END AS total_amount
    ) FROM sent
)
SELECT * EXCLUDE (doc), list_filter([
    CASE WHEN quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL THEN 'quantity' END,
    CASE WHEN unit_price IS NULL AND (doc ->> 'unit_price') IS NOT NULL THEN 'unit_price' END,
    CASE WHEN total_amount IS NULL AND (doc ->> 'total_amount') IS NOT NULL THEN 'total_amount' END
], lambda name: name IS NOT NULL) AS misfit_fields
FROM fitted
"""

CORRUPT_LINES = f"""
WITH {LANDED_LINES}
SELECT file_name, line_no::INTEGER AS line_no, line AS raw_line FROM lines WHERE doc IS NULL
"""

COLUMN_HISTORY = f"""
WITH {LANDED_LINES}, {_FIELD_OCCURRENCES}
SELECT name AS column_name, min(landed_at)::DATE AS added_on,
       (dense_rank() OVER (ORDER BY min(landed_at)::DATE))::INTEGER AS schema_version,
       count(kind) AS filled_rows, (SELECT count(*) FROM lines) - count(kind) AS null_rows
FROM occurrences GROUP BY name
"""

INFERRED_FIELD_TYPES = f"""
WITH {LANDED_LINES}, {_FIELD_OCCURRENCES}
SELECT name AS field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled_lines, min(landed_at) AS first_seen
FROM occurrences GROUP BY name
"""

TYPE_MISMATCHES_BY_DAY = f"""
WITH {DRIFTING_VALUES}
SELECT run_day, remembered.name AS field_name, remembered.remembered_type,
       count(kind) AS filled_rows, count(kind) FILTER (NOT fits) AS misfit_rows
FROM (SELECT DISTINCT landed_at::DATE AS run_day FROM drifting_files)
JOIN remembered ON remembered.first_day <= run_day
LEFT JOIN judged ON judged.name = remembered.name AND day = run_day
GROUP BY ALL
"""

LATEST_ROWS = (
    "SELECT * FROM raw_orders ORDER BY _ingest_ts DESC, ingest_no DESC LIMIT 20"
)

FEED_GAPS = """
SELECT lag(landed_at) OVER (ORDER BY landed_at) AS gap_start, landed_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM order_files QUALIFY gap_seconds > 300
"""

DUPLICATE_FILES = """
SELECT file_name, first(file_name) OVER copies AS original_file,
       (row_number() OVER copies - 1)::INTEGER AS copy_no,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) / 1e6 AS delay_seconds
FROM order_files WHERE body <> ''
WINDOW copies AS (PARTITION BY body ORDER BY landed_at, file_name)
QUALIFY copy_no > 0
"""

FILE_LINEAGE = f"""
WITH {TYPED_RAW_ORDERS},
judged AS (
    SELECT *, {IS_VALID} AS is_valid,
           is_valid AND ingest_no = min(ingest_no) OVER (PARTITION BY order_id, is_valid) AS is_kept
    FROM typed
)
SELECT _source_file, min(_ingest_ts) AS first_ingest_ts, count(*) AS bronze_rows,
       count(*) FILTER (is_kept) AS silver_rows,
       count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows,
       sum(total_amount) FILTER (is_kept) AS revenue
FROM judged GROUP BY _source_file
"""

LINKED_FILE_GROUPS = """
WITH RECURSIVE
copies AS (SELECT DISTINCT order_id, _source_file FROM raw_orders WHERE order_id IS NOT NULL),
links AS (
    SELECT DISTINCT a._source_file AS here, b._source_file AS there
    FROM copies a JOIN copies b ON a.order_id = b.order_id AND a._source_file <> b._source_file
),
reachable AS (
    SELECT here, there FROM links
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON reachable.there = links.here
),
members AS (SELECT here AS _source_file, min(there) AS group_file FROM reachable GROUP BY here),
sizes AS (
    SELECT group_file, count(DISTINCT _source_file) AS group_files,
           count(DISTINCT order_id) AS group_orders
    FROM members JOIN copies USING (_source_file) GROUP BY group_file
)
SELECT _source_file, group_file, group_files, group_orders
FROM members JOIN sizes USING (group_file)
"""

INFERRED_COLUMNS = f"""
SELECT field_name AS column_name,
       if(inferred_type IN ('struct', 'array'), 'variant', inferred_type) AS column_type,
       filled_lines AS filled_rows
FROM ({INFERRED_FIELD_TYPES})
"""
