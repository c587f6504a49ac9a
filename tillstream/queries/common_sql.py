"""Shared DuckDB SQL fragments. They require the connection's time zone to be UTC."""

from tillstream.schemas import ORDER_FIELDS

FIELDS = ", ".join(ORDER_FIELDS)

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, order_timestamp)"

PRODUCT_RANK_ORDER = """
round(total_revenue, 2) DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST
"""

MEETS_EXPECTATIONS = "coalesce(order_id IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0, false)"

IS_VALID = f"({MEETS_EXPECTATIONS} AND order_timestamp IS NOT NULL)"

FAILED_RULES = """
list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN customer_name IS NULL THEN 'customer_name' END,
    CASE WHEN coalesce(quantity, 0) <= 0 THEN 'quantity' END,
    CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END
], lambda rule: rule IS NOT NULL)
"""


def _parse_number_sql(name: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast({name} AS DOUBLE)) THEN try_cast({name} AS DOUBLE) END"""


TYPED_VALUES = {
    "quantity": f"try_cast(trunc({_parse_number_sql('quantity')}) AS INTEGER)",
    "unit_price": _parse_number_sql("unit_price"),
    "total_amount": _parse_number_sql("total_amount"),
    "order_timestamp": r"""
    CASE WHEN regexp_full_match(
        order_timestamp,
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
    ) THEN try_cast(
        regexp_replace(trim(order_timestamp), '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ
    ) END""",
}

_TYPING = ", ".join(f"{expr} AS {name}" for name, expr in TYPED_VALUES.items())

TYPED_RAW_ORDERS = f"typed AS (SELECT * REPLACE ({_TYPING}) FROM raw_orders)"

_SPLIT_LINES_TEMPLATE = r"""
split AS (
    SELECT file_name, landed_at, regexp_split_to_array(body, '\r?\n') AS parts FROM %s
),
numbered AS (
    SELECT file_name, landed_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
),
lines AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM numbered WHERE regexp_matches(line, '\S')
)
"""

LANDED_LINES = _SPLIT_LINES_TEMPLATE % "order_files"

# One row per field value in ``drifting_files``. ``fits`` flags whether the value matches the type
# inferred on the day its field first appeared.
DRIFTING_VALUES = f"""
{_SPLIT_LINES_TEMPLATE % "drifting_files"},
objects AS (
    SELECT row_number() OVER (ORDER BY landed_at, file_name, line_no) AS ingest_no,
           landed_at::DATE AS day, doc
    FROM lines WHERE doc IS NOT NULL
),
members AS (
    SELECT ingest_no, day, key AS name, value ->> '$' AS text,
           CASE WHEN type LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN type LIKE '%BIGINT' THEN 'double'
                WHEN type = 'OBJECT' THEN 'struct'
                WHEN type = 'VARCHAR' THEN 'string'
                ELSE nullif(lower(type), 'null') END AS kind
    FROM objects, json_each(doc)
    QUALIFY row_number() OVER (PARTITION BY ingest_no, key ORDER BY id DESC) = 1
),
remembered AS (
    SELECT name, day AS first_day,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS remembered_type
    FROM members GROUP BY name, day QUALIFY day = min(day) OVER (PARTITION BY name)
),
judged AS (
    SELECT *, remembered_type IN (kind, 'string') OR remembered_type = 'double' AND kind = 'bigint'
               AS fits
    FROM members JOIN remembered USING (name)
)
"""


def typed_drifting_orders(predicate: str) -> str:
    """Return SQL that pivots the ``DRIFTING_VALUES`` matching ``predicate`` into typed orders."""
    field_exprs = (
        f"min(text) FILTER (name = '{f}' AND {predicate}) AS {f}" for f in ORDER_FIELDS
    )
    pivot_sql = (
        f"SELECT ingest_no, {', '.join(field_exprs)} FROM judged GROUP BY ingest_no"
    )
    return f"SELECT * REPLACE ({_TYPING}) FROM ({pivot_sql})"


FIELDS_AS_TEXT = ", ".join(f"doc ->> '{name}' AS {name}" for name in ORDER_FIELDS)

TYPED_LANDED_LINES = f"""
{LANDED_LINES},
bronze AS (
    SELECT row_number() OVER (ORDER BY landed_at, file_name, line_no) AS ingest_no, landed_at,
           {FIELDS_AS_TEXT}
    FROM lines
),
typed AS (SELECT * REPLACE ({_TYPING}) FROM bronze)
"""

IS_FIRST_COPY = "row_number() OVER (PARTITION BY order_id ORDER BY ingest_no) = 1"

DEDUPLICATED_VALID_ORDERS = (
    f"kept AS (SELECT * FROM typed WHERE {IS_VALID} QUALIFY {IS_FIRST_COPY})"
)

DEDUPLICATED_CHECKED_ORDERS = (
    f"kept AS (SELECT * FROM typed QUALIFY {IS_FIRST_COPY} AND {MEETS_EXPECTATIONS})"
)
