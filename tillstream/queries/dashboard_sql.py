"""DuckDB SQL equivalents of the queries in ``queries.dashboard``."""

from tillstream.queries.common_sql import PRODUCT_RANK_ORDER, TYPED_RAW_ORDERS, IS_VALID
from tillstream.queries.gold_sql import PRODUCT_TOTALS, REGION_TOTALS, REVENUE_WINDOWS

REVENUE_NEWEST_FIRST = f"FROM ({REVENUE_WINDOWS}) ORDER BY window_start DESC"

TOP_TEN_PRODUCTS = f"FROM ({PRODUCT_TOTALS}) ORDER BY {PRODUCT_RANK_ORDER} LIMIT 10"

REGIONS_BY_REVENUE = f"FROM ({REGION_TOTALS}) ORDER BY total_revenue DESC NULLS LAST"

RECENT_ORDER_COUNT = """
SELECT count(*) AS orders_last_5_min FROM clean_orders
WHERE order_timestamp + INTERVAL 5 MINUTE >= (SELECT max(_ingest_ts) FROM clean_orders)
"""

QUARANTINED_ROW_COUNT = f"""
WITH {TYPED_RAW_ORDERS} SELECT count(*) FILTER (NOT {IS_VALID}) AS quarantined_records FROM typed
"""
