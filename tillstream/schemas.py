"""Field names, table names and schemas for order records and pipeline tables."""

from typing import NamedTuple

# The fields of an order, as sent by the upstream order system.
ORDER_FIELDS = (
    "order_id",
    "customer_name",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "region",
    "payment_method",
    "order_status",
    "order_timestamp",
)

# Bronze column types: all strings (lossless, the default), or with typed numeric fields.
TEXT_TYPES = dict.fromkeys(ORDER_FIELDS, "string")
DECLARED_TYPES = TEXT_TYPES | {
    "quantity": "int",
    "unit_price": "double",
    "total_amount": "double",
}

# Default table names.
BRONZE = "raw_orders_bronze"
SILVER = "orders_silver"
QUARANTINE = "orders_silver_quarantine"
REVENUE = "revenue_by_category_5min"
ORDERS_BY_REGION = "orders_by_region"
TOP_PRODUCTS = "top_products"


class TableNames(NamedTuple):
    """The table names used by a pipeline."""

    bronze: str = BRONZE
    silver: str = SILVER
    quarantine: str = QUARANTINE
    revenue: str = REVENUE
    regions: str = ORDERS_BY_REGION
    products: str = TOP_PRODUCTS

    @property
    def gold(self) -> tuple[str, str, str]:
        return self.revenue, self.regions, self.products


REVENUE_KEYS = ("window_start", "category")
REGION_KEYS = ("region",)
PRODUCT_KEYS = ("product_name", "category")

GOLD_SCHEMAS = {
    REVENUE: (
        "window_start timestamp, window_end timestamp, category string, "
        "revenue double, order_count bigint"
    ),
    ORDERS_BY_REGION: "region string, order_count bigint, total_revenue double",
    TOP_PRODUCTS: (
        "product_name string, category string, total_revenue double, total_units_sold bigint"
    ),
}

TABLE_COMMENTS = {
    BRONZE: "Every line of every landed order file, unchecked, with its lineage.",
    SILVER: "Typed orders that meet the quality rules, one row per order_id.",
    QUARANTINE: "Bronze rows that break a quality rule, with the rules they break.",
    REVENUE: "Takings of each category, five minutes of order time at a time.",
    ORDERS_BY_REGION: "All-time order count and takings of each sales region.",
    TOP_PRODUCTS: "All-time takings and units of each product within its category.",
}
