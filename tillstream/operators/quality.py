"""Type casting and data quality rules for raw orders.

A rule is a named SQL condition. A condition that evaluates to null counts as a failure, so every
row is either valid or rejected.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillstream.functions.casts import read_amount, read_instant, read_quantity
from tillstream.schemas import ORDER_FIELDS

Rules = Mapping[str, str]

REJECT_REASONS = "_reject_reasons"

FIELD_READERS = {
    "quantity": read_quantity,
    "unit_price": read_amount,
    "total_amount": read_amount,
    "order_timestamp": read_instant,
}

# Silver validation rules, applied after casting. Each is named after the column it checks.
ORDER_RULES: Rules = {
    "order_id": "order_id IS NOT NULL",
    "customer_name": "customer_name IS NOT NULL",
    "quantity": "quantity > 0",
    "order_timestamp": "order_timestamp IS NOT NULL",
}

# Expectations for the declarative pipeline, which allows a null order timestamp.
ORDER_EXPECTATIONS: Rules = {
    "valid_order_id": ORDER_RULES["order_id"],
    "valid_customer": ORDER_RULES["customer_name"],
    "valid_quantity": ORDER_RULES["quantity"],
}


def cast_order_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the quantity, amount and timestamp columns, leaving all others unchanged."""
    return raw_df.withColumns(
        {name: parse(col(name)) for name, parse in FIELD_READERS.items()}
    )


def type_bronze(bronze: DataFrame) -> DataFrame:
    """Apply ``cast_order_fields`` to Bronze data whose inferred schema may lack order fields.

    This keeps the Silver order field types stable regardless of what the first files contained.
    """
    dtypes = dict(bronze.dtypes)
    string_cols = {
        name: (col(name) if name in dtypes else lit(None)).cast("string")
        for name in ORDER_FIELDS
        if dtypes.get(name) != "string"
    }
    return cast_order_fields(bronze.withColumns(string_cols))


def holds(condition: str) -> Column:
    return expr(condition).eqNullSafe(True)


def passes_rules(rules: Rules = ORDER_RULES) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return reduce(and_, map(holds, rules.values()), lit(True))


def failed_rules(rules: Rules = ORDER_RULES) -> Column:
    """Return the names of the rules that a row fails, in rule order."""
    names = [
        when(holds(condition), "").otherwise(name) for name, condition in rules.items()
    ]
    return array_remove(array(*names).cast("array<string>"), "")


def filter_valid_rows(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    return df.where(passes_rules(rules))


def filter_rejected_rows(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with the reasons in ``_reject_reasons``."""
    return df.where(~passes_rules(rules)).withColumn(
        REJECT_REASONS, failed_rules(rules)
    )


def expectation_counts(df: DataFrame, expectations: Rules) -> DataFrame:
    """Return pass and fail counts per expectation, with the number of rows that fail any."""
    per_expectation = [
        struct(
            lit(name).alias("expectation"),
            count_if(holds(condition)).alias("passed_rows"),
            count_if(~holds(condition)).alias("failed_rows"),
        )
        for name, condition in expectations.items()
    ]
    counts_df = df.agg(
        array(*per_expectation).alias("counts"),
        count_if(~passes_rules(expectations)).alias("dropped_rows"),
    )
    return counts_df.select(inline("counts"), "dropped_rows")
