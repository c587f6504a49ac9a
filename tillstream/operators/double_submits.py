"""Detection of duplicate orders submitted under a new ID, e.g. after clicking "buy" twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    shiftright,
    xxhash64,
)

from tillstream.functions.times import MINUTE, period_number, seconds_between
from tillstream.operators.joins import prefilter_by_keys
from tillstream.operators.ranking import with_previous_row

MATCH_KEYS = ("customer_name", "product_name", "quantity", "total_amount")
DOUBLE_SUBMIT_INPUT = ("order_id", "order_timestamp", *MATCH_KEYS)
DOUBLE_SUBMIT_SCHEMA = "order_id string, previous_order_id string, customer_name string, gap_seconds double"
DOUBLE_SUBMIT_WINDOW_SECONDS = 10 * MINUTE


def find_double_submits(
    orders: DataFrame, within_seconds: int = DOUBLE_SUBMIT_WINDOW_SECONDS
) -> DataFrame:
    """Return orders placed at most ``within_seconds`` after the previous matching order."""
    lagged_df = with_previous_row(
        orders.select(*DOUBLE_SUBMIT_INPUT), MATCH_KEYS, ["order_timestamp", "order_id"]
    )
    return lagged_df.select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        "customer_name",
        seconds_between("previous.order_timestamp", "order_timestamp").alias(
            "gap_seconds"
        ),
    ).where(col("gap_seconds") <= within_seconds)


def find_candidate_orders(
    history: DataFrame,
    new_orders: DataFrame,
    within_seconds: int = DOUBLE_SUBMIT_WINDOW_SECONDS,
) -> DataFrame:
    """Filter ``history`` to orders that may be in a double-submit pair involving ``new_orders``.

    ``history`` must include ``new_orders``. Matching orders are grouped into time buckets of
    ``within_seconds``, so a pair spans at most two adjacent buckets. History far from the new
    orders' buckets is pruned before any shuffle. Hash collisions only add false positives.
    """
    bucket = shiftright(xxhash64(*MATCH_KEYS), 1) + period_number(
        "order_timestamp", within_seconds
    )
    span = col("span")
    nearby_buckets = new_orders.select(
        explode(array(bucket - 1, bucket, bucket + 1)).alias("slot")
    )
    history = prefilter_by_keys(
        history.select(*DOUBLE_SUBMIT_INPUT, bucket.alias("slot")), nearby_buckets
    )
    flagged_df = history.select("slot", lit(False).alias("is_arrival")).union(
        new_orders.select(bucket, lit(True))
    )
    candidate_buckets = (
        flagged_df.withColumn("span", explode(array("slot", col("slot") + 1)))
        .groupBy("span")
        .agg(
            (bool_or("is_arrival") & (count_if(~col("is_arrival")) > 1)).alias(
                "has_pair"
            )
        )
        .where("has_pair")
        .select(explode(array(span - 1, span)).alias("slot"))
    )
    return history.join(candidate_buckets, "slot", "left_semi").drop("slot")
