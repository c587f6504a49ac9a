"""Data quality reports for orders."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.quality import ORDER_RULES
from tillstream.queries.recorded import CLEAN_ORDERS, RAW_ORDERS, recorded
from tillstream.reports import quality


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order column in Bronze to help choose validation rules."""
    return quality.column_profile(recorded(spark, data_dir, RAW_ORDERS))


def silver_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that become null when cast, so the producer can fix them."""
    return quality.cast_failures(recorded(spark, data_dir, RAW_ORDERS))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows and amounts by day and combination of failed rules."""
    return quality.reason_summary(recorded(spark, data_dir, RAW_ORDERS))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty quarantined rows per set of failed rules."""
    return quality.review_sample(recorded(spark, data_dir, RAW_ORDERS))


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a valid version of each quarantined order has reached Silver."""
    return quality.rejection_resolutions(recorded(spark, data_dir, RAW_ORDERS))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting valid duplicates, of which Silver keeps only the first."""
    return quality.duplicate_conflicts(recorded(spark, data_dir, RAW_ORDERS))


def variant_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose Silver row depends on whether validation or deduplication runs first."""
    return quality.dedup_ordering_differences(recorded(spark, data_dir, RAW_ORDERS))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what Silver would drop by also requiring the amount, category and region Gold uses."""
    proposed_rules = ORDER_RULES | {
        "total_amount": "total_amount > 0",
        "category": "category IS NOT NULL",
        "region": "region IS NOT NULL",
    }
    return quality.rule_change_effects(
        recorded(spark, data_dir, RAW_ORDERS), proposed_rules
    )


def amount_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver orders whose missing or inconsistent amounts distort Gold revenue."""
    return quality.amount_problems(recorded(spark, data_dir, CLEAN_ORDERS))
