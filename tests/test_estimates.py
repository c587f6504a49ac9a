"""Tests that approximate, sampling and bounded-state queries stay within their error bounds."""

import math
from collections import Counter

import pytest

from tests import made_up
from tests.comparison import query_rows, assert_matches_sql
from tests.helpers import for_query, rows
from tillstream.queries import gold_sql, monitors_sql, quality_sql, silver_sql
from tillstream.queries.gold import approx_ingest_lag_quantiles
from tillstream.queries.monitors import approx_customers_by_region, approx_frequent_keys
from tillstream.queries.quality import quarantine_review_sample
from tillstream.queries.silver import silver_dedup_bounded_memory
from tillstream.reports.quality import review_sample


@for_query(approx_customers_by_region)
def test_customer_estimates_are_within_five_percent(result, data_dir):
    exact_rows = query_rows(
        f"{monitors_sql.EXACT_CUSTOMERS} ORDER BY ALL", data_dir, result
    )
    assert query_rows("FROM result ORDER BY ALL", data_dir, result) == [
        (*other_values, pytest.approx(customers, rel=0.05, abs=2))
        for *other_values, customers in exact_rows
    ]


@for_query(approx_frequent_keys)
def test_finds_all_frequent_keys_with_counts_within_tolerance(result, data_dir):
    ((total,),) = query_rows("SELECT count(*) FROM clean_orders", data_dir, result)
    exact_counts = {
        (c, v): n for c, v, n in query_rows(monitors_sql.VALUE_COUNTS, data_dir, result)
    }
    estimates = {
        (c, v): n for c, v, n, _ in query_rows("FROM result", data_dir, result)
    }
    assert set(result["total_orders"].to_pylist()) <= {total}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total


@for_query(approx_ingest_lag_quantiles)
def test_lag_quantiles_are_within_rank_error_bounds(result, data_dir):
    lags_by_day = dict(query_rows(gold_sql.SORTED_LAGS, data_dir, result))
    assert result.num_rows == len(lags_by_day)
    for row in result.to_pylist():
        lags = lags_by_day[row["ingest_day"]] or []
        assert row["order_count"] == len(lags)
        assert row["over_10_min"] == sum(lag > 600 for lag in lags)
        assert row["max_lag"] == max(lags, default=None)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_index = max(math.floor((quantile - 0.002) * len(lags)) - 1, 0)
            assert row[name] in (
                lags[min_index : math.ceil((quantile + 0.002) * len(lags)) + 1]
                or [None]
            )


@for_query(silver_dedup_bounded_memory)
def test_bounded_state_dedup_misses_only_late_duplicates(result, data_dir):
    assert_matches_sql(
        result.drop_columns("written_rows"), silver_sql.LATE_DUPLICATES, data_dir
    )
    violations_sql = "SELECT order_id FROM result WHERE written_rows NOT BETWEEN 1 AND 1 + far_copies"
    assert query_rows(violations_sql, data_dir, result) == []


@for_query(quarantine_review_sample)
def test_review_sample_has_up_to_twenty_rows_per_reason_group(result, data_dir):
    rejected = query_rows(quality_sql.REVIEW_CANDIDATES, data_dir, result)
    sample = query_rows("FROM result", data_dir, result)
    assert len(set(sample) & set(rejected)) == len(sample)
    assert Counter(reasons for _, reasons, *_ in sample) == {
        reasons: min(group_size, 20) for _, reasons, group_size, *_ in rejected
    }


def test_review_sample_depends_on_seed_not_partitioning(spark):
    bronze_df = made_up.make_dataframe(
        spark, [made_up.raw(i, None) for i in range(200)], made_up.RAW_SCHEMA
    )
    sample = rows(review_sample(bronze_df), "ingest_no")
    assert rows(review_sample(bronze_df.repartition(7)), "ingest_no") == sample
    assert rows(review_sample(bronze_df, seed=1), "ingest_no") != sample
