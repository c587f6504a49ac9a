"""Tests for strict cast, time arithmetic and retractable sum expressions on synthetic values."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.functions import retractable
from tillstream.functions.casts import read_amount, read_instant, read_quantity
from tillstream.functions.times import DAY, HOUR, period_start, utc_day


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def apply_to_values(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(
        zip(values, df.select(column_fn(col("value"))).toArrow()[0].to_pylist())
    )


def test_read_quantity_truncates_decimals_and_nulls_invalid_values(spark):
    valid = {
        "2": 2,
        " 3 ": 3,
        "+4": 4,
        "2.9": 2,
        "-0.9": 0,
        "1e2": 100,
        ".5": 0,
        "7.": 7,
    }
    valid |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        "two",
        "1,0",
        "1 0",
        "2147483648",
        "1d",
        "0x1p3",
        "NaN",
        "٣",
        "\t1",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, read_quantity, expected) == expected


def test_read_amount_returns_finite_value_or_null(spark):
    valid = {"10.50": 10.5, " 7.5 ": 7.5, "1.5E+02": 150.0, "-3": -3.0}
    invalid = [
        None,
        "",
        "1,000.5",
        "5 cr",
        "Infinity",
        "-inf",
        "NaN",
        "1e999",
        "2f",
        "e5",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, read_amount, expected) == expected


def test_read_instant_defaults_to_utc_and_nulls_invalid_values(spark):
    valid = {
        "2024-02-29T10:15:30.123456+00:00": utc(2024, 2, 29, 10, 15, 30, 123456),
        "2024-02-29T10:15:30.5Z": utc(2024, 2, 29, 10, 15, 30, 500000),
        "2024-02-29T10:15:30+0530": utc(2024, 2, 29, 4, 45, 30),
        " 2024-02-29T10:15:30-04 ": utc(2024, 2, 29, 14, 15, 30),
        "2024-02-29T10:15-04:00": utc(2024, 2, 29, 14, 15),
        "2024-02-29 10:15:30": utc(2024, 2, 29, 10, 15, 30),
        "2024-02-29T10:15": utc(2024, 2, 29, 10, 15),
        "2024-02-29": utc(2024, 2, 29),
    }
    invalid = [None, "", "2024", "10:15", "now", "29/02/2024 10:15", "1709201730000"]
    invalid += [
        "2023-02-29T10:15:30Z",
        "2024-02-29T25:00:00Z",
        "2024-02-29T10:15:30 CET",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, read_instant, expected) == expected


def test_periods_round_down_before_epoch_and_with_utc_offset(spark):
    timestamp = utc(1969, 12, 31, 23, 59, 59, 999999)

    def evaluate(column_fn):
        return apply_to_values(spark, column_fn, [timestamp])[timestamp]

    assert evaluate(utc_day) == date(1969, 12, 31)
    assert evaluate(lambda ts: period_start(ts, HOUR)) == utc(1969, 12, 31, 23)
    assert evaluate(lambda ts: period_start(ts, DAY, 19_800)) == utc(
        1969, 12, 31, 18, 30
    )


@pytest.mark.parametrize("withdrawn", [0.3, 1e200, math.inf, math.nan, None])
def test_retracted_amount_does_not_affect_sum(spark, withdrawn):
    signed_amounts = [(0.1, 1), (withdrawn, 1), (0.2, 1), (withdrawn, -1)]
    deltas = retractable.part_deltas(col("amount"), col("sign"))
    sums_df = spark.createDataFrame(signed_amounts, "amount double, sign int").agg(
        *(F.sum(delta).alias(name) for name, delta in deltas.items())
    )
    assert sums_df.select(retractable.total()).first()[0] == 0.3
