"""Tests that skew-resistant operators match brute-force reference implementations."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import made_up
from tests.helpers import rows
from tillstream.operators.components import find_connected_components
from tillstream.operators.dedup import arrival_order, first_per_key, last_per_key
from tillstream.operators.joins import with_group_totals
from tillstream.operators.quality import (
    filter_rejected_rows,
    cast_order_fields,
    filter_valid_rows,
)
from tillstream.operators.ranking import rank_within_groups, with_previous_row
from tillstream.session import SHUFFLE_PARTITIONS, overridden

MANY_TASKS_CONF = {
    SHUFFLE_PARTITIONS: 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed_keys():
    rng = random.Random(1)
    return [
        rng.choice(["hot", "hot", None, str(rng.randrange(60))]) for _ in range(400)
    ]


@pytest.fixture
def skewed(spark, skewed_keys):
    return spark.createDataFrame(
        pa.table({"key": skewed_keys, "id": range(len(skewed_keys))})
    )


def test_deduplicates_by_key_including_null(skewed, skewed_keys):
    expected_first = {key: skewed_keys.index(key) for key in skewed_keys}
    expected_last = {key: index for index, key in enumerate(skewed_keys)}
    assert dict(rows(first_per_key(skewed, ["key"], ["id"]))) == expected_first
    assert dict(rows(last_per_key(skewed, ["key"], ["id"]))) == expected_last


def test_arrival_order_requires_lineage_columns(skewed):
    with pytest.raises(ValueError, match="lineage"):
        arrival_order(skewed)


@pytest.mark.parametrize("large_group_rows", [0, 3, 1000])
def test_adds_totals_to_large_and_small_groups(skewed, skewed_keys, large_group_rows):
    aggregations = {"size": count("*"), "first": F.min("id")}
    actual_df = with_group_totals(skewed, ["key"], aggregations, "id", large_group_rows)
    assert rows(actual_df, "id", "key", "size", "first") == [
        (index, key, skewed_keys.count(key), skewed_keys.index(key))
        for index, key in enumerate(skewed_keys)
    ]


def test_ranks_rows_in_groups_spanning_partitions(spark, skewed, skewed_keys):
    with overridden(spark, MANY_TASKS_CONF):
        actual = rows(
            rank_within_groups(skewed, ["key"], ["id"]), "id", "place", "leader.id"
        )
    assert actual == [
        (index, skewed_keys[:index].count(key), skewed_keys.index(key))
        for index, key in enumerate(skewed_keys)
    ]


def test_finds_previous_row_across_partitions(spark, skewed, skewed_keys):
    with overridden(spark, MANY_TASKS_CONF):
        actual = rows(with_previous_row(skewed, ["key"], ["id"]), "id", "previous.id")
    assert actual == [
        (index, max((n for n in range(index) if skewed_keys[n] == key), default=None))
        for index, key in enumerate(skewed_keys)
    ]


def expected_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if label == max_root else label
            for node, label in roots.items()
        }
    return {node: label for node, label in roots.items() if node != label}


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, edges_per_task):
    rng = random.Random(2)
    nodes = [f"n{i}" for i in rng.sample(range(700), 700)]
    chain = nodes[:250]
    spokes = nodes[250:400]
    other_nodes = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "zz") for spoke in spokes),
        ("alone", "alone"),
    ]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(170)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    assert rows(components_df) == sorted(expected_roots(edges).items())


def test_rejects_row_when_rule_evaluates_to_null(spark):
    raw_orders = [
        made_up.raw(1, "a"),
        made_up.raw(2, None, quantity="many", order_timestamp=None),
    ]
    typed_df = cast_order_fields(
        made_up.make_dataframe(spark, raw_orders, made_up.RAW_SCHEMA)
    )
    assert rows(filter_valid_rows(typed_df), "ingest_no") == [1]
    assert rows(filter_rejected_rows(typed_df), "ingest_no", "_reject_reasons") == [
        (2, ["order_id", "quantity", "order_timestamp"])
    ]
