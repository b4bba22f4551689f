"""Primitives match plain Python reference results, including on skewed keys."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from ledeline.primitives import components as contraction
from ledeline.primitives.components import connected_components
from ledeline.primitives.ordered import (
    Ordering,
    max_before,
    min_after,
    sum_before,
    with_position,
)
from ledeline.primitives.partitioning import SCAN_TASKS, salted_join, spread
from ledeline.primitives.quantiles import exact_quantiles
from ledeline.primitives.ranking import top_k
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df

SCHEMA = "key string, step int, value bigint"


@pytest.fixture(scope="module")
def spark(spark):
    """Disable AQE coalescing so that small shuffles span several partitions, like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def generate_skewed_series(values: list) -> dict[str | None, list]:
    rng = Random(3)
    return {
        key: rng.choices(values, k=n)
        for key, n in {"hot": 400, None: 25, "": 1}.items()
    }


def to_shuffled_rows(groups: dict) -> list[tuple]:
    rows = [
        (key, step, value) for key in groups for step, value in enumerate(groups[key])
    ]
    return Random(5).sample(rows, len(rows))


@pytest.fixture(params=[None, 1, 7, 1_000], ids="slices of {}".format)
def ordering(request, spark) -> Ordering:
    return Ordering(
        ["key"], ["step"], request.param and floor(col("step") / request.param)
    )


def test_running_aggregates_span_slice_boundaries(spark, ordering):
    groups = generate_skewed_series([None] * 30 + list(range(-5, 9)))
    value = col("value")
    result_df = ordering.accumulate(
        create_df(spark, to_shuffled_rows(groups), SCHEMA),
        total=sum_before(value),
        highest=max_before(value),
        lowest=min_after(value),
    )

    def agg(func, values):
        non_null = [value for value in values if value is not None]
        return func(non_null) if non_null else None

    expected = [
        (
            key,
            step,
            value,
            agg(sum, preceding),
            agg(max, preceding),
            agg(min, groups[key][step + 1 :]),
        )
        for key, step, value in to_shuffled_rows(groups)
        for preceding in [groups[key][:step]]
    ]
    assert_rows_equal(result_df, expected)


def test_detects_changes_within_and_across_slices(spark, ordering):
    groups = generate_skewed_series([1, 1, 1, 1, 2, 3])
    expected = [
        (key, step, value, previous)
        for key, values in groups.items()
        for step, (previous, value) in enumerate(pairwise([None, *values]))
        if value != previous
    ]
    assert_rows_equal(
        ordering.changes(
            create_df(spark, to_shuffled_rows(groups), SCHEMA), "value", "old"
        ),
        expected,
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(1_000).select((col("id") * 37 % 1_000).alias("n"))
    assert_rows_equal(with_position(df, ["n"]), [(n, n + 1) for n in range(1_000)])


def test_positions_are_stable_after_shuffle_output_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids() -> set[str]:
        return set(tracker.shuffleStatuses().keySet().mkString(" ").split())

    existing_shuffle_ids = get_shuffle_ids()
    numbered_df = with_position(
        spark.range(5_000).select(F.hash("id").alias("n"), "id"), ["n", "id"]
    )
    expected = sorted(numbered_df.collect())
    for shuffle_id in map(int, get_shuffle_ids() - existing_shuffle_ids):
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
        assert not tracker.findMissingPartitions(shuffle_id).get().isEmpty()
    assert sorted(numbered_df.collect()) == expected


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_quantiles_are_exact_with_skewed_keys_and_values(spark, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    groups = generate_skewed_series([7] * 40 + list(range(-20, 40)))
    quantiles = {
        "low": Fraction(1, 100),
        "mid": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "top": 1,
    }
    df = create_df(session, to_shuffled_rows(groups), SCHEMA)
    expected = [
        (
            key,
            len(values),
            sum(value < 0 for value in values),
            *[
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", quantiles, below=col("value") < 0),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = Random(1).sample(range(-(2**40), 2**40), 420)
    chain = nodes[:150]
    star = nodes[150:410]
    ring = nodes[410:419]
    singleton = nodes[419:]
    edges = [*pairwise(chain), *pairwise(ring + ring), *pairwise(singleton * 2)]
    edges += [(leaf, star[0]) for leaf in star[1:]]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring, singleton])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_salted_join_returns_all_matches_and_splits_hot_key(spark):
    sizes = {"hot": 120, "cold": 2}
    rows = [(key, n, size) for key, size in sizes.items() for n in range(size)]
    left_df, right_df = (
        create_df(spark, rows, f"key string, {side} int, size int") for side in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["key"], size="size", rows_per_salt=4)
    assert_rows_equal(
        joined_df, [(key, a, b) for key, a, size in rows for b in range(size)]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id().alias("task")).count()
    assert max(count for _, count in collect_rows(partition_counts_df)) < 120**2 / 2


def test_top_k_ranks_globally_and_per_group(spark):
    df = create_df(spark, [("a", 0, 5), ("a", 1, 5), ("a", 2, 9), (None, 3, 1)], SCHEMA)
    order_by = [desc("value"), "step"]
    assert_rows_equal(top_k(df, 2, order_by).select("step", "rank"), [(2, 1), (0, 2)])
    assert_rows_equal(
        top_k(df, 2, order_by, ["key"]).select("step", "rank"), [(2, 1), (0, 2), (3, 1)]
    )


def test_spread_repartitions_only_when_configured(spark):
    session = spark.newSession()
    df = session.range(0, 1000, numPartitions=1)
    assert spread(df) is df
    session.conf.set(SCAN_TASKS, "3")
    assert_rows_equal(spread(df).select(spark_partition_id()).distinct(), zip(range(3)))


def test_large_star_graphs_contract_in_two_passes(spark, monkeypatch):
    original_contract = contraction._contract
    calls = []

    def contract_spy(graph, merge):
        calls.append(merge)
        return original_contract(graph, merge)

    monkeypatch.setattr(contraction, "_contract", contract_spy)
    components_df = connected_components(
        spark.range(3, 30_000).selectExpr("id AS a", "id % 3 AS b")
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [10_000] * 3
    assert len(calls) == 2
