"""Tests for ranks, medians and the peer rankings built on them."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, count, when

from navmill.operators import ordering, rankings
from navmill.runtime import materialize
from tests import builders as b


@pytest.fixture(autouse=True, params=["10m", "-1"], ids=["small_table", "large_table"])
def either_strategy(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


@pytest.fixture(scope="module")
def values():
    """Return rows with ties, nulls, signed zeros, extremes and values skewed into one bucket."""
    rng = random.Random(4)
    edge_cases = [
        None,
        0.0,
        -0.0,
        1.0,
        1e-300,
        -1e-300,
        1e300,
        -1e300,
        math.inf,
        -math.inf,
    ]
    samplers = [
        lambda: rng.choice(edge_cases),
        lambda: rng.gauss(0, 1),
        lambda: 0.07 + rng.random() * 1e-12,
    ]
    rows = [
        (rng.choice(["a", "a", "b", "", None]), rng.choice(samplers)())
        for _ in range(900)
    ]
    rows += [("empty", None), ("one", 3.0), ("two", 1.0), ("two", 2.0)]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def test_rank_counts_strictly_lower_values(spark, values):
    df = b.create_df(spark, "id bigint, peer string, x double", values)
    actual = b.collect_by_key(
        ordering.with_rank(df, ["peer"], col("x"), "place", "size"), "id"
    )
    assert len(actual) == len(values)
    for row_id, peer, x in values:
        peer_values = [y for _, group, y in values if group == peer]
        lower_count = sum(y is not None and (x is None or y < x) for y in peer_values)
        assert (actual[row_id].place, actual[row_id].size) == (
            lower_count + 1,
            len(peer_values),
        )


def test_medians_are_exact(spark, values):
    df = b.create_df(spark, "id bigint, peer string, x double", values)
    result_df = ordering.aggregate_with_median(
        df, ["peer"], [count("*")], "x", "median"
    )
    actual = b.collect_by_key(result_df, "peer")
    for peer in {row[1] for row in values}:
        non_null = [x for _, group, x in values if group == peer and x is not None]
        assert actual[peer].median == (
            statistics.median(non_null) if non_null else None
        )


def test_leave_one_out_median_is_exact(spark, values):
    finite_rows = [row for row in values if row[2] is not None and abs(row[2]) < 10]
    finite_rows += [(2000 + n, "three", float(n)) for n in range(3)]
    df = b.create_df(spark, "id bigint, peer string, x double", finite_rows)
    actual = b.collect_by_key(
        ordering.with_median_of_others(df, df, ["peer"], "x"), "id"
    )
    for row_id, peer, _ in finite_rows:
        others = [
            x
            for other_id, group, x in finite_rows
            if group == peer and other_id != row_id
        ]
        assert actual[row_id].others == len(others)
        assert actual[row_id].median_of_others == (
            statistics.median(others) if others else None
        )


def test_nearly_equal_values_are_distributed_across_range_buckets(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = col("id")
    value = when(row_id % 3 == 0, 0.07 + row_id * 1e-16).otherwise(row_id / 9000)
    bucketed_df = ordering.with_range_bucket(
        spark.range(9000).select(value.alias("x")), "x"
    )
    bucket_sizes = [
        row["count"] for row in bucketed_df.groupBy("band").count().collect()
    ]
    assert sum(bucket_sizes) == 9000
    assert max(bucket_sizes) < 9000 / 5


def test_peer_ranks_and_composite_score(spark):
    metrics = [
        (1, 0.2, 0.15, 0.20, -0.30, 1.0),
        (2, 0.2, 0.10, 0.10, -0.10, 2.0),
        (3, 0.1, None, 0.15, -0.20, 0.67),
        (4, None, None, 0.05, -0.05, None),
    ]
    analytics_df = b.create_df(
        spark,
        "scheme_code bigint, cagr_3y double, cagr_5y double, annualized_volatility double, "
        "maximum_drawdown double, return_volatility_ratio double, "
        "category_group_clean string, category string",
        [(*row, "Equity Scheme", None) for row in metrics],
    )
    investor_df = rankings.investor_dataset(
        materialize(rankings.fund_rankings(analytics_df))
    )
    assert [row[-7:] for row in b.collect_sorted_tuples(investor_df)] == [
        (1, 1, 4, 4, 2, 10, 3),
        (1, 2, 2, 2, 1, 7, 1),
        (3, 3, 3, 3, 3, 12, 4),
        (4, 3, 1, 1, 4, 9, 2),
    ]
