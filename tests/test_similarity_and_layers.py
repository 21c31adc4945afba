"""Test nearest neighbours and return-volatility Pareto layers against brute-force references."""

import random

import numpy as np
import pytest
from pytest import approx

from navmill.operators import layers, similarity, z_scores
from tests import builders as b

PEERS_SCHEMA = (
    "scheme_code bigint, category_group_clean string, category string, "
    "cagr_3y double, annualized_volatility double"
)


def generate_point_clouds():
    rng = np.random.default_rng(5)
    sparse = rng.normal(size=(150, 3))
    dense = rng.normal(0.5, 1e-6, size=(150, 3))
    return {
        "uneven": np.vstack([sparse, dense, np.full((150, 3), 0.25), [[900, -40, 7]]]),
        "flat_metric": np.column_stack([sparse[:30, :2], np.full(30, 0.1)]),
        "all_equal": np.ones((8, 3)),
        "few": sparse[:3],
        "one": sparse[:1],
        "none": sparse[:0],
    }


@pytest.mark.parametrize("cloud", generate_point_clouds())
def test_similar_funds_match_brute_force_knn(spark, cloud):
    points = generate_point_clouds()[cloud]
    rows = [(code, *point) for code, point in enumerate(points.tolist())] + [
        (-1, None, 1.0, 1.0)
    ]
    varying_features = [feature for feature in points.T if len(set(feature)) > 1]
    expected = []
    for code in range(len(points)):
        z_diffs = [
            (feature - feature[code]) / feature.std(ddof=1)
            for feature in varying_features
        ]
        squared_distances = sum((diff**2 for diff in z_diffs), np.zeros(len(points)))
        nearest = sorted(
            (dist, other)
            for other, dist in enumerate(np.sqrt(squared_distances))
            if other != code
        )
        expected += [
            (code, rank, other, approx(dist))
            for rank, (dist, other) in enumerate(nearest[:5], 1)
        ]
    profiles_df = z_scores.compute_risk_profiles(
        b.create_df(spark, b.PROFILE_METRICS, rows)
    )
    assert (
        b.collect_sorted_tuples(similarity.find_similar_funds(profiles_df)) == expected
    )


def reference_pareto_layers(funds):
    def weakly_dominates(left, right):
        return left[1:3] == right[1:3] and left[3] >= right[3] and left[4] <= right[4]

    layer_by_code, remaining, layer = {}, list(funds), 0
    while remaining := [fund for fund in remaining if fund[0] not in layer_by_code]:
        layer += 1
        for fund in remaining:
            if not any(
                weakly_dominates(other, fund) and other[3:] != fund[3:]
                for other in remaining
            ):
                layer_by_code[fund[0]] = layer
    return layer_by_code


@pytest.mark.parametrize("tile_size", [10_000, 15], ids=["one_tile", "grid"])
def test_pareto_layers_match_non_dominated_sort(spark, tile_size):
    rng = random.Random(6)
    points = [("Equity Scheme", None, rng.random(), rng.random()) for _ in range(200)]
    points += [
        (None, "Equity Scheme", rng.randrange(9), rng.randrange(9)) for _ in range(150)
    ]
    points += [(None, None, -step, step) for step in range(70)]
    points += [("", None, 0, step) for step in range(20)] + [
        ("Debt Scheme", "Cash", 1, 1)
    ]
    funds = [(code, *point) for code, point in enumerate(points)]
    analytics_df = b.create_df(
        spark, PEERS_SCHEMA, [*funds, (-1, None, None, None, 0.0)]
    )
    result_df = layers.compute_pareto_layers(analytics_df, tile_size)
    assert b.collect_sorted_tuples(result_df, "scheme_code", "layer") == sorted(
        reference_pareto_layers(funds).items()
    )


def test_cell_searched_by_outlier_is_split_to_avoid_key_skew(spark):
    cluster = np.random.default_rng(15).normal(size=(800, 3)).tolist()
    rows = [(code, *point) for code, point in enumerate([*cluster, [1e6, 1e6, 1e6]])]
    funds_df = similarity.with_lattice_coordinates(
        z_scores.compute_risk_profiles(b.create_df(spark, b.PROFILE_METRICS, rows))
    )
    keys_df = similarity.build_cell_index(funds_df, [44]).drop("other")
    key_counts = [
        row["count"] for row in keys_df.groupBy(*keys_df.columns).count().collect()
    ]
    assert sum(key_counts) == len(rows)
    assert max(key_counts) < len(rows) / 5


@pytest.mark.parametrize(("slope", "waves"), [(1, 1), (-1, 8)])
def test_correlated_points_produce_bounded_tiles_and_no_empty_waves(
    spark, slope, waves
):
    schema = "scheme_code bigint, peer_group string, cagr_3y double, annualized_volatility double"
    funds_df = b.create_df(
        spark, schema, [(n, "peers", n, slope * n) for n in range(160)]
    )
    tiles = (
        layers.build_tiled_points(funds_df, 20)
        .groupBy("row", "column", "wave")
        .count()
        .collect()
    )
    assert [tile["count"] for tile in tiles] == [20] * 8
    assert len({tile.wave for tile in tiles}) == waves
