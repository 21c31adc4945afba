"""Tests for the ML models using holdout data, injected errors or an independent fit."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, upper, when
from pytest import approx

from navmill.learning import category_group, clusters, plan_option, volatility_forecast
from navmill.learning.training import is_holdout
from navmill.operators.clean_analysis import fund_analytics
from navmill.operators.z_scores import PROFILE_COLUMNS, compute_risk_profiles
from navmill.plans.tables import FundTables
from navmill.queries import sql
from navmill.runtime import materialize
from tests import builders as b


@pytest.fixture(scope="module")
def large(spark):
    """Load the largest scale factor, the only one with enough schemes to evaluate a model."""
    return FundTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def analytics(large):
    return materialize(large.fund_analytics)


def with_test_labels(df, column, label):
    relabelled_df = df.withColumn(
        column, when(is_holdout(), label).otherwise(col(column))
    )
    return relabelled_df.repartition(3)


def test_clusters_are_compact_converged_and_deterministic(analytics):
    clustered_df = clusters.cluster_risk_profiles(compute_risk_profiles(analytics))
    funds_pdf = clustered_df.toPandas().sort_values("z_volatility")
    points = funds_pdf[list(PROFILE_COLUMNS)].to_numpy()
    labels = funds_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    assert (points.mean(axis=0), points.std(axis=0, ddof=1)) == (approx(0), approx(1))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 5)
    )
    assert ((points - centroids[labels]) ** 2).sum() <= baseline_inertia

    rerun_df = clusters.cluster_risk_profiles(
        compute_risk_profiles(analytics.repartition(3))
    )
    columns = ("scheme_code", "cluster_id")
    assert b.collect_sorted_tuples(rerun_df, *columns) == b.collect_sorted_tuples(
        clustered_df, *columns
    )


def test_recovers_synthetic_clusters_despite_duplicates_and_null_metrics(spark):
    rng = np.random.default_rng(12)
    centroids = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, -1), (1, 1, -1)]
    true_labels = [0] * 60 + [1, 2, 3, 4] * 30
    rows = [
        (code, *rng.normal(centroids[label], 0.02 if label else 0).tolist())
        for code, label in enumerate(true_labels)
    ]
    funds_df = b.create_df(spark, b.PROFILE_METRICS, [*rows, (-1, None, 0.1, -0.1)])
    assignments = b.collect_by_key(
        clusters.cluster_risk_profiles(compute_risk_profiles(funds_df))
    )
    assert len(assignments) == len(true_labels)
    label_pairs = {
        (true_labels[code], fund.cluster_id) for code, fund in assignments.items()
    }
    assert sorted(label for _, label in label_pairs) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_funds_than_clusters(analytics, count):
    sample_df = materialize(analytics.dropna(subset="cagr_3y").limit(count))
    assert (
        clusters.cluster_risk_profiles(compute_risk_profiles(sample_df))
        .dropna()
        .count()
        == count
    )


def test_category_classifier_beats_baseline_without_label_leakage(analytics):
    predictions_df = category_group.classify_category_group(analytics)
    funds_pdf = predictions_df.toPandas()
    majority_class = funds_pdf[funds_pdf.split == "train"].category_group_clean.mode()[
        0
    ]
    baseline_accuracy = (
        funds_pdf[funds_pdf.split == "test"].category_group_clean == majority_class
    ).mean()
    holdout_count, accuracy = category_group.holdout_accuracy(predictions_df).first()
    assert holdout_count >= 100
    assert accuracy >= baseline_accuracy + 0.15

    relabelled_df = with_test_labels(analytics, "category_group_clean", "Other Scheme")
    columns = ("scheme_code", "predicted_group")
    rerun_df = category_group.classify_category_group(relabelled_df)
    assert b.collect_sorted_tuples(rerun_df, *columns) == b.collect_sorted_tuples(
        predictions_df, *columns
    )


def test_category_classifier_recovers_missing_and_incorrect_labels(spark):
    rng = np.random.default_rng(13)
    volatility_by_group = {"Equity Scheme": 0.01, "Debt Scheme": 0.0001}
    true_groups = {code: list(volatility_by_group)[code % 2] for code in range(40)}
    labels = true_groups | {1: None, 2: "equity scheme", 10: "Debt Scheme"}
    histories = {
        code: (
            100 * np.cumprod(1 + rng.normal(2e-4, volatility_by_group[group], 61))
        ).tolist()
        for code, group in true_groups.items()
    }
    short_history_code = 41
    schemes = [
        b.scheme(code, category_group_clean=label) for code, label in labels.items()
    ]
    master_df = b.master(spark, b.scheme(short_history_code), *schemes)
    returns_df = b.daily_returns(spark, histories | {short_history_code: [10] * 60})
    predictions = b.collect_by_key(
        category_group.classify_category_group(fund_analytics(returns_df, master_df))
    )
    assert {
        code: fund.predicted_group for code, fund in predictions.items()
    } == true_groups
    assert [predictions[code].split for code in (1, 2, 3, 10)] == ["unlabelled"] * 2 + [
        "train",
        "test",
    ]


@pytest.mark.parametrize(
    ("label", "answer"), [("Debt Scheme", "Debt Scheme"), ("Gilt", None)]
)
def test_category_classifier_handles_one_or_no_classes(analytics, label, answer):
    constant_label_df = analytics.withColumn("category_group_clean", lit(label))
    predictions_df = category_group.classify_category_group(constant_label_df)
    assert set(b.collect_sorted_tuples(predictions_df, "predicted_group")) == {
        (answer,)
    }


def test_plan_option_classifier_is_accurate_and_case_insensitive(large):
    predictions_df = plan_option.classify_plan_option(large.schemes)
    for target in plan_option.VALID_LABELS:
        holdout_count, accuracy = plan_option.held_out_accuracy(
            predictions_df, target
        ).first()
        assert holdout_count >= 100
        assert accuracy >= 0.95

    uppercased_holdout_name = when(is_holdout(), upper("scheme_name")).otherwise(
        col("scheme_name")
    )
    relabelled_df = with_test_labels(large.schemes, "scheme_option", "Bonus")
    rerun_df = plan_option.classify_plan_option(
        relabelled_df.withColumn("scheme_name", uppercased_holdout_name)
    )
    columns = ("scheme_code", "predicted_plan", "predicted_option")
    assert b.collect_sorted_tuples(rerun_df, *columns) == b.collect_sorted_tuples(
        predictions_df, *columns
    )


def test_plan_option_classifier_recovers_missing_labels_despite_misleading_tokens(
    spark,
):
    fund_names = [
        "Oak Growth Fund",
        "Elm Dividend Yield Fund",
        'Ash "Gilt"\nFund',
        "Yew Fund",
    ]
    plans = {
        "Direct Plan": "Direct",
        "Dir": "Direct",
        "Regular": "Regular",
        "": "Regular",
    }
    options = {
        "Growth": "Growth",
        "(G)": "Growth",
        "Dividend": "IDCW",
        "Bonus": "Bonus",
    }
    variants = list(itertools.product(fund_names, plans, options)) * 5
    rows = [
        b.scheme(
            code,
            scheme_name=" – ".join(name_parts),
            scheme_plan=plans[name_parts[1]] if code % 7 else "direct ",
            scheme_option=options[name_parts[2]] if code % 11 else None,
        )
        for code, name_parts in enumerate(variants)
    ]
    predictions_df = plan_option.classify_plan_option(b.master(spark, *rows))
    assert b.collect_sorted_tuples(
        predictions_df, "scheme_code", "predicted_plan", "predicted_option"
    ) == [
        (code, plans[plan], options[option])
        for code, (_, plan, option) in enumerate(variants)
    ]


def test_plan_option_classifier_handles_one_or_no_classes(spark):
    master_df = b.master(
        spark,
        b.scheme(1, scheme_option="growth"),
        b.scheme(2, scheme_name=None, scheme_plan="Regular"),
        b.scheme(5, scheme_plan="Regular"),
    )
    predictions_df = plan_option.classify_plan_option(master_df)
    assert b.collect_sorted_tuples(
        predictions_df, "scheme_code", "predicted_plan", "predicted_option"
    ) == [
        (1, "Direct", None),
        (5, "Direct", None),
    ]


@pytest.mark.parametrize("levels", [[], [0.0] * 9, [0.01 * n for n in range(9)]])
def test_forecast_is_null_for_collinear_features(spark, levels):
    schema = (
        "scheme_code bigint, month date, volatility double, "
        "volatility_1 double, volatility_2 double, volatility_3 double"
    )
    train_rows = [(1, b.day(0), 0.3, level, level, level**2) for level in levels]
    examples_df = b.create_df(
        spark, schema, [*train_rows, (1, b.day(31), 0.1, 0.2, 0.3, 0.4)]
    )
    model = volatility_forecast.fit(examples_df, before=b.day(31))
    assert b.collect_sorted_tuples(
        volatility_forecast.forecast(examples_df, model, b.day(31))
    ) == [(1, b.day(31), 0.1, 0.2, None)]
