"""Tests for volatility, downside risk and drawdowns."""

import math
import random
import statistics

import numpy as np
from pytest import approx

from navmill.operators import clipping, risk, yearly_risk
from navmill.queries import clean
from tests import builders as b
from tests import executed

ANNUALIZATION_FACTOR = math.sqrt(252)


def create_returns_df(spark, series):
    rows = [
        (code, b.day(index), b.to_price(1), float(value))
        for code, values in series.items()
        for index, value in enumerate(values)
    ]
    schema = "scheme_code bigint, nav_date date, previous_nav decimal(18,4), daily_return double"
    return b.create_df(spark, schema, rows)


def test_risk_metrics_for_known_series(spark):
    returns_df = b.daily_returns(
        spark, {1: [100, 110, 99, 99, 118.8], 2: [5], 3: [4, 5]}
    )
    actual = b.collect_by_key(risk.compute_risk_metrics(returns_df))
    assert tuple(actual[1])[1:] == approx(
        (4, 0.05, 0.129099, 2.049390, -0.1, 0.2, 2, 1, 0.5, 0.05, 0.793725), abs=1e-6
    )
    assert 2 not in actual
    assert (actual[3].daily_volatility, actual[3].downside_deviation) == (None, 0)


def test_drawdown_episodes_end_on_recovery_to_peak(spark):
    daily_df = b.create_daily_prices(
        spark, {1: [10, 10, 8, 9, 8, 10, 12, 6, 9], 2: [1, 2, 2]}
    )
    assert b.collect_sorted_tuples(risk.drawdown_episodes(daily_df)) == [
        (1, b.day(1), b.day(2), b.day(5), approx(-0.2), 4),
        (1, b.day(6), b.day(7), None, -0.5, 2),
    ]
    assert b.collect_sorted_tuples(risk.compute_max_drawdown(daily_df)) == [
        (1, -0.5),
        (2, 0),
    ]


def test_rolling_volatility_is_unaffected_by_outliers_outside_window(spark):
    rng = random.Random(1)
    window_size = 7
    series = {
        1: [rng.gauss(0, 0.01) for _ in range(40)],
        2: [4999, -0.99] + [2e-4 + rng.gauss(0, 1e-7) for _ in range(20)] + [0] * 12,
        3: [0.01] * (window_size - 1),
    }
    expected = []
    for code, values in series.items():
        for end in range(window_size, len(values) + 1):
            window = values[end - window_size : end]
            deviations = statistics.stdev(window), math.sqrt(
                sum(min(r, 0) ** 2 for r in window) / window_size
            )
            annualized = (
                approx(value * ANNUALIZATION_FACTOR, rel=1e-9, abs=0)
                for value in deviations
            )
            expected.append((code, b.day(end - 1), *annualized))
    assert (
        b.collect_sorted_tuples(
            risk.rolling_volatility(create_returns_df(spark, series), window_size)
        )
        == expected
    )


def reference_sigma_clip(values):
    retained, iterations = list(values), 0
    while len(set(retained)) > 1:
        mean, threshold = statistics.fmean(retained), 5 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    volatilities = [
        statistics.stdev(v) * ANNUALIZATION_FACTOR if len(v) > 1 else None
        for v in (values, retained)
    ]
    return len(values), len(retained), iterations, *volatilities


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = np.random.default_rng(2)
    series = {
        1: [0.1],
        2: [0.1] * 30,
        3: [0.0] * 60 + [9.0],
        4: [*rng.normal(0, 1e-3, 200), *(10.0**power for power in range(-1, 12))],
        5: list(rng.standard_t(2, 900) / 100),
    }
    actual = b.collect_by_key(
        clipping.compute_clipped_volatility(create_returns_df(spark, series))
    )
    for code, values in series.items():
        assert tuple(actual[code])[1:] == approx(
            reference_sigma_clip(list(map(float, values)))
        )
    assert actual[4].rounds == 13


def test_combined_yearly_summaries_match_full_history_metrics(spark):
    rng = random.Random(3)
    histories = {
        code: {
            day: rng.randrange(50, 150) for day in sorted(rng.sample(range(2000), size))
        }
        for code, size in enumerate([1, 2, 3, 5, 8, 200])
    }
    summaries_df = yearly_risk.summarize_years(b.create_daily_prices(spark, histories))
    actual = b.collect_by_key(yearly_risk.combine_yearly_summaries(summaries_df))
    for code, history in histories.items():
        navs = np.array(list(history.values()))
        returns = navs[1:] / navs[:-1] - 1
        drawdowns = navs / np.maximum.accumulate(navs) - 1
        volatility = (
            returns.std(ddof=1) * ANNUALIZATION_FACTOR if len(returns) > 1 else None
        )
        assert tuple(actual[code])[1:4] == (
            b.day(max(history)),
            int(navs[-1]),
            len(returns),
        )
        assert tuple(actual[code])[4:] == approx(
            (volatility, drawdowns[-1], drawdowns.min())
        )


def test_rolling_volatility_partition_count_scales_with_input_size(spark, tmp_path):
    small_df, large_df = (
        clean.rolling_volatility(
            spark, b.write_large_tables(tmp_path / str(size), size)
        )
        for size in (1, 66)
    )
    assert (
        executed.count_scheme_partitions(small_df),
        executed.count_scheme_partitions(large_df),
    ) == (8, 16)
    assert b.collect_sorted_tuples(large_df) == b.collect_sorted_tuples(small_df)
    assert large_df.count() == 1200 - 252
