"""Tests for the clean and investor analyses, including their intentional differences."""

import pytest
from pytest import approx

from navmill.operators import (
    breaks,
    clean_analysis,
    investor_analysis,
    lookbacks,
    quality,
    returns,
)
from navmill.runtime import materialize
from tests import builders as b

LONG, YOUNG, SINGLE, UNPRICED, ZERO_INSIDE, ZERO_FIRST, ZERO_LAST, NEGATIVE, BROKEN = (
    range(1, 10)
)
HISTORIES = {
    LONG: {
        "2016-09-05": 50,
        "2021-09-03": 100,
        "2021-09-06": 101,
        "2023-09-05": 125,
        "2025-09-04": 160,
        "2025-09-05": None,
        "2026-09-05": 200,
    },
    YOUNG: {"2026-03-05": 10, "2026-09-05": 11},
    SINGLE: [10],
    ZERO_INSIDE: [100, 110, None, 99, 0, 99, 118.8],
    ZERO_FIRST: [0, 10, 11],
    ZERO_LAST: {"2020-01-01": 10, "2026-09-05": 0},
    NEGATIVE: {"2020-01-01": 10, "2026-09-05": -1},
    BROKEN: {
        "2021-09-01": 100,
        "2022-08-01": 104,
        "2022-08-02": 1040,
        "2026-09-05": 1318,
    },
}


@pytest.fixture(scope="module")
def tables(spark):
    daily_df = b.create_daily_prices(spark, HISTORIES)
    universe_df = b.universe(spark, *range(1, 10))
    clean_returns_df = breaks.clean_returns(returns.daily_returns(daily_df))
    metrics_df = investor_analysis.compute_scheme_metrics(
        universe_df, investor_analysis.aggregate_price_history(daily_df)
    )
    return materialize(
        clean_analysis.fund_analytics(clean_returns_df, universe_df)
    ), materialize(metrics_df)


@pytest.fixture(scope="module")
def clean(tables):
    return b.collect_by_key(tables[0])


@pytest.fixture(scope="module")
def investor(tables):
    return b.collect_by_key(tables[1])


def test_lookbacks_use_latest_price_on_or_before_target_date(clean, investor):
    fund = clean[LONG]
    assert (fund.cagr_3y, fund.cagr_5y, fund.cagr_10y) == approx(
        (0.169607, 0.148698, 0.148698), abs=1e-6
    )
    assert investor[LONG].cagr_since_inception == approx(0.148720, abs=1e-6)


def test_only_clean_analysis_skips_null_lookback_price(tables, clean, investor):
    assert (clean[LONG].return_1y, investor[LONG].return_1y) == (0.25, None)
    assert set(b.collect_by_key(quality.find_nesting_violations(tables[1]))) == {LONG}


def test_returns_are_null_for_insufficient_history(clean, investor):
    for fund in clean[YOUNG], investor[YOUNG]:
        assert (fund.return_1y, fund.cagr_3y, fund.cagr_5y) == (None, None, None)


def test_handles_schemes_with_one_or_no_prices(clean, investor):
    single_price_fund = clean[SINGLE]
    assert (
        single_price_fund.trading_days,
        single_price_fund.positive_days,
        single_price_fund.maximum_drawdown,
    ) == (None, None, 0)
    assert investor[SINGLE].maximum_drawdown is None
    assert investor[SINGLE].cagr_since_inception is None
    assert UNPRICED not in clean
    assert investor[UNPRICED].latest_nav is None


def test_only_investor_analysis_includes_non_positive_prices(clean, investor):
    assert clean[ZERO_INSIDE].maximum_drawdown == approx(-0.1)
    assert investor[ZERO_INSIDE].maximum_drawdown == -1
    assert investor[ZERO_INSIDE].annualized_volatility == approx(2.049390)
    assert investor[ZERO_FIRST].cagr_since_inception is None
    assert (investor[ZERO_LAST].cagr_3y, investor[ZERO_LAST].cagr_since_inception) == (
        -1,
        None,
    )
    assert (investor[NEGATIVE].return_1y, investor[NEGATIVE].cagr_3y) == (
        approx(-1.1),
        None,
    )


def test_nav_break_inflates_investor_cagr_and_excludes_scheme_from_clean_table(
    clean, investor
):
    assert investor[BROKEN].cagr_5y > 0.6
    assert [code for code, fund in investor.items() if fund.has_break] == [BROKEN]
    assert BROKEN not in clean


def test_leak_check_detects_excluded_scheme(spark, tables):
    excluded_df = b.create_df(spark, "scheme_code bigint", [(BROKEN,)])
    assert [
        quality.count_exclusion_leaks(df, excluded_df).first()[0] for df in tables
    ] == [0, 1]


def test_reconciliation_reports_reason_for_each_difference(tables):
    differences = b.collect_sorted_tuples(
        quality.reconcile_analytics(*tables), "scheme_code", "metric", "reason"
    )
    assert (LONG, "return_1y", "price_rules") in differences
    assert (BROKEN, "cagr_5y", "excluded") in differences
    assert not [row for row in differences if row[0] in (YOUNG, UNPRICED)]


def test_leap_day_lookback_targets_february_28(spark):
    daily_df = b.create_daily_prices(
        spark, {1: {"2023-02-27": 4, "2023-03-01": 5, "2024-02-29": 6, 400: None}}
    )
    assert b.collect_sorted_tuples(lookbacks.horizon_navs(daily_df)) == [
        (1, b.day("2024-02-29"), "1Y", b.day("2023-02-28"), 4, b.day("2023-02-27"))
    ]
