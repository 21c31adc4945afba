"""Tests for daily, calendar and rolling returns, price breaks and large moves."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from navmill.operators import breaks, market, moves, returns, risk
from tests import builders as b


def test_daily_returns_skip_null_and_zero_prices(spark):
    returns_df = b.daily_returns(spark, {1: [100, 110, None, 99, 0, 99, 118.8]})
    values = [
        row[1]
        for row in b.collect_sorted_tuples(returns_df, "nav_date", "daily_return")
    ]
    assert values == approx([None, 0.1, -0.1, 0, 0.2])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(1, 10**6), min_size=1, max_size=20),
        min_size=5,
        max_size=20,
    )
)
def test_returns_compound_and_drawdowns_stay_in_range(spark, series):
    returns_df = b.daily_returns(spark, dict(enumerate(series)))
    assert all(
        -1 < row.drawdown <= 0
        for row in risk.compute_drawdown_series(returns_df).collect()
    )
    rows = returns_df.collect()
    for code, navs in enumerate(series):
        growth_factors = [
            1 + (row.daily_return or 0) for row in rows if row.scheme_code == code
        ]
        assert math.prod(growth_factors) == approx(navs[-1] / navs[0])


def test_period_return_is_based_on_first_price_in_period(spark):
    daily_df = b.create_daily_prices(
        spark, {1: {"2025-01-02": 100, "2025-01-31": 110, "2025-02-03": 121}}
    )
    monthly_df = returns.compute_monthly_returns(daily_df)
    assert b.collect_sorted_tuples(monthly_df, "month", "monthly_return") == [
        (b.day("2025-01-01"), approx(0.1)),
        (b.day("2025-02-01"), 0),
    ]
    assert b.collect_sorted_tuples(returns.compute_annual_returns(monthly_df)) == [
        (1, 2025, 100, 121, approx(0.21))
    ]


def test_rolling_returns_handle_leap_day(spark):
    history = {
        "2023-02-28": 10,
        "2023-03-01": 11,
        "2024-02-28": 20,
        "2024-02-29": 30,
        "2025-02-28": 50,
        "2025-03-01": 60,
    }
    rolling_df = returns.rolling_returns(
        b.create_daily_prices(spark, {1: history}), years=[1]
    )
    assert [
        row[1] for row in b.collect_sorted_tuples(rolling_df, "nav_date", "return_1y")
    ] == [
        None,
        None,
        1.0,
        2.0,
        1.5,
        1.0,
    ]


def test_break_ratio_bounds_are_inclusive(spark):
    navs_by_break_type = {
        "x10": [800, 1000, 1200],
        "x100": [8000, 10000, 12000],
        "/10": [8, 10, 12.5],
        "/100": [0.8, 1, 1.25],
        None: [799.99, 1200.01, 200, 5000, 50],
    }
    cases = [
        (break_type, nav)
        for break_type, navs in navs_by_break_type.items()
        for nav in navs
    ]
    returns_df = b.daily_returns(
        spark, {code: [100, nav] for code, (_, nav) in enumerate(cases)}
    )
    breaks_df = breaks.with_break_type(breaks.detect_nav_discontinuities(returns_df))
    assert b.collect_sorted_tuples(breaks_df, "scheme_code", "break_type") == [
        (code, break_type) for code, (break_type, _) in enumerate(cases) if break_type
    ]
    assert moves.filter_large_moves(returns_df).count() == len(cases)


def test_clean_returns_exclude_entire_history_of_scheme_with_break(spark):
    returns_df = b.daily_returns(spark, {1: [10, 100, 10, 11], 2: [10, 20], 3: [5]})
    assert b.collect_sorted_tuples(breaks.clean_returns(returns_df), "scheme_code") == [
        (2,),
        (2,),
        (3,),
    ]
    assert b.collect_sorted_tuples(breaks.summarize_series(returns_df)) == [
        ("all", 7, 3, b.day(0), b.day(3), 4, 1, approx(1 / 3)),
        ("clean", 3, 2, b.day(0), b.day(1), 1, 0, 0),
    ]


def test_series_summary_includes_both_stages_for_empty_input(spark):
    assert b.collect_sorted_tuples(
        breaks.summarize_series(b.daily_returns(spark, {}))
    ) == [(stage, 0, 0, None, None, 0, 0, None) for stage in ("all", "clean")]


def test_break_context_repeats_prices_in_overlapping_windows(spark):
    returns_df = b.daily_returns(spark, {1: {0: 8, 1: 10, 4: 20, 5: 10, 8: 10, 9: 10}})
    actual = b.collect_sorted_tuples(
        moves.break_context(returns_df), "move_date", "nav_date"
    )
    expected = [(4, 1), (4, 4), (4, 5), (5, 4), (5, 5), (5, 8)]
    assert actual == [
        (b.day(move_day), b.day(nav_day)) for move_day, nav_day in expected
    ]


def test_largest_moves_break_ties_by_date(spark):
    returns_df = b.daily_returns(spark, {1: [16, 24, 12, 13]})
    assert b.collect_sorted_tuples(
        moves.get_largest_moves(returns_df, k=2), "position", "daily_return_pct"
    ) == [
        (1, 50),
        (2, -50),
    ]


def test_review_periods_handle_leap_day():
    assert moves.get_five_year_review_periods(b.day("2024-02-29")) == [
        (b.day("2019-02-17"), b.day("2019-03-05")),
        (b.day("2024-02-18"), dt.date.max),
    ]


def test_category_index_skips_months_without_prior_month_close(spark):
    closes = {"2024-01-31": 10, "2024-02-29": 12, "2024-04-30": 50, "2024-05-31": 25}
    monthly_df = returns.compute_monthly_returns(
        b.create_daily_prices(spark, {1: closes})
    )
    index_df = market.build_category_index(monthly_df, b.universe(spark, 1))
    assert b.collect_sorted_tuples(index_df, "month", "index_level") == [
        (b.day("2024-02-01"), approx(120)),
        (b.day("2024-05-01"), approx(60)),
    ]
