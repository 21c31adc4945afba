"""Test summaries, leaderboards and market analyses against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from navmill.operators import (
    leaderboards,
    market,
    profiling,
    quality,
    rankings,
    savings,
    summaries,
)
from navmill.queries import clean, sql
from tests import builders as b
from tests.compare import assert_same_table, run_sql

EQUITY, DEBT = "Equity Scheme", "Debt Scheme"


def approx_rows(rows):
    return [approx(row) for row in rows]


@pytest.fixture(scope="module")
def funds(spark):
    """Sample funds: 1 and 2 tie on CAGR, 5 has a null AMC and group, 6 is too new for a CAGR."""
    schema = (
        "scheme_code bigint, amc string, category_group_clean string, scheme_plan string, "
        "scheme_option string, is_active boolean, cagr_3y double, annualized_volatility double, "
        "aaum_cr_quarterly_avg double"
    )
    rows = [
        (1, "Alder", EQUITY, "Direct", "Growth", True, 0.20, 0.10, 100.0),
        (2, "Alder", EQUITY, "Regular", "Growth", True, 0.20, 0.20, 300.0),
        (3, "Alder", EQUITY, "Direct", "IDCW", False, 0.10, 0.20, None),
        (4, "Alder", DEBT, "Direct", "Growth", True, 0.06, 0.02, 50.0),
        (5, None, None, "Regular", "IDCW", True, 0.15, 0.30, None),
        (6, "Birch", DEBT, "Direct", "Growth", True, None, 0.04, 10.0),
    ]
    cagr = col("cagr_3y")
    volatility = col("annualized_volatility")
    return b.create_df(spark, schema, rows).withColumns(
        {
            **dict.fromkeys(["scheme_name", "category", "category_sub"], lit("Any")),
            **dict.fromkeys(["overall_category_rank", "return_rank_3y"], lit(1)),
            "risk_adjusted_rank": lit(1),
            "return_1y": cagr * 2,
            "cagr_5y": cagr / 3,
            "maximum_drawdown": -volatility,
            "return_volatility_ratio": cagr / volatility,
            "has_break": col("scheme_code") == 1,
        }
    )


def test_category_and_amc_summaries_ignore_null_values_and_keep_null_keys(funds):
    common_cols = ("scheme_count", "avg_cagr_3y", "avg_max_drawdown", "total_aum_cr")
    categories_df = summaries.summarize_categories(funds)
    assert b.collect_sorted_tuples(
        categories_df, "category_group_clean", *common_cols, "avg_aum_cr"
    ) == approx_rows(
        [
            (None, 1, 0.15, -0.3, None, None),
            (DEBT, 2, 0.06, -0.03, 60, 30),
            (EQUITY, 3, 0.5 / 3, -0.5 / 3, 400, 200),
        ]
    )
    assert b.collect_sorted_tuples(
        summaries.summarize_amcs(funds), "amc", *common_cols
    ) == approx_rows(
        [
            (None, 1, 0.15, -0.3, None),
            ("Alder", 4, 0.14, -0.13, 450),
            ("Birch", 1, None, -0.04, 10),
        ]
    )


def test_amc_analytics_interpolate_median_for_even_count(funds):
    assert b.collect_sorted_tuples(
        summaries.compute_amc_analytics(funds)
    ) == approx_rows(
        [
            (None, 1, 1, 0, 0, 0, 0, 0.15, 0.15, 0.3, -0.3, None),
            ("Alder", 4, 3, 3, 1, 0, 0, 0.14, 0.15, 0.13, -0.13, math.sqrt(0.0152 / 3)),
        ]
    )


def test_percentages_are_rounded_not_truncated(funds):
    assert b.collect_sorted_tuples(summaries.compute_category_distribution(funds)) == [
        (None, 1, 1, 15.0, 15.0, 30.0),
        (DEBT, 2, 2, 6.0, 6.0, 3.0),
        (EQUITY, 3, 2, 16.67, 20.0, 16.67),
    ]


def test_plans_and_options_are_compared_side_by_side(funds):
    plans_df = summaries.compare_direct_to_regular(funds).drop(
        "category", "category_sub"
    )
    assert b.collect_sorted_tuples(plans_df) == approx_rows(
        [
            (None, 0, 1, None, 0.15, None, 0.15),
            (DEBT, 1, 0, 0.06, None, 0.06, None),
            (EQUITY, 2, 1, 0.15, 0.2, 0.15, 0.2),
        ]
    )
    assert b.collect_sorted_tuples(
        summaries.compare_growth_to_idcw(funds)
    ) == approx_rows(
        [(None, 0, 1, None, 0.15), (DEBT, 1, 0, 0.06, None), (EQUITY, 2, 1, 0.2, 0.1)]
    )


def test_leaderboards_break_ties_by_scheme_code_and_exclude_nulls(funds):
    def collect_in_rank_order(top_df, *columns):
        return [
            row[1:]
            for row in b.collect_sorted_tuples(
                top_df, "position", "scheme_code", *columns
            )
        ]

    assert collect_in_rank_order(leaderboards.top_funds_3y(funds)) == [
        (1,),
        (2,),
        (5,),
        (3,),
        (4,),
    ]
    assert collect_in_rank_order(
        leaderboards.get_top_funds_5y(funds, 1), "cagr_5y_pct"
    ) == [(1, 6.67)]
    assert collect_in_rank_order(leaderboards.top_risk_adjusted(funds, 3)) == [
        (4,),
        (1,),
        (2,),
    ]
    assert collect_in_rank_order(
        leaderboards.get_top_funds_in_group(funds), "cagr_5y_pct", "max_drawdown_pct"
    ) == [
        (1, 6.67, -10.0),
        (2, 6.67, -20.0),
        (3, 3.33, -20.0),
    ]


def test_top_amcs_require_active_scheme_and_sort_null_amc_last_on_ties(spark):
    schema = (
        "amc string, active_schemes bigint, median_3y_cagr double, average_3y_cagr double, "
        "average_volatility double, average_maximum_drawdown double"
    )
    rows = [
        (None, 1, 0.1),
        ("Birch", 2, 0.1, 0.12346, 0.2, -0.45678),
        ("Cedar", 0, 0.9),
    ]
    assert b.collect_sorted_tuples(
        leaderboards.get_top_amcs_by_cagr(b.create_df(spark, schema, rows))
    ) == [
        (1, "Birch", 2, 10.0, 12.35, 20.0, -45.68),
        (2, None, 1, 10.0, None, None, None),
    ]


def test_break_impact_metrics(funds):
    equity = b.collect_by_key(
        market.compute_break_impact(funds), "category_group_clean"
    )[EQUITY]
    assert equity[1:] == approx((3, 1, 0.5 / 9, 0.05, 0.5 / 3, 0.2, -0.5 / 3, -0.2))


def test_survivorship_bias_compares_all_schemes_to_active_schemes(spark, funds):
    rows = [(1, 2024, 0.3), (2, 2024, 0.1), (3, 2024, -0.4), (3, 2023, 0.2)]
    annual_df = b.create_df(
        spark, "scheme_code bigint, year bigint, annual_return double", rows
    )
    assert b.collect_sorted_tuples(
        market.compute_survivorship_bias(annual_df, funds)
    ) == approx_rows([(EQUITY, 2023, 1, 0, 0.2, None), (EQUITY, 2024, 3, 2, 0.0, 0.2)])


def test_exclusion_audit_flags_schemes_missing_from_manual_list(spark):
    code_lists = [[1, 2], [2, 2, 3, None], [3, 4], [1, 2, 3, 4]]
    audit_df = quality.build_exclusion_audit(
        *(b.create_df(spark, "scheme_code bigint", zip(codes)) for codes in code_lists)
    )
    assert b.collect_sorted_tuples(audit_df) == [
        (1, True, False, False, True, True),
        (2, True, True, False, True, False),
        (3, False, True, True, True, False),
    ]


def test_rank_history_keeps_ties_and_resets_previous_rank_after_gap(spark):
    histories = {
        1: {"2021-01-01": 10, "2024-01-31": 80, "2024-02-29": 10},
        2: {"2021-01-01": 5, "2024-01-05": 5, "2024-01-30": 40, "2024-03-01": 40},
        3: {"2021-01-01": 10, "2024-01-31": 10, "2024-02-29": 270},
    }
    result_df = rankings.build_rank_history(
        b.create_daily_prices(spark, histories), b.universe(spark, *histories)
    )
    assert [row[4:] for row in b.collect_sorted_tuples(result_df)] == approx_rows(
        [
            (1, 3, 1, None),
            (0, 2, 2, 1),
            (1, 3, 1, None),
            (1, 1, 1, None),
            (0, 3, 3, None),
            (2, 2, 1, 3),
        ]
    )


def test_missing_cell_counts_include_null_markers_and_rank_descending(spark):
    rows = [("NA", "x", 1), ("", " ", None), (None, "null", 3)]
    result_df = profiling.count_missing_cells(
        b.create_df(spark, "name string, house string, code int", rows)
    )
    assert b.collect_sorted_tuples(result_df) == [
        ("code", 3, 1, 2),
        ("house", 3, 1, 3),
        ("name", 3, 3, 1),
    ]


def test_beta_is_two_when_fund_moves_twice_as_much_as_peers(spark):
    def compound_returns(returns):
        return [math.prod(1 + r for r in returns[:n]) for n in range(len(returns) + 1)]

    peer_returns = [0.02, -0.02] * 6
    returns_by_code = {
        1: [2 * r + 0.01 for r in peer_returns],
        2: peer_returns,
        3: peer_returns,
        4: peer_returns[:11],
    }
    rows = [
        (code, b.day(f"{2024 + month // 12}-{month % 12 + 1:02d}-01"), ending_nav)
        for code, fund_returns in returns_by_code.items()
        for month, ending_nav in enumerate(compound_returns(fund_returns))
    ]
    monthly_df = b.create_df(
        spark, "scheme_code bigint, month date, ending_nav double", rows
    )
    metrics = b.collect_by_key(
        market.compute_peer_benchmark_metrics(
            monthly_df, b.universe(spark, *returns_by_code)
        )
    )
    assert metrics.keys() == {1, 2, 3}
    assert metrics[1][3:] == approx((12, 2, 0.12, 0.02 * math.sqrt(12 / 11 * 12)))


def test_savings_plan_uses_nav_as_of_each_payment_date(spark):
    histories = {
        1: {"2019-01-01": 7, "2024-03-31": 7},
        2: {"2023-03-31": 10, "2024-02-29": 20, "2024-03-01": 99, "2024-03-31": 40},
        3: {"2023-04-01": 10, "2024-03-31": 10},
    }
    plans_df = savings.savings_plan_returns(b.create_daily_prices(spark, histories))
    assert b.collect_sorted_tuples(
        plans_df, "scheme_code", "horizon", "payments", "final_value"
    ) == [
        (1, "1Y", 12, 12),
        (1, "3Y", 36, 36),
        (1, "5Y", 60, 60),
        (2, "1Y", 12, 2 + 11 * 4),
    ]
    assert (
        b.collect_sorted_tuples(
            plans_df.filter("scheme_code = 1"), "money_weighted_return"
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_savings_plans_match_sql_and_returns_compound_to_final_value(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sort_keys = [("scheme_code", "ascending"), ("horizon", "ascending")]
    actual = clean.savings_plan_returns(spark, input_dir).toArrow().sort_by(sort_keys)
    expected = run_sql(sql.statement("savings_plan_values"), input_dir).sort_by(
        sort_keys
    )
    assert_same_table(
        actual.drop("money_weighted_return"), expected.drop("days_invested")
    )
    for plan, days_invested in zip(
        actual.to_pylist(), expected["days_invested"].to_pylist()
    ):
        future_value = sum(
            (1 + plan["money_weighted_return"]) ** (days / 365.25)
            for days in days_invested
        )
        assert future_value == approx(plan["final_value"], rel=1e-9)
