"""Tests for NAV break evidence tables and export validation checks."""

import pytest
from pytest import approx

from navmill.errors import InputError
from navmill.operators import investor_analysis, schemes
from navmill.plans import evidence, validation
from navmill.sources.warehouse import Warehouse
from tests import builders as b


def test_break_evidence_classifies_moves_and_compares_to_peers(spark, tmp_path):
    histories = {
        1: [10, 100, 10, 10],
        2: [10, 11, 11, 20],
        3: [10, 12],
        4: [8, 16, 10],
        5: [1, 2],
    }
    rows = [
        b.scheme(code, category=None if code < 4 else str(code)) for code in histories
    ]
    views = {
        "fund_daily_returns": b.daily_returns(spark, histories),
        "fund_universe": schemes.fund_universe(b.master(spark, *rows)),
    }
    warehouse = Warehouse(spark, str(tmp_path), views)
    columns = ("break_type", "context_prices", "outcome", "peers", "peer_median_return")
    expected = [
        (1, b.day(1), "x10", 4, "reversed", 2, approx(0.15)),
        (1, b.day(2), "/10", 4, "lasting", 1, 0.0),
        (2, b.day(3), None, 4, "unknown", 1, 0.0),
        (4, b.day(1), None, 3, "reversed", 0, None),
        (4, b.day(2), None, 3, "unknown", 0, None),
        (5, b.day(1), None, 2, "unknown", 0, None),
    ]
    evidence_df = evidence.export_break_evidence(warehouse, warehouse)
    assert (
        b.collect_sorted_tuples(evidence_df, "scheme_code", "nav_date", *columns)
        == expected
    )
    filtered_df = evidence.export_break_evidence(warehouse, warehouse, codes=[1])
    assert (
        b.collect_sorted_tuples(filtered_df, "scheme_code", "nav_date", *columns)
        == expected[:2]
    )
    assert warehouse.read("break_context").count() == 8


def test_investigation_writes_all_rows_and_derives_date_from_data(
    spark, tmp_path, capsys
):
    long_name = "A fund whose name is much longer than a narrow column of a report"
    history = {"2014-02-10": 10} | {
        -1826 + day: 10 + 10 * (day % 2) for day in range(41)
    }
    universe_df = schemes.fund_universe(
        b.master(spark, b.scheme(1, scheme_name=long_name))
    )
    price_stats_df = investor_analysis.aggregate_price_history(
        b.create_daily_prices(spark, {1: history})
    )
    views = {
        "fund_daily_returns": b.daily_returns(spark, {1: history}),
        "fund_performance": investor_analysis.compute_scheme_metrics(
            universe_df, price_stats_df
        ),
    }
    warehouse = Warehouse(spark, str(tmp_path), views)
    evidence.investigate_nav_breaks(warehouse, warehouse)
    assert warehouse.read("suspect_moves").count() == 40
    assert warehouse.read("suspect_move_context").count() == 40 * 7 - (2 + 1) - (
        1 + 2 + 3
    )
    assert warehouse.read("top_performer_navs").count() == 1 + 12
    assert long_name in capsys.readouterr().out


@pytest.fixture
def damaged(spark):
    """Return exports with injected violations for every validation check."""

    def create_codes_df(*codes):
        return b.create_df(spark, "scheme_code bigint", [(code,) for code in codes])

    return_rows = [
        (1, 10.0, 1.0),
        (1, 10.0, 1.0),
        (2, 10.0, 1.0),
        (3, 0.0, 1.0),
        (3, None, None),
    ]
    dataset_rows = [
        (1, None, 0.1, "5Y+"),
        (2, None, None, "<1Y"),
        (3, 0.1, None, "<1Y"),
        (4, 0.1, 0.1, None),
    ]
    dataset_schema = (
        "scheme_code bigint, return_1y double, cagr_3y double, fund_age_tier string, "
        "scheme_name string, cagr_5y double, annualized_volatility double, "
        "nav_1y_ago double, nav_3y_ago double, nav_5y_ago double"
    )
    return {
        "scheme_master": create_codes_df(1, 1, 1, 2, None, None),
        "nav_master": create_codes_df(1, 1, 2, 7, None),
        "fund_daily_returns": b.create_df(
            spark, "scheme_code bigint, nav double, previous_nav double", return_rows
        ),
        "excluded_schemes": create_codes_df(2, 2, None),
        "fund_analytics": create_codes_df(1, 2, None),
        "investor_fund_dataset": b.create_df(spark, dataset_schema, dataset_rows),
    }


def test_every_check_counts_injected_violations(spark, tmp_path, damaged):
    assert b.collect_sorted_tuples(
        validation.validate_exports(Warehouse(spark, str(tmp_path), damaged))
    ) == [
        ("age_reconciliation", 4, 2, False),
        ("exclusion_proof", 3, 1, False),
        ("key_uniqueness", 6, 2, False),
        ("nav_continuity", 5, 2, False),
        ("nesting", 4, 1, False),
        ("referential_integrity", 5, 2, False),
        ("return_hygiene", 5, 2, False),
    ]


def test_validation_error_lists_missing_columns(spark, tmp_path, damaged):
    incomplete_views = {"fund_daily_returns": damaged["fund_daily_returns"].drop("nav")}
    with pytest.raises(InputError, match="fund_daily_returns.nav"):
        validation.validate_exports(
            Warehouse(spark, str(tmp_path), incomplete_views), ["return_hygiene"]
        )
