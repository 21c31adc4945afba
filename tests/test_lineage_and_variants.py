"""Tests for linking schemes by ISIN (lineage) and by name and price history (variants)."""

import random

import numpy as np
from pytest import approx

from navmill.operators import lineage, variants
from navmill.operators.prices import cast_navs
from navmill.runtime import ScratchTable
from tests import builders as b
from tests import executed


def isin(number):
    """Return a synthetic ISIN."""
    return f"ZZ{number:010d}"


def test_lineage_resolves_long_chains_and_ignores_placeholders(spark):
    chain = random.Random(7).sample(range(100, 400), 300)
    rows = [
        b.scheme(code, isin=isin(n), isin2=isin(n + 1)) for n, code in enumerate(chain)
    ]
    rows += [b.scheme(1, isin="-"), b.scheme(2, isin="-", isin2=f"{isin(0)}\n")]
    rows += [b.scheme(None, isin=isin(0), isin2=isin(900)), b.scheme(3, isin=isin(900))]
    nav_rows = [
        b.nav_row(code, 0, 1, f" {isin(900).lower()} ") for code in range(500, 600)
    ]
    lineage_df = lineage.build_scheme_lineage(
        b.raw(spark, "nav_history", [*nav_rows, b.nav_row(4, None, None)]),
        b.master(spark, *rows),
    )
    components = [chain, [1], [2], [4], [3, *range(500, 600)]]
    assert b.collect_sorted_tuples(lineage_df) == sorted(
        (code, min(codes), len(codes)) for codes in components for code in codes
    )


def test_normalize_fund_name_strips_only_plan_and_option(spark):
    expected = {
        "Oak Dividend Yield Fund - Direct Plan - Growth": "oak dividend yield fund",
        "OAK\xa0GROWTH FUND – (G) – Reg": "oak growth fund",
        'Oak "Term" Fund Series 4, 90 Days-Quarterly IDCW A\\B': "oak term fund series 4 90 days",
        "Oak Gold Fund (formerly Elm Growth Fund) Dir": "oak gold fund",
        "Oak Gold ETF Regular Plan Bonus ": "oak gold etf",
        " - ": None,
        None: None,
    }
    names_df = b.create_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(names_df.select("name", variants.normalize_fund_name("name")).collect())
        == expected
    )


def test_variants_must_match_on_name_and_returns(spark):
    rng = np.random.default_rng(8)
    market_returns = rng.normal(0, 0.01, 120)
    returns_a, returns_b, returns_c = (
        market_returns + rng.normal(0, 0.004, 120) for _ in range(3)
    )
    payouts = np.where(np.arange(120) % 20 == 10, -0.02, 0)

    def build_navs(daily_returns, decimals=4):
        return np.round(40 * np.cumprod(1 + daily_returns), decimals).tolist()

    schemes = {
        1: ("Oak Prime Fund - Direct - Growth", build_navs(returns_a)),
        2: ("OAK PRIME FUND REGULAR GROWTH", build_navs(returns_a - 4e-5, decimals=2)),
        3: ("Oak Prime Fund - Reg - IDCW", build_navs(returns_a + payouts)),
        4: ("Oak Prime Fund - Direct - Growth", build_navs(returns_b)),
        5: ("Oak Prime Fund - Retail Plan - (G)", build_navs(returns_b - 4e-5)),
        6: ("Oak Prime Fund - Bonus", []),
        7: ("Elm Fund - Direct - Growth", build_navs(returns_c)),
        8: ("Elm Fund - Regular - Growth", [10]),
        9: ("Ash Fund - Direct - Growth", build_navs(returns_c)),
        10: (None, build_navs(returns_c)),
        11: (None, build_navs(returns_c)),
        12: ("Ash Fund - Regular - Growth", build_navs(returns_c)),
    }
    amcs = dict.fromkeys(schemes, "Alder") | {2: "ALDER ", 3: None, 12: "Birch"}
    rows = [
        b.scheme(code, scheme_name=schemes[code][0], amc=amcs[code]) for code in schemes
    ]
    master_df = b.master(spark, *rows)
    returns_df = b.daily_returns(
        spark, {code: history for code, (_, history) in schemes.items()}
    )
    variants_df = variants.consolidate_fund_variants(master_df, returns_df)
    full_match = "name_and_prices"
    assert b.collect_sorted_tuples(
        variants_df, "scheme_code", "fund_id", "variants", "matched_by"
    ) == [
        (1, 1, 3, full_match),
        (2, 1, 3, full_match),
        (3, 1, 3, full_match),
        (4, 4, 2, full_match),
        (5, 4, 2, full_match),
        (6, 6, 1, "none"),
        (7, 7, 2, "name"),
        (8, 7, 2, "name"),
        (9, 9, 1, "none"),
        (10, 10, 1, "none"),
        (11, 11, 1, "none"),
        (12, 12, 1, "none"),
    ]


def resolve_funds_by_house(spark, amcs):
    """Return the fund ID of each scheme, given one shared name and identical returns before fees."""
    gross_returns = np.random.default_rng(12).normal(0, 0.01, 120)
    fees = np.random.default_rng(13).uniform(0, 5e-5, len(amcs))
    histories = {
        code: (40 * np.cumprod(1 + gross_returns - fee)).tolist()
        for code, fee in enumerate(fees)
    }
    rows = [
        b.scheme(code, scheme_name="Oak Fund", amc=amc) for code, amc in enumerate(amcs)
    ]
    returns_df = b.daily_returns(spark, histories)
    variants_df = variants.consolidate_fund_variants(b.master(spark, *rows), returns_df)
    return [
        fund_id
        for _, fund_id in b.collect_sorted_tuples(variants_df, "scheme_code", "fund_id")
    ]


def test_consolidates_forty_variants_into_one_fund(spark):
    assert resolve_funds_by_house(spark, ["Alder"] * 40) == [0] * 40


def test_interleaved_amcs_are_not_merged_through_null_amc(spark):
    assert resolve_funds_by_house(
        spark, ["Alder", "Birch", None, "Alder", "Birch", None]
    ) == [0, 1, 0, 0, 1, 0]


def resolve_low_volatility_funds(spark, schemes):
    """Return the fund ID for each (portfolio, AMC) pair. All share a name and have similar returns."""
    portfolio_returns = np.random.default_rng(14).uniform(-8e-4, 8e-4, (5, 120))
    histories = {
        code: (
            40 * np.cumprod(1 + portfolio_returns[portfolio] - code % 3 * 2e-5)
        ).tolist()
        for code, (portfolio, _) in enumerate(schemes)
    }
    rows = [
        b.scheme(code, scheme_name="Oak Fund", amc=schemes[code][1])
        for code in histories
    ]
    returns_df = b.daily_returns(spark, histories)
    variants_df = variants.consolidate_fund_variants(b.master(spark, *rows), returns_df)
    return [
        fund_id
        for _, fund_id in b.collect_sorted_tuples(variants_df, "scheme_code", "fund_id")
    ]


def test_separates_low_volatility_funds_with_same_name_and_amc(spark):
    assert resolve_low_volatility_funds(
        spark, [(n // 3, "Alder") for n in range(6)]
    ) == [0, 0, 0, 3, 3, 3]


def test_resolves_many_low_volatility_funds_including_null_amc_scheme(spark):
    schemes = [*((n % 5, "Alder") for n in range(10)), (4, None)]
    assert resolve_low_volatility_funds(spark, schemes) == [*range(5), *range(5), 4]


def test_later_iterations_avoid_broadcast_and_skip_resolved_schemes(spark, monkeypatch):
    snapshots, original_hold = [], ScratchTable.hold

    def spy_hold(scratch, df):
        if "partner" in df.columns:
            snapshots.append(
                (executed.get_final_plan(df), {row.scheme_code for row in df.collect()})
            )
        return original_hold(scratch, df)

    monkeypatch.setattr(ScratchTable, "hold", spy_hold)
    schemes = [(4, "Birch"), (4, "Birch"), *((n % 3, "Alder") for n in range(6))]
    assert resolve_low_volatility_funds(spark, schemes) == [0, 0, 2, 3, 4, 2, 3, 4]
    later_snapshots = snapshots[2:]
    assert len(later_snapshots) >= 4
    assert not any("Broadcast" in plan or 1 in codes for plan, codes in later_snapshots)


def test_identity_history_tracks_name_and_isin_changes(spark):
    old_isin, new_isin = isin(1), isin(2)
    observations = [
        (0, "Oak", None),
        (1, " Oak ", old_isin.lower()),
        (2, "", "-"),
        (40, "Oak", old_isin),
        (41, "Elm", old_isin),
        (41, "Ash", new_isin),
        (41, "Ash", new_isin),
        (42, "Oak", None),
    ]
    rows = [
        (1, str(b.day(offset)), None, name, raw_isin)
        for offset, name, raw_isin in observations
    ]
    rows += [
        (None, "2024-01-01", "1", "Yew", None),
        (1, "2024-02-30", "1", "Yew", None),
    ]
    history_df = lineage.build_scheme_identity_history(
        cast_navs(b.raw(spark, "nav_history", rows))
    )
    assert b.collect_sorted_tuples(history_df.drop("scheme_code")) == [
        ("isin", old_isin, b.day(1), b.day(41), b.day(40), 2),
        ("isin", new_isin, b.day(41), None, b.day(41), 1),
        ("scheme_name", "Elm", b.day(41), b.day(42), b.day(41), 1),
        ("scheme_name", "Oak", b.day(0), b.day(41), b.day(40), 3),
        ("scheme_name", "Oak", b.day(42), None, b.day(42), 1),
    ]


def test_cost_gap_compares_growth_plans_with_same_latest_nav_date(spark):
    break_code = 6
    rows = [
        (1, 1, "Direct", "Growth", 0, 0.12),
        (2, 1, "Regular", "Growth", 0, 0.11),
        (3, 1, "Regular", "IDCW", 0, 0.02),
        (break_code, 1, "Regular", "Growth", 0, 1.4),
        (4, 4, "Direct", "Growth", 0, 0.12),
        (5, 4, "Regular", "Growth", 9, 0.11),
    ]
    funds_df = b.create_df(
        spark,
        "scheme_code bigint, fund_id bigint, scheme_plan string, scheme_option string, "
        "fund_name string",
        [(*row[:4], "oak fund") for row in rows],
    )
    metrics_df = b.create_df(
        spark,
        "scheme_code bigint, latest_nav_date date, cagr_3y double, has_break boolean",
        [(row[0], b.day(row[4]), row[5], row[0] == break_code) for row in rows],
    )
    gaps_df = variants.compute_plan_cost_gap(funds_df, metrics_df)
    assert b.collect_sorted_tuples(gaps_df, "fund_id", "cagr_gap") == [
        (1, approx(0.01))
    ]
