"""Tests for price and scheme deduplication, data quality checks and profiling."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from navmill.operators import partitions, prices, profiling, quality, schemes
from navmill.plans.inspection import inspect_nav_file
from tests import builders as b
from tests import executed


def navs(spark, *rows):
    return prices.cast_navs(
        b.raw(spark, "nav_history", [b.nav_row(*row) for row in rows])
    )


def test_daily_navs_keep_highest_parsable_price(spark):
    navs_df = navs(
        spark,
        (1, 0, "9"),
        (1, " 2024-01-01", "10"),
        (1, 0, "N.A."),
        (1, 1, "-"),
        (1, 2, "-3"),
        (1, "2024-01", "8"),
        (1, None, "8"),
        (None, 0, "8"),
    )
    assert b.collect_sorted_tuples(prices.daily_navs(navs_df)) == [
        (1, b.day(0), 10, 3),
        (1, b.day(1), None, 1),
        (1, b.day(2), -3, 1),
    ]


def test_daily_navs_are_independent_of_row_order_and_week_boundaries(spark):
    rng = random.Random(15)
    starts = [dt.date.min, b.day("1969-12-20"), b.START, dt.date.max - dt.timedelta(19)]
    days = [start + dt.timedelta(offset) for start in starts for offset in range(20)]
    rows = [
        (rng.randrange(3), rng.choice(days), rng.choice([None, -1, 2, 3]))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for code, day, nav in rows:
        groups[code, day].append(nav)
    expected = [
        (*key, max(filter(None, group), default=None), len(group))
        for key, group in groups.items()
    ]
    navs_df = navs(spark, *((code, day.isoformat(), nav) for code, day, nav in rows))
    assert b.collect_sorted_tuples(prices.daily_navs(navs_df.repartition(5))) == sorted(
        expected
    )


def test_daily_navs_preserve_dates_prices_and_counts_for_large_input(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "_input_bytes", lambda df: 200 << 20)
    days = ["0001-01-01", *(f"1582-10-{n:02}" for n in range(1, 20)), "9999-12-31"]
    max_nav = Decimal("99999999999999.9999")
    navs_df = navs(
        spark,
        *((1, day, nav) for day in days for nav in (max_nav, "-1", None)),
        (2, 0, "N.A."),
        (2, None, "8"),
        (None, 0, "8"),
    )
    expected = [*((1, b.day(day), max_nav, 3) for day in days), (2, b.day(0), None, 1)]
    assert b.collect_sorted_tuples(prices.daily_navs(navs_df)) == expected
    assert b.collect_sorted_tuples(prices.daily_navs(navs_df, counted=False)) == [
        row[:3] for row in expected
    ]


def test_latest_navs_skip_null_prices_but_not_zero(spark):
    daily_df = b.create_daily_prices(spark, {1: [None, 5, 0, None], 2: [None]})
    assert b.collect_sorted_tuples(prices.latest_navs(daily_df)) == [
        (1, b.day(1), b.day(2), 0)
    ]


def test_scheme_dimension_keeps_entire_latest_record(spark):
    master_df = b.master(
        spark,
        b.scheme(1, last_date="2026-01-01", amc="Zelkova", isin="Z"),
        b.scheme(1, last_date="2026-02-01", amc=None, isin="A"),
        b.scheme(1, last_date="soon", amc="Yew"),
        b.scheme(2, isin=None, amc="Zelkova"),
        b.scheme(2, isin="A", amc="Alder"),
        b.scheme(2, isin="A", amc="alder"),
        b.scheme(None),
    )
    assert b.collect_sorted_tuples(
        schemes.build_scheme_dimension(master_df), "scheme_code", "isin", "amc"
    ) == [
        (1, "A", None),
        (2, "A", "alder"),
    ]


def test_universe_matches_labels_exactly_and_profile_ignores_case(spark):
    master_df = b.master(
        spark,
        b.scheme(1),
        b.scheme(2, scheme_plan="direct"),
        b.scheme(3, scheme_option="Growth "),
        b.scheme(4, is_active=None),
        b.scheme(5, last_date="2020-01-01"),
        b.scheme(5, last_date="2021-01-01", is_active=False),
    )
    dimension_df = schemes.build_scheme_dimension(master_df)
    assert set(b.collect_by_key(schemes.fund_universe(dimension_df))) == {1}
    assert set(b.collect_by_key(schemes.fund_universe(dimension_df, active=None))) == {
        1,
        4,
        5,
    }
    assert b.collect_sorted_tuples(profiling.count_eligible_by_category(master_df)) == [
        ("Equity Scheme", 3)
    ]


def test_duplicate_scheme_codes_do_not_inflate_matched_rows(spark):
    master_df = b.master(
        spark, b.scheme(1), b.scheme(1), b.scheme(None), b.scheme(None), b.scheme(2)
    )
    navs_df = navs(spark, (1, 0, 1), (1, 0, 1), (None, 0, 1), (3, 0, 1))
    assert quality.summarize_model(
        quality.count_rows_by_scheme_code(navs_df, master_df)
    ).first().asDict() == {
        "schemes": 5,
        "active_schemes": 5,
        "duplicate_scheme_codes": 2,
        "total_nav_rows": 4,
        "matched_rows": 2,
        "unmatched_rows": 2,
    }


def test_scheme_master_audit_detects_each_issue_type(spark):
    valid_fields = {
        "first_date": "2024-01-01",
        "last_date": "2024-01-03",
        "is_stale": False,
    }
    master_df = b.master(
        spark, b.scheme(1, **valid_fields), b.scheme(2, is_active=None), b.scheme(3)
    )
    daily_df = b.create_daily_prices(spark, {1: [1, None, 1], 2: [1], 4: [1]})
    issues_df = quality.audit_scheme_master(master_df, daily_df, as_of=b.day(47))
    assert b.collect_sorted_tuples(issues_df, "scheme_code", "issue") == [
        (2, "first_date"),
        (2, "is_active"),
        (2, "is_stale"),
        (2, "last_date"),
        (3, "no_history"),
        (4, "not_in_master"),
    ]


def test_nav_gaps_must_exceed_two_weeks(spark):
    daily_df = b.create_daily_prices(
        spark, {1: {0: 8, 14: 8, 20: None, 21: 0, 29: 10, 90: None}}
    )
    assert b.collect_sorted_tuples(quality.find_nav_gaps(daily_df)) == [
        (1, b.day(14), b.day(29), 15, 2, 0.25)
    ]


def test_column_profile_counts_nans_and_duplicates(spark):
    df = b.create_df(
        spark, "a string, x double", [(None, float("nan"))] * 3 + [("", 1.0)]
    )
    assert b.collect_sorted_tuples(profiling.profile_columns(df)) == [
        ("a", "string", 3, 4, 2),
        ("x", "double", 3, 4, 2),
    ]
    assert profiling.count_duplicate_rows(df).first()[0] == 2


def test_null_rates_for_empty_table(spark):
    assert b.collect_sorted_tuples(
        profiling.compute_null_rates(b.create_df(spark, "x double", []), ["x"])
    ) == [("x", 0, 0, 0, None)]


def test_nav_profile_is_exact_and_partitions_by_scheme_except_hot_keys(spark, tmp_path):
    rows = [(None, "2024-01-01", str(n % 50), "Oak", None) for n in range(100_001)]
    rows += [
        (1, None, nav, "Elm", None) for nav in ("10.5", "10.50", "10.5", None, None)
    ]
    rows += [(2, None, "10.5", name, None) for name in ("Elm", "Elm ", "")]
    input_dir = b.write_tables(tmp_path, nav_history=rows)
    profile_df = inspect_nav_file(spark, f"{input_dir}/nav_history.parquet")
    null_counts = [column.count(None) for column in zip(*rows)]
    duplicate_count = len(rows) - len(set(rows))
    assert [row[2:] for row in profile_df.collect()] == [
        (n, len(rows), duplicate_count) for n in null_counts
    ]
    assert "hashpartitioning(scheme_code, 8), REPARTITION" in executed.get_final_plan(
        profile_df
    )
    assert executed.get_max_shuffle_rows(profile_df) == 50
