"""Tests for the dashboard tables."""

import datetime as dt

from pytest import approx

from navmill.operators import dashboard
from navmill.queries.dashboard import top_risk_adjusted
from tests import builders as b
from tests import executed

FUNDS_SCHEMA = (
    "scheme_code bigint, amc string, category_group_clean string, return_1y double, "
    "cagr_3y double, cagr_5y double, maximum_drawdown double"
)


def test_age_tiers_use_fixed_day_count_thresholds(spark):
    expected = {
        "2027-01-01": "<1Y",
        "2025-09-06": "<1Y",
        "2025-09-05": "1-3Y",
        "2023-09-07": "1-3Y",
        "2023-09-06": "3-5Y",
        "2021-09-07": "3-5Y",
        "2021-09-06": "5Y+",
        None: "5Y+",
    }
    funds_df = b.create_df(
        spark,
        "text string, first_date date",
        [(text, text and b.day(text)) for text in expected],
    )
    tiered_df = dashboard.with_age_tier(funds_df, b.day("2026-09-05"))
    assert dict(b.collect_sorted_tuples(tiered_df, "text", "fund_age_tier")) == expected


def test_age_tier_uses_current_date_by_default(spark):
    funds_df = b.create_df(
        spark, "first_date date", [(dt.date.today() - dt.timedelta(400),)]
    )
    assert dashboard.with_age_tier(funds_df).first().fund_age_tier == "1-3Y"


def test_null_in_blocklist_is_ignored(spark):
    def create_codes_df(*codes):
        return b.create_df(spark, "scheme_code bigint", [(code,) for code in codes])

    dashboard_df = dashboard.build_dashboard_dataset(
        create_codes_df(1, 2, 3), create_codes_df(1), create_codes_df(None, 2, 2, 9)
    )
    assert b.collect_sorted_tuples(dashboard_df) == [(3,)]


def test_fund_with_null_metric_still_gets_category_stats(spark):
    funds_df = b.create_df(
        spark,
        FUNDS_SCHEMA,
        [(1, "A", None, 0.1, 0.3, None, 0.0), (2, "A", None, 0.2, None, None, 0.0)],
    )
    assert b.collect_sorted_tuples(
        dashboard.fund_vs_category(funds_df).filter("scheme_code = 2")
    ) == [
        (2, "1Y", None, 0.2, approx(0.15), 2),
        (2, "3Y", None, None, 0.3, 1),
        (2, "5Y", None, None, None, 0),
    ]


def test_overview_kpis_handle_empty_input(spark):
    assert b.collect_sorted_tuples(
        dashboard.overview_kpis(b.create_df(spark, FUNDS_SCHEMA, []))
    ) == [(0, 0, None, None)]


def test_amc_overview_uses_logo_from_first_successful_row(spark):
    amcs = ["Alder", "Alder", "Alder\t", "ALDER", None]
    funds_df = b.create_df(
        spark,
        FUNDS_SCHEMA,
        [(code, amc, None, 0.0, 0.1, 0.0, 0.0) for code, amc in enumerate(amcs)],
    )
    logos_df = b.raw(
        spark,
        "logo_mapping",
        [
            (1, "Alder", None, "doubtful.png", "UNVERIFIED"),
            (2, "\xa0Alder", None, "first.png", " success "),
            (3, "Alder", None, "second.png", "SUCCESS"),
        ],
    )
    assert b.collect_sorted_tuples(
        dashboard.build_amc_overview(funds_df, logos_df).drop("avg_cagr_3y")
    ) == [
        ("ALDER", 1, 2, None),
        ("Alder", 2, 1, "first.png"),
        ("Alder\t", 1, 2, "first.png"),
    ]


def test_top_risk_adjusted_scales_partitions_for_large_input(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    top_funds_df = top_risk_adjusted(spark, b.write_large_tables(tmp_path, 50))
    assert executed.count_scheme_partitions(top_funds_df) == 12
    assert executed.get_max_shuffle_rows(top_funds_df) < 1200 / 6
    assert b.collect_sorted_tuples(top_funds_df, "position", "scheme_code") == [(1, 1)]


def test_scan_and_aggregation_parallelism_scales_for_large_input(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dir = b.write_large_tables(tmp_path, 162)
    with executed.tasks_by_stage(spark) as task_counts:
        assert b.collect_sorted_tuples(
            top_risk_adjusted(spark, input_dir), "position", "scheme_code"
        ) == [(1, 1)]
    assert sum(n >= 10 for n in task_counts) == len(["reading", "combining", "sorting"])
