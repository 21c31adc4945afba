"""Tests for the physical plan properties that scalability depends on."""

import re
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from navmill.operators import joins, partitions, prices, variants
from navmill.plans import stages
from navmill.plans.tables import FundTables
from navmill.queries.catalog import QUERIES
from navmill.sources import raw
from tests import builders as b
from tests import executed

SINGLE_PASS_QUERIES = (
    "top_funds_3y",
    "fund_annual_returns",
    "rolling_returns",
    "rolling_volatility",
    "drawdown_episodes",
    "break_context",
    "horizon_navs",
    "investor_analytics",
    "overview_kpis",
    "savings_plan_returns",
)
FIRST_SHUFFLE = "hashpartitioning(scheme_code, week"
PAGE_SCAN = "FileScan parquet [fetch_id"
PRICE_SCAN = r"FileScan parquet \[(scheme_code,date[^\]]*)\]"


@pytest.fixture
def plan_of(capsys):
    """Capture a plan as text without expression IDs. Operators that run first are printed last."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_nav_history_is_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert re.findall(PRICE_SCAN, plan) == ["scheme_code,date,nav"]
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["universe_navs", "clean_returns", "investor_analytics"]
)
def test_small_universe_is_joined_before_first_shuffle(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.index(FIRST_SHUFFLE) < plan.index("LeftSemi")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_malformed_date_outside_universe_fails_with_or_without_broadcast(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    input_dir = b.write_tables(
        tmp_path, nav_history=[b.nav_row(1, 0, 5), b.nav_row(2, "no date", 5)]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="no date"):
        navs_df = QUERIES["load_nav_history"](spark, input_dir)
        prices.daily_navs(navs_df, b.universe(spark, 1)).collect()


def test_prices_outside_small_universe_are_not_parsed(spark, tmp_path):
    rows = [b.nav_row(1, 0, 5), b.nav_row(2, "parsing this fails the job", 5)]
    input_dir = b.write_tables(tmp_path, nav_history=rows)
    navs_df = raw.scan_nav_history(spark, f"{input_dir}/nav_history.parquet")
    assert b.collect_sorted_tuples(
        prices.daily_navs(navs_df, b.universe(spark, 1))
    ) == [(1, b.day(0), 5, 1)]


def test_investor_metrics_scan_nav_history_once(spark, data_dir, plan_of):
    tables = FundTables(spark, data_dir)
    plan = plan_of(stages.compute_investor_metrics(tables.universe, tables.navs))
    assert len(re.findall(PRICE_SCAN, plan)) == 1


@pytest.mark.parametrize("name", ["latest_navs", "horizon_targets"])
def test_latest_navs_use_single_shuffle(spark, data_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, data_dir)).count("Exchange") == 1


def test_top_performer_filter_is_pushed_down_to_scan(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    plan = plan_of(QUERIES["top_performer_navs"](spark, data_dir))
    assert len(re.findall(PRICE_SCAN, plan)) == 1
    assert "EqualTo(scheme_code," in plan


@pytest.mark.parametrize(
    "name", ["logo_candidates", "best_logos", "logo_status_summary"]
)
def test_pages_are_scanned_once_and_parsed_before_any_shuffle(
    spark, data_dir, plan_of, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.count(PAGE_SCAN) == 1
    assert "Exchange" not in plan[plan.index("MapInArrow") : plan.index(PAGE_SCAN)]


def test_large_universe_is_joined_after_hot_keys_are_aggregated(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(QUERIES["top_funds_3y"](spark, data_dir))
    assert "Broadcast" not in plan
    assert plan.index("LeftSemi") < plan.index(FIRST_SHUFFLE)


def test_large_price_file_is_preaggregated_before_first_shuffle(
    spark, tmp_path, monkeypatch
):
    planned_with_spy = Mock(wraps=partitions.planned_with)
    monkeypatch.setattr(partitions, "planned_with", planned_with_spy)
    assert (
        QUERIES["top_risk_adjusted"](spark, b.write_large_tables(tmp_path, 50)).count()
        == 1
    )
    planned_with_spy.assert_called_once()
    weekly_df = planned_with_spy.call_args.args[0]
    assert executed.get_max_shuffle_rows(weekly_df) < 1200 / 6
    assert not any(name.startswith("source_rows") for name in weekly_df.columns)


def test_skew_join_splits_hot_key_when_lookup_cannot_be_broadcast(
    spark, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    result_df = joins.with_group_size(
        spark.range(0, 90_000, 1, 8).withColumn("key", key), "key", "n"
    )
    assert sum(row.n == 30_000 for row in result_df.collect()) == 30_000
    assert "skew=true" in plan_of(result_df)


def test_plan_cost_gap_does_not_broadcast_variants_or_metrics(spark):
    variants_df = b.create_df(
        spark,
        "scheme_code bigint, fund_id bigint, fund_name string, scheme_plan string, "
        "scheme_option string",
        [
            (1, 1, "oak fund", "Direct", "Growth"),
            (2, 1, "oak fund", "Regular", "Growth"),
        ],
    )
    metrics_df = b.create_df(
        spark,
        "scheme_code bigint, latest_nav_date date, cagr_3y double, has_break boolean",
        [(1, b.day(0), 0.5, False), (2, b.day(0), 0.25, False)],
    )
    gaps_df = variants.compute_plan_cost_gap(variants_df, metrics_df)
    assert b.collect_sorted_tuples(gaps_df, "fund_id", "cagr_gap") == [(1, 0.25)]
    assert "Broadcast" not in executed.get_final_plan(gaps_df)
