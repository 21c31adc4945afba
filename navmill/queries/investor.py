"""Queries for the investor analysis: performance, risk, peer ranks and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import (
    investor_analysis,
    leaderboards,
    lookbacks,
    prices,
    quality,
    summaries,
)
from navmill.plans import stages
from navmill.plans.tables import FundTables
from navmill.runtime import materialize
from navmill.sources.warehouse import create_temp_warehouse


def investor_fund_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight investor analysis tables and return the ranked dataset."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(
        spark,
        nav_master=tables.navs,
        scheme_master=tables.master,
        fund_universe=tables.universe,
        fund_daily_returns=tables.daily_returns,
    )
    return stages.run_investor_analysis(warehouse)


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target dates 1, 3 and 5 years before each scheme's latest NAV date."""
    return lookbacks.horizon_targets(
        prices.latest_navs(FundTables(spark, data_dir).navs)
    )


def horizon_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NAV as of 1, 3 and 5 years before each scheme's latest NAV date."""
    return lookbacks.horizon_navs(FundTables(spark, data_dir).daily_prices)


def pivot_horizon_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the horizon NAVs to one row per scheme."""
    return lookbacks.pivot_horizon_navs(horizon_navs(spark, data_dir))


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing and since-inception returns for each scheme in the universe."""
    return FundTables(spark, data_dir).fund_performance


def since_inception_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAGR from the first to the latest NAV for all schemes, including closed ones."""
    tables = FundTables(spark, data_dir)
    return tables.metrics_of(tables.schemes).select(
        "scheme_code", "first_nav_date", "latest_nav_date", "cagr_since_inception"
    )


def fund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volatility and maximum drawdown per scheme in the universe, before exclusions."""
    return investor_analysis.select_fund_risk(
        FundTables(spark, data_dir).investor_metrics
    )


def investor_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance, risk and both risk-adjusted ratios for each scheme in the universe."""
    return investor_analysis.investor_analytics(
        FundTables(spark, data_dir).investor_metrics
    )


def fund_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investor table with its five peer ranks and composite score."""
    return FundTables(spark, data_dir).fund_rankings


def check_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the investor table and find schemes with a long-horizon return but no shorter one."""
    warehouse = create_temp_warehouse(spark)
    warehouse.write(
        "investor_fund_dataset", FundTables(spark, data_dir).investor_dataset
    )
    return stages.check_nesting(warehouse)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schemes in the universe with and without a value for each metric."""
    return quality.compute_metric_coverage(FundTables(spark, data_dir).investor_metrics)


def reconcile_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the clean and investor analyses by scheme and metric."""
    tables = FundTables(spark, data_dir)
    return quality.reconcile_analytics(tables.fund_analytics, tables.investor_metrics)


def direct_regular_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 3-year CAGR of Direct and Regular plans by sub-category."""
    performance_df = investor_analysis.fund_performance(
        FundTables(spark, data_dir).active_metrics
    )
    return summaries.compare_direct_to_regular(materialize(performance_df))


def growth_idcw_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 3-year CAGR of Growth and IDCW (payout) options by category group."""
    return summaries.compare_growth_to_idcw(FundTables(spark, data_dir).active_metrics)


def amc_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scheme mix, return, risk and consistency by AMC."""
    return summaries.compute_amc_analytics(FundTables(spark, data_dir).stored_metrics)


def top_amcs_by_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 AMCs by median 3-year CAGR."""
    return leaderboards.get_top_amcs_by_cagr(amc_analytics(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, return and volatility of each category group, in percent."""
    return summaries.compute_category_distribution(
        FundTables(spark, data_dir).stored_metrics
    )


def top_equity_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 equity funds by 3-year CAGR, with their risk metrics and peer ranks."""
    return leaderboards.get_top_funds_in_group(
        FundTables(spark, data_dir).investor_dataset
    )
