"""Queries for daily returns, NAV breaks and their supporting evidence."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import breaks, leaderboards, market, moves, profiling, quality
from navmill.plans import evidence, inspection, stages
from navmill.plans.tables import FundTables
from navmill.queries import SNAPSHOT_DATE
from navmill.sources.warehouse import create_temp_warehouse


def fund_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns between consecutive positive NAVs for each scheme in the universe."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(
        spark, nav_master=tables.navs, fund_universe=tables.universe
    )
    return stages.compute_daily_returns(warehouse)


def ordered_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 15 daily returns, ordered by scheme and date."""
    returns = FundTables(spark, data_dir).daily_returns
    return profiling.get_ordered_sample(returns, ["scheme_code", "nav_date"], 15)


def nav_discontinuities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the NAV breaks that suggest a unit change and the resulting scheme exclusions."""
    returns = FundTables(spark, data_dir).daily_returns
    return stages.flag_discontinuities(
        create_temp_warehouse(spark, fund_daily_returns=returns)
    )


def excluded_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemes excluded because of a NAV break."""
    return FundTables(spark, data_dir).excluded


def exclusion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of schemes with price data that are excluded because of a NAV break."""
    return breaks.compute_exclusion_share(FundTables(spark, data_dir).daily_returns)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily returns for schemes without NAV breaks."""
    return FundTables(spark, data_dir).clean_returns


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the returns table before and after exclusions."""
    return breaks.summarize_series(FundTables(spark, data_dir).daily_returns)


def break_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NAV breaks and affected schemes by type of unit change."""
    return breaks.summarize_break_types(FundTables(spark, data_dir).breaks)


def break_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how schemes with NAV breaks distort each group's return and risk."""
    return market.compute_break_impact(FundTables(spark, data_dir).investor_metrics)


def exclusion_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the excluded schemes present in the clean analysis. The count must be 0."""
    tables = FundTables(spark, data_dir)
    return quality.count_exclusion_leaks(tables.fund_analytics, tables.excluded)


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where flagged and blocklisted schemes still appear, and which the blocklist omits."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(
        spark,
        excluded_schemes=tables.excluded,
        fund_analytics=tables.fund_analytics,
        investor_fund_dataset=tables.investor_metrics,
    )
    return inspection.audit_exclusions(warehouse, tables.raw("scheme_blocklist"))


def investigate_nav_breaks(
    spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the 30 schemes with the largest suspect moves and print an evidence report."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.write_all(
        fund_daily_returns=tables.daily_returns,
        fund_performance=tables.fund_performance,
    )
    return evidence.investigate_nav_breaks(warehouse, warehouse, as_of)


def export_break_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each large move, whether it was sustained, and the same-day peer moves."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.write_all(
        fund_daily_returns=tables.daily_returns, fund_universe=tables.universe
    )
    return evidence.export_break_evidence(warehouse, warehouse)


def top_funds_5y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 funds by five-year CAGR, before exclusions."""
    return leaderboards.get_top_funds_5y(FundTables(spark, data_dir).fund_performance)


def top_performer_navs(
    spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the top five-year performer's NAVs near its lookback date and the end of the data."""
    tables = FundTables(spark, data_dir)
    periods = moves.get_five_year_review_periods(as_of)
    return moves.top_performer_navs(tables.navs, tables.fund_performance, periods)


def large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily moves larger than 25%."""
    return moves.filter_large_moves(FundTables(spark, data_dir).daily_returns)


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's 10 largest daily moves exceeding 2%."""
    return moves.get_largest_moves(FundTables(spark, data_dir).daily_returns)


def break_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NAVs within three days of each large move."""
    return moves.break_context(FundTables(spark, data_dir).daily_returns)
