"""Queries for the clean analysis and the analytics derived from it."""

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import (
    breaks,
    clean_analysis,
    clipping,
    layers,
    leaderboards,
    lookbacks,
    market,
    prices,
    rankings,
    returns,
    risk,
    savings,
    schemes,
    similarity,
    summaries,
    z_scores,
)
from navmill.plans import stages
from navmill.plans.tables import FundTables
from navmill.sources.warehouse import create_temp_warehouse


def fund_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five clean analysis tables and return the master table."""
    tables = FundTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    return stages.export_clean_analysis(
        warehouse, tables.universe, tables.daily_returns
    )


def lookback_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean scheme's latest NAV and its 1-, 3-, 5- and 10-year lookback NAVs."""
    clean_returns_df = FundTables(spark, data_dir).clean_returns
    return lookbacks.get_lookback_navs(clean_returns_df, clean_analysis.HORIZONS)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns for each clean scheme."""
    tables = FundTables(spark, data_dir)
    return clean_analysis.summarize_performance(tables.clean_returns, tables.universe)


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, downside deviation and up/down days for each clean scheme."""
    return risk.compute_risk_metrics(FundTables(spark, data_dir).clean_returns)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running peak and drawdown for each clean scheme."""
    return risk.compute_drawdown_series(FundTables(spark, data_dir).clean_returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown for each clean scheme."""
    return risk.compute_max_drawdown(FundTables(spark, data_dir).clean_returns)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its trough and recovery."""
    return risk.drawdown_episodes(FundTables(spark, data_dir).clean_returns)


def fund_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-month returns for each clean scheme."""
    return returns.compute_monthly_returns(FundTables(spark, data_dir).clean_returns)


def fund_annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year returns for each clean scheme."""
    return returns.compute_annual_returns(fund_monthly_returns(spark, data_dir))


def fund_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return, risk and AUM of clean schemes by category group."""
    return summaries.summarize_categories(FundTables(spark, data_dir).fund_analytics)


def fund_amc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return, mean risk and total AUM of clean schemes by AMC."""
    return summaries.summarize_amcs(FundTables(spark, data_dir).fund_analytics)


def top_funds_3y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clean funds by 3-year CAGR, with their risk metrics."""
    return leaderboards.top_funds_3y(FundTables(spark, data_dir).fund_analytics)


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 3- and 5-year returns for each NAV date."""
    return returns.rolling_returns(FundTables(spark, data_dir).clean_returns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and downside deviation over a rolling window of 252 daily returns."""
    return risk.rolling_volatility(FundTables(spark, data_dir).clean_returns)


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility with and without outlier returns for each scheme in the universe."""
    return clipping.compute_clipped_volatility(
        FundTables(spark, data_dir).daily_returns
    )


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean scheme's monthly peer rank by 3-year CAGR."""
    tables = FundTables(spark, data_dir)
    return rankings.build_rank_history(tables.clean_returns, tables.universe)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted monthly growth index for each category group."""
    tables = FundTables(spark, data_dir)
    return market.build_category_index(
        returns.compute_monthly_returns(tables.clean_returns), tables.universe
    )


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding closed schemes changes each category group's mean annual return."""
    tables = FundTables(spark, data_dir)
    full_universe_df = schemes.fund_universe(tables.schemes, active=None)
    daily_df = returns.daily_returns(
        prices.daily_navs(tables.navs, full_universe_df, counted=False)
    )
    annual_df = returns.compute_annual_returns(
        returns.compute_monthly_returns(breaks.clean_returns(daily_df))
    )
    return market.compute_survivorship_bias(annual_df, full_universe_df)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns by category group and year."""
    tables = FundTables(spark, data_dir)
    return market.approx_return_quantiles(tables.clean_returns, tables.universe)


def similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each clean scheme's five nearest neighbours by return, volatility and drawdown."""
    analytics_df = FundTables(spark, data_dir).fund_analytics
    return similarity.find_similar_funds(z_scores.compute_risk_profiles(analytics_df))


def risk_return_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-return Pareto layers per peer group, with non-dominated funds in the first."""
    return layers.compute_pareto_layers(FundTables(spark, data_dir).fund_analytics)


def peer_benchmark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean scheme's beta, alpha and tracking error against its peer median."""
    tables = FundTables(spark, data_dir)
    monthly_df = returns.compute_monthly_returns(tables.clean_returns)
    return market.compute_peer_benchmark_metrics(monthly_df, tables.universe)


def savings_plan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 3- and 5-year returns on a fixed monthly investment in each clean scheme."""
    return savings.savings_plan_returns(FundTables(spark, data_dir).clean_returns)
