"""Top-k leaderboards, ordered by unrounded values with ties broken by the row's key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from navmill.functions.finance import to_percent
from navmill.operators.ordering import get_top_rows


def _get_top_schemes(df: DataFrame, metric: str, k: int) -> DataFrame:
    return get_top_rows(
        df.filter(col(metric).isNotNull()), [desc(metric), "scheme_code"], k
    )


def top_funds_3y(analytics: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` funds in the clean analysis by three-year CAGR, with risk metrics."""
    return _get_top_schemes(analytics, "cagr_3y", k).select(
        "position",
        "scheme_code",
        "scheme_name",
        "amc",
        "category_group_clean",
        "return_1y",
        "cagr_3y",
        "cagr_5y",
        "annualized_volatility",
        "maximum_drawdown",
        "aaum_cr_quarterly_avg",
    )


def get_top_funds_5y(performance: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` funds by five-year CAGR. Before exclusions, this exposes NAV unit changes."""
    return _get_top_schemes(performance, "cagr_5y", k).select(
        "position",
        "scheme_code",
        "scheme_name",
        "category_group_clean",
        to_percent("cagr_5y").alias("cagr_5y_pct"),
    )


def get_top_funds_in_group(
    dataset: DataFrame, group: str = "Equity Scheme", k: int = 20
) -> DataFrame:
    """Return a category group's top ``k`` funds by three-year CAGR, with risk and peer ranks."""
    group_funds = dataset.filter(col("category_group_clean") == group)
    return _get_top_schemes(group_funds, "cagr_3y", k).select(
        "position",
        "scheme_code",
        "overall_category_rank",
        "scheme_name",
        "amc",
        "category",
        "scheme_plan",
        "scheme_option",
        to_percent("cagr_3y").alias("cagr_3y_pct"),
        to_percent("cagr_5y").alias("cagr_5y_pct"),
        to_percent("annualized_volatility").alias("volatility_pct"),
        to_percent("maximum_drawdown").alias("max_drawdown_pct"),
        "return_rank_3y",
        "risk_adjusted_rank",
    )


def top_risk_adjusted(analytics: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` funds by return/volatility ratio. Very low-volatility funds may rank first."""
    return _get_top_schemes(analytics, "return_volatility_ratio", k).select(
        "position",
        "scheme_code",
        "scheme_name",
        "amc",
        "category_group_clean",
        "cagr_3y",
        "annualized_volatility",
        "return_volatility_ratio",
    )


def get_top_amcs_by_cagr(amc_stats: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` AMCs by median three-year CAGR, among those with an active scheme."""
    order_cols = [desc("median_3y_cagr"), asc_nulls_last("amc")]
    return get_top_rows(
        amc_stats.filter(col("active_schemes") > 0), order_cols, k
    ).select(
        "position",
        "amc",
        "active_schemes",
        to_percent("median_3y_cagr").alias("median_3y_cagr_pct"),
        to_percent("average_3y_cagr").alias("average_3y_cagr_pct"),
        to_percent("average_volatility").alias("average_volatility_pct"),
        to_percent("average_maximum_drawdown").alias("average_drawdown_pct"),
    )
