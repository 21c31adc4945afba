"""Scheme rankings within peer groups. Rank 1 is best, and null metrics rank last."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from navmill.functions.windows import lag_months
from navmill.operators.ordering import with_rank, with_ranks
from navmill.operators.returns import calendar_month, rolling_returns
from navmill.operators.schemes import PEER_KEYS, with_attributes
from navmill.runtime import materialize


def with_category_ranks(analytics: DataFrame) -> DataFrame:
    """Add five peer group rank columns to a materialized investor table."""
    ascending_sort_keys = {
        "return_rank_3y": -col("cagr_3y"),
        "return_rank_5y": -col("cagr_5y"),
        "volatility_rank": col("annualized_volatility"),
        "drawdown_rank": -col("maximum_drawdown"),
        "risk_adjusted_rank": -col("return_volatility_ratio"),
    }
    return with_ranks(analytics, "scheme_code", PEER_KEYS, ascending_sort_keys)


def fund_rankings(analytics: DataFrame) -> DataFrame:
    """Add the :func:`with_category_ranks` columns and ``composite_score``, where lower is better.

    The score excludes the risk-adjusted rank to avoid double-counting return and volatility.
    """
    score_columns = (
        "return_rank_3y",
        "return_rank_5y",
        "volatility_rank",
        "drawdown_rank",
    )
    return with_category_ranks(analytics).withColumn(
        "composite_score", sum(map(col, score_columns))
    )


def investor_dataset(rankings: DataFrame) -> DataFrame:
    """Add the peer group rank by composite score to materialized ``rankings``."""
    return with_rank(
        rankings, PEER_KEYS, col("composite_score"), "overall_category_rank"
    )


def build_rank_history(clean_navs: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each scheme's month-end peer rank by three-year CAGR, with the prior month's rank.

    Used to measure performance persistence. Peer groups are based on current categories.
    """
    month_end_returns = (
        rolling_returns(clean_navs, years=[3])
        .filter(col("cagr_3y").isNotNull())
        .groupBy("scheme_code", calendar_month())
        .agg(max_by("cagr_3y", "nav_date").alias("cagr_3y"))
    )
    ranked = with_rank(
        materialize(with_attributes(month_end_returns, universe, *PEER_KEYS)),
        ["month", *PEER_KEYS],
        -col("cagr_3y"),
        name="return_rank_3y",
        size_name="peers",
    )
    return ranked.select(
        "scheme_code",
        "month",
        *PEER_KEYS,
        "cagr_3y",
        "peers",
        "return_rank_3y",
        lag_months("return_rank_3y").alias("previous_rank"),
    )
