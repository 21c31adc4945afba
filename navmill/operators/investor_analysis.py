"""Investor analysis: return and risk metrics for every analysed scheme, using prices as published.

Unlike the clean analysis, it keeps schemes with price breaks or no prices, includes zero and
negative prices, and returns null for a horizon whose lookback row has no parseable price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    last,
    lit,
    min_by,
    nullifzero,
    stddev_samp,
    when,
)

from navmill.functions.finance import (
    CALENDAR_DAYS_PER_YEAR,
    annualize,
    cagr,
    is_break,
    safe_divide,
    simple_return,
    trailing_return,
    trailing_return_name,
)
from navmill.functions.windows import preceding_rows_window
from navmill.operators.lookbacks import (
    HORIZONS,
    anchor_date,
    build_lookback_aggregates,
    past_nav_name,
)
from navmill.operators.prices import priced_date
from navmill.operators.risk import drawdown, running_peak
from navmill.operators.schemes import DESCRIPTION_COLUMNS

RETURN_COLUMNS = tuple(map(trailing_return_name, HORIZONS))
LOOKBACK_COLUMNS = tuple(map(past_nav_name, HORIZONS))
PERFORMANCE_COLUMNS = (
    *DESCRIPTION_COLUMNS,
    "first_date",
    "last_date",
    "is_active",
    "is_stale",
    "latest_nav_date",
    "latest_nav",
    "first_nav_date",
    *LOOKBACK_COLUMNS,
    *RETURN_COLUMNS,
    "cagr_since_inception",
)
RISK_COLUMNS = ("return_observations", "annualized_volatility", "maximum_drawdown")
RATIO_COLUMNS = ("return_volatility_ratio", "return_drawdown_ratio")


def aggregate_price_history(daily_navs: DataFrame) -> DataFrame:
    """Compute the per-scheme statistics needed by the analysis in one pass over the daily NAVs."""
    positive_nav = when(col("nav") > 0, col("nav"))
    previous_nav = (
        last(positive_nav, ignorenulls=True)
        .over(preceding_rows_window())
        .alias("previous_nav")
    )
    return (
        daily_navs.select("*", previous_nav, anchor_date(), running_peak())
        .withColumn("daily_return", simple_return(positive_nav, "previous_nav"))
        .groupBy("scheme_code")
        .agg(
            F.min(priced_date()).alias("first_nav_date"),
            min_by("nav", priced_date()).alias("first_nav"),
            *build_lookback_aggregates(HORIZONS),
            nullifzero(count("daily_return")).alias("return_observations"),
            annualize(stddev_samp("daily_return")).alias("annualized_volatility"),
            F.min(drawdown()).alias("deepest_fall"),
            F.max(is_break("nav", "previous_nav")).alias("has_break"),
        )
    )


def _since_inception_cagr() -> Column:
    elapsed_days = datediff("latest_nav_date", "first_nav_date")
    exponent = safe_divide(lit(CALENDAR_DAYS_PER_YEAR), elapsed_days)
    return when(col("latest_nav") > 0, cagr("latest_nav", "first_nav", exponent))


def compute_scheme_metrics(universe: DataFrame, price_stats: DataFrame) -> DataFrame:
    """Compute returns, risk metrics, ratios and ``has_break`` for every scheme in ``universe``.

    The other analysis tables are projections of this one, and Spark prunes the aggregates that a
    projection does not use. Risk metrics are null for schemes with fewer than two positive prices.
    """
    has_returns = col("return_observations").isNotNull()
    return (
        universe.drop("latest_nav_date", "latest_nav")
        .join(price_stats, "scheme_code", "left")
        .select(
            "*",
            *(trailing_return("latest_nav", past_nav_name(n), n) for n in HORIZONS),
            _since_inception_cagr().alias("cagr_since_inception"),
            when(has_returns, col("deepest_fall")).alias("maximum_drawdown"),
        )
        .withColumns(
            {
                "return_volatility_ratio": safe_divide(
                    "cagr_3y", "annualized_volatility"
                ),
                "return_drawdown_ratio": safe_divide(
                    "cagr_3y", F.abs("maximum_drawdown")
                ),
                "has_break": coalesce("has_break", lit(False)),
            }
        )
    )


def fund_performance(metrics: DataFrame) -> DataFrame:
    """Select trailing and since-inception returns, with their underlying prices."""
    return metrics.select(*PERFORMANCE_COLUMNS)


def select_fund_risk(metrics: DataFrame) -> DataFrame:
    """Select volatility and maximum drawdown for schemes with at least one daily return."""
    return metrics.filter(col("return_observations") > 0).select(
        "scheme_code", *RISK_COLUMNS
    )


def investor_analytics(metrics: DataFrame) -> DataFrame:
    """Build the investor master table: performance, risk, and three-year CAGR per unit of risk."""
    return metrics.select(*PERFORMANCE_COLUMNS, *RISK_COLUMNS, *RATIO_COLUMNS)
