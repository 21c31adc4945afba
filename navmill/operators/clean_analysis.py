"""Compute performance and risk metrics from the positive NAVs of schemes without price breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lag,
    lead,
    struct,
    trunc,
    when,
)

from navmill.functions.finance import trailing_return, trailing_return_name
from navmill.functions.windows import date_ordered_window
from navmill.operators.breaks import build_series_aggregates
from navmill.operators.lookbacks import (
    anchor_date,
    build_lookback_aggregates,
    get_lookback_navs,
    past_nav_name,
)
from navmill.operators.risk import drawdown, build_risk_aggregates, running_peak

HORIZONS = (1, 3, 5, 10)

PERFORMANCE_COLUMNS = (
    "scheme_code",
    "scheme_name",
    "amc",
    "category",
    "category_sub",
    "category_group_clean",
    "scheme_plan",
    "scheme_option",
    "first_date",
    "latest_nav_date",
    "latest_nav",
    *map(trailing_return_name, HORIZONS),
    "aaum_cr_quarterly_avg",
    "aaum_quarter",
    "is_active",
    "is_stale",
)


def _with_trailing_returns(lookbacks: DataFrame) -> DataFrame:
    return_cols = (
        trailing_return("latest_nav", past_nav_name(years), years) for years in HORIZONS
    )
    return lookbacks.select("*", *return_cols)


def _with_scheme_attributes(metrics: DataFrame, universe: DataFrame) -> DataFrame:
    """Join scheme attributes, dropping the scheme master's latest NAV because it may be stale."""
    return metrics.join(universe.drop("latest_nav_date", "latest_nav"), "scheme_code")


def summarize_performance(clean_df: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each scheme's one-year return and multi-year CAGRs, null if history is too short."""
    metrics = _with_trailing_returns(get_lookback_navs(clean_df, HORIZONS))
    return _with_scheme_attributes(metrics, universe).select(*PERFORMANCE_COLUMNS)


def compute_clean_metrics(clean_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute per-scheme trailing returns, risk, max drawdown and extra aggregates in one pass."""
    return _with_trailing_returns(
        clean_df.select("*", anchor_date(), running_peak())
        .groupBy("scheme_code")
        .agg(
            *build_lookback_aggregates(HORIZONS),
            *(expr.alias(name) for name, expr in build_risk_aggregates().items()),
            F.min(drawdown()).alias("maximum_drawdown"),
            *extra_aggregates,
        )
    )


def build_master_table(metrics: DataFrame, universe: DataFrame) -> DataFrame:
    """Join the output of :func:`compute_clean_metrics` with scheme attributes."""
    return _with_scheme_attributes(metrics, universe).select(
        *PERFORMANCE_COLUMNS, *build_risk_aggregates(), "maximum_drawdown"
    )


def fund_analytics(clean_df: DataFrame, universe: DataFrame) -> DataFrame:
    """Build the clean master table. A scheme with one NAV has null risk and a drawdown of 0."""
    return build_master_table(compute_clean_metrics(clean_df), universe)


def aggregate_scheme_stats(returns: DataFrame) -> DataFrame:
    """Compute all per-scheme statistics needed by the exports and reports in a single pass.

    Each row holds the :func:`compute_clean_metrics` output, the series aggregates, and the first
    and last NAV of each month, which :func:`get_month_boundary_navs` explodes into rows.
    """
    month = trunc("nav_date", "month")
    is_interior = (lag(month).over(date_ordered_window()) == month) & (
        lead(month).over(date_ordered_window()) == month
    )
    boundary_navs = collect_list(
        when(~col("inside").eqNullSafe(True), struct("nav_date", "nav"))
    )
    flagged_returns = returns.withColumn("inside", is_interior)
    return compute_clean_metrics(
        flagged_returns, *build_series_aggregates(), boundary_navs.alias("month_edges")
    )


def get_month_boundary_navs(scheme_stats: DataFrame) -> DataFrame:
    """Return each scheme's first and last NAV per month, which determine its period returns."""
    return scheme_stats.select("scheme_code", inline("month_edges"))
