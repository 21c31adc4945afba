"""Daily, calendar and rolling returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    day,
    lag,
    last,
    max_by,
    min_by,
    month,
    trunc,
    year,
)

from navmill.functions.finance import simple_return, trailing_return
from navmill.functions.windows import date_ordered_window
from navmill.operators.prices import filter_valid_navs

ROLLING_HORIZONS = (1, 3, 5)


def calendar_month(date_col: str = "nav_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(date_col, "month").alias("month")


def calendar_year(date_col: str = "nav_date") -> Column:
    """Extract the year from a date, aliased as ``year``."""
    return year(date_col).cast("bigint").alias("year")


def daily_returns(daily_navs: DataFrame) -> DataFrame:
    """Compute the return between consecutive positive NAVs, regardless of date gaps.

    Each scheme's first row is retained, with a null ``previous_nav`` and ``daily_return``.
    """
    return (
        filter_valid_navs(daily_navs)
        .withColumn("previous_nav", lag("nav").over(date_ordered_window()))
        .withColumn("daily_return", simple_return("nav", "previous_nav"))
    )


def filter_non_null_returns(returns: DataFrame) -> DataFrame:
    """Drop each scheme's first row, which has no return."""
    return returns.filter(col("previous_nav").isNotNull())


def get_returns_with_day_spans(returns: DataFrame) -> DataFrame:
    """Select non-null returns and add ``days``, the number of calendar days each one spans."""
    days = datediff("nav_date", lag("nav_date").over(date_ordered_window()))
    return filter_non_null_returns(returns.withColumn("days", days))


def compute_series_size(returns: DataFrame) -> DataFrame:
    """Summarize a returns table in one row: row, scheme and return counts, and the date range."""
    return returns.agg(
        count("*").alias("nav_rows"),
        count_distinct("scheme_code").alias("schemes"),
        F.min("nav_date").alias("earliest_date"),
        F.max("nav_date").alias("latest_date"),
        count("daily_return").alias("calculated_returns"),
    )


def _compute_period_returns(
    intervals: DataFrame, period: Column, output_col: str
) -> DataFrame:
    """Roll up intervals (``start``, ``beginning_nav``, ``ending_nav``) to calendar period returns."""
    return (
        intervals.groupBy("scheme_code", period)
        .agg(
            min_by("beginning_nav", "start").alias("beginning_nav"),
            max_by("ending_nav", "start").alias("ending_nav"),
        )
        .withColumn(output_col, simple_return("ending_nav", "beginning_nav"))
    )


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute the return from a scheme's first to its last NAV within each calendar month.

    The previous month's close is not used, so monthly returns may not compound to annual returns.
    """
    daily_intervals = prices.withColumns(
        {
            "start": col("nav_date"),
            "beginning_nav": col("nav"),
            "ending_nav": col("nav"),
        }
    )
    return _compute_period_returns(daily_intervals, calendar_month(), "monthly_return")


def compute_annual_returns(monthly_returns: DataFrame) -> DataFrame:
    """Roll up :func:`compute_monthly_returns` to the first-to-last NAV return per calendar year."""
    monthly_intervals = monthly_returns.withColumnRenamed("month", "start")
    return _compute_period_returns(
        monthly_intervals, calendar_year("start"), "annual_return"
    )


def rolling_returns(
    prices: DataFrame, years: Sequence[int] = ROLLING_HORIZONS
) -> DataFrame:
    """Compute trailing returns as of every NAV date.

    With dates encoded as yyyymmdd integers, "on or before n calendar years ago" is a range frame
    ending at offset -10,000 * n, even for leap days. This avoids an as-of join per horizon.
    """
    day_number = year("nav_date") * 10_000 + month("nav_date") * 100 + day("nav_date")
    scheme_window = Window.partitionBy("scheme_code").orderBy("day_number")

    def lookback_nav(n: int) -> Column:
        return last("nav").over(
            scheme_window.rangeBetween(Window.unboundedPreceding, -10_000 * n)
        )

    return (
        prices.withColumn("day_number", day_number)
        .select(
            "scheme_code",
            "nav_date",
            "nav",
            *(lookback_nav(n).alias(f"past_{n}") for n in years),
        )
        .select(
            "scheme_code",
            "nav_date",
            "nav",
            *(trailing_return("nav", f"past_{n}", n) for n in years),
        )
    )
