"""Volatility, downside risk and drawdowns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    lag,
    lead,
    max_by,
    nullifzero,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from navmill.functions.finance import TRADING_DAYS_PER_YEAR, annualize, simple_return
from navmill.functions.windows import date_ordered_window, cumulative_window
from navmill.operators.returns import filter_non_null_returns


def _squared_loss() -> Column:
    """Square negative returns; other returns map to 0 and nulls stay null."""
    daily_return = col("daily_return")
    return when(daily_return >= 0, 0.0).otherwise(daily_return * daily_return)


def build_risk_aggregates(
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> dict[str, Column]:
    """Build named aggregates of ``daily_return``. All are null without returns, even the counts.

    Downside deviation averages over all days, with gains counting as zero.
    """
    daily_return = col("daily_return")
    volatility = stddev_samp(daily_return)
    downside_deviation = sqrt(avg(_squared_loss()))
    positive_days = F.sum((daily_return > 0).cast("bigint"))
    return {
        "trading_days": nullifzero(count(daily_return)),
        "avg_daily_return": avg(daily_return),
        "daily_volatility": volatility,
        "annualized_volatility": annualize(volatility, periods_per_year),
        "worst_daily_return": F.min(daily_return),
        "best_daily_return": F.max(daily_return),
        "positive_days": positive_days,
        "negative_days": F.sum((daily_return < 0).cast("bigint")),
        "positive_day_ratio": try_divide(positive_days, count(daily_return)),
        "downside_deviation": downside_deviation,
        "annualized_downside_deviation": annualize(
            downside_deviation, periods_per_year
        ),
    }


def compute_risk_metrics(
    returns: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Apply :func:`build_risk_aggregates` to the full history of each scheme that has a return."""
    aggregates = (
        expr.alias(name)
        for name, expr in build_risk_aggregates(periods_per_year).items()
    )
    return filter_non_null_returns(returns).groupBy("scheme_code").agg(*aggregates)


def running_peak() -> Column:
    """Return the scheme's cumulative maximum NAV, aliased as ``running_peak``."""
    return F.max("nav").over(cumulative_window()).alias("running_peak")


def drawdown() -> Column:
    """Return the drawdown from :func:`running_peak`; null until the first positive NAV."""
    return simple_return("nav", "running_peak")


def compute_drawdown_series(prices: DataFrame) -> DataFrame:
    """Compute the running peak and drawdown for every NAV date."""
    peaks = prices.select("scheme_code", "nav_date", "nav", running_peak())
    return peaks.withColumn("drawdown", drawdown())


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each scheme's maximum drawdown, expressed as zero or a negative value."""
    max_drawdown = F.min("drawdown").alias("maximum_drawdown")
    return compute_drawdown_series(prices).groupBy("scheme_code").agg(max_drawdown)


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Find each contiguous period below the running peak, with its trough and recovery date.

    An ongoing episode has a null ``recovery_date`` and is measured to the scheme's last NAV date.
    """
    is_below_peak = col("nav") < col("running_peak")
    drawdowns = compute_drawdown_series(prices).withColumns(
        {
            "peak_date": F.max(when(~is_below_peak, col("nav_date"))).over(
                cumulative_window()
            ),
            "next_date": lead("nav_date").over(date_ordered_window()),
        }
    )
    episodes = (
        drawdowns.filter(is_below_peak)
        .groupBy("scheme_code", "peak_date")
        .agg(
            F.min(struct("nav", "nav_date", "drawdown")).alias("trough"),
            max_by("next_date", "nav_date").alias("recovery_date"),
            F.max("nav_date").alias("last_date"),
        )
    )
    duration = datediff(coalesce("recovery_date", "last_date"), "peak_date")
    return episodes.select(
        "scheme_code",
        "peak_date",
        col("trough.nav_date").alias("trough_date"),
        "recovery_date",
        col("trough.drawdown").alias("depth"),
        duration.cast("bigint").alias("duration_days"),
    )


def _window_moments(window: WindowSpec) -> Column:
    return struct(
        avg("daily_return").over(window).alias("mean"),
        var_pop("daily_return").over(window).alias("variance"),
        F.sum(_squared_loss()).over(window).alias("losses"),
    )


def rolling_volatility(
    returns: DataFrame,
    window_size: int = TRADING_DAYS_PER_YEAR,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute rolling annualized volatility and downside deviation over ``window_size`` returns.

    A sliding frame would aggregate ``window_size`` rows for every row, and differencing cumulative
    sums loses a low-volatility fund's variance after one large jump. Returns are instead split into
    blocks of ``window_size`` rows. Each frame is then the tail of one block plus the head of the
    next, and their cumulative moments are merged without catastrophic cancellation.
    """
    indexed_returns = (
        filter_non_null_returns(returns)
        .select("scheme_code", "nav_date", "daily_return")
        .withColumn("index", row_number().over(date_ordered_window()) - 1)
        .withColumn("block", floor(col("index") / window_size))
    )
    block_window = Window.partitionBy("scheme_code", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_moments = (
        indexed_returns.withColumn(
            "head", _window_moments(block_window.orderBy("index"))
        )
        .withColumn("tail", _window_moments(block_window.orderBy(desc("index"))))
        .withColumn("tail", lag("tail", window_size - 1).over(date_ordered_window()))
        .filter(col("index") >= window_size - 1)
    )
    head, tail = col("head"), col("tail")
    head_count = (col("index") % window_size + 1).cast("double")
    tail_count = window_size - head_count
    between_sum_squares = (
        F.pow(head["mean"] - tail["mean"], 2) * head_count * tail_count / window_size
    )
    sum_squares = (
        head["variance"] * head_count
        + tail["variance"] * tail_count
        + between_sum_squares
    )
    squared_losses = head["losses"] + when(tail_count > 0, tail["losses"]).otherwise(
        0.0
    )
    return partial_moments.select(
        "scheme_code",
        "nav_date",
        annualize(sqrt(sum_squares / (window_size - 1)), periods_per_year).alias(
            "annualized_volatility"
        ),
        annualize(sqrt(squared_losses / window_size), periods_per_year).alias(
            "annualized_downside_deviation"
        ),
    )
