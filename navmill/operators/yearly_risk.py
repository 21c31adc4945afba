"""Full-history risk metrics from partial aggregates per scheme and year.

Volatility and drawdown depend on price order, so a late-arriving price cannot simply be added to a
running total. It only affects its own year's summary, however, and the yearly summaries can be
merged into full-history metrics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    least,
    max_by,
    min_by,
    sqrt,
    var_pop,
    zeroifnull,
)

from navmill.functions.finance import annualize, safe_divide, simple_return
from navmill.operators.returns import calendar_year

SUMMARY_SCHEMA = (
    "scheme_code bigint, year bigint, last_date date, open decimal(18,4), close decimal(18,4), "
    "high decimal(18,4), low decimal(18,4), drawdown double, "
    "returns bigint, mean double, variance double"
)


def summarize_years(prices: DataFrame) -> DataFrame:
    """Aggregate positive daily prices into OHLC, drawdown and return moments per scheme and year."""
    year_window = Window.partitionBy("scheme_code", "year").orderBy("nav_date")
    return (
        prices.select("scheme_code", "nav_date", "nav", calendar_year())
        .withColumns(
            {
                "previous": lag("nav").over(year_window),
                "peak": F.max("nav").over(year_window),
            }
        )
        .withColumn("daily_return", simple_return("nav", "previous"))
        .groupBy("scheme_code", "year")
        .agg(
            F.max("nav_date").alias("last_date"),
            min_by("nav", "nav_date").alias("open"),
            max_by("nav", "nav_date").alias("close"),
            F.max("nav").alias("high"),
            F.min("nav").alias("low"),
            F.min(simple_return("nav", "peak")).alias("drawdown"),
            count("daily_return").alias("returns"),
            zeroifnull(avg("daily_return")).alias("mean"),
            zeroifnull(var_pop("daily_return")).alias("variance"),
        )
    )


def combine_yearly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each scheme's yearly summaries into its latest NAV, volatility and drawdowns.

    Two values span year boundaries: the return from one year's close to the next year's open, and
    the drawdown from a prior year's peak to the current year's low.
    """
    scheme_window = Window.partitionBy("scheme_code").orderBy("year")
    prior_years = scheme_window.rowsBetween(Window.unboundedPreceding, -1)
    all_years = scheme_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return_count = col("returns")
    boundary_return = col("bridge")
    overall_mean = col("overall_mean")
    observations = return_count + boundary_return.isNotNull().cast("bigint")
    return_sum = return_count * col("mean") + zeroifnull(boundary_return)
    sum_squares = return_count * (
        col("variance") + F.pow(col("mean") - overall_mean, 2)
    ) + zeroifnull(F.pow(boundary_return - overall_mean, 2))
    latest_nav = max_by("close", "year")
    volatility = annualize(
        sqrt(safe_divide(F.sum(sum_squares), F.sum(observations) - 1))
    )
    max_drawdown = F.min(least("drawdown", simple_return("low", "earlier_peak")))
    return (
        summaries.withColumn(
            "bridge", simple_return("open", lag("close").over(scheme_window))
        )
        .withColumn("earlier_peak", F.max("high").over(prior_years))
        .withColumn(
            "overall_mean",
            safe_divide(
                F.sum(return_sum).over(all_years), F.sum(observations).over(all_years)
            ),
        )
        .groupBy("scheme_code")
        .agg(
            F.max("last_date").alias("latest_nav_date"),
            latest_nav.alias("latest_nav"),
            F.sum(observations).alias("return_observations"),
            volatility.alias("annualized_volatility"),
            simple_return(latest_nav, F.max("high")).alias("current_drawdown"),
            max_drawdown.alias("maximum_drawdown"),
        )
    )
