"""Market-wide time series analysis, including the impact of NAV breaks and survivorship bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    product,
    stddev_samp,
    var_samp,
    when,
)

from navmill.functions.finance import MONTHS_PER_YEAR, annualize, simple_return
from navmill.functions.windows import lag_months
from navmill.operators.ordering import with_median_of_others
from navmill.operators.returns import (
    filter_non_null_returns,
    calendar_month,
    calendar_year,
)
from navmill.operators.schemes import PEER_KEYS, with_attributes
from navmill.runtime import materialize

GROUP_COLUMN = "category_group_clean"
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A standard deviation below this is treated as floating-point error.
_FLAT_BENCHMARK_TOLERANCE = 1e-9


def compute_break_impact(metrics: DataFrame) -> DataFrame:
    """Compute mean return and risk per category group, with and without NAV-break schemes."""
    metric_columns = {
        "cagr_5y": "cagr_5y",
        "volatility": "annualized_volatility",
        "drawdown": "maximum_drawdown",
    }
    scopes = {"all": lit(True), "clean": ~col("has_break")}
    avg_exprs = (
        avg(when(condition, col(column))).alias(f"avg_{metric}_{scope}")
        for metric, column in metric_columns.items()
        for scope, condition in scopes.items()
    )
    return metrics.groupBy(GROUP_COLUMN).agg(
        count("*").alias("schemes"),
        count_if("has_break").alias("broken_schemes"),
        *avg_exprs,
    )


def compute_survivorship_bias(
    annual_returns: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Compute the mean annual return per category group for all schemes and for active ones."""
    return (
        with_attributes(annual_returns, schemes, GROUP_COLUMN, "is_active")
        .groupBy(GROUP_COLUMN, "year")
        .agg(
            count("*").alias("schemes"),
            count_if("is_active").alias("surviving_schemes"),
            avg("annual_return").alias("avg_return_all"),
            avg(when(col("is_active"), col("annual_return"))).alias(
                "avg_return_survivors"
            ),
        )
    )


def _compute_month_over_month_returns(monthly: DataFrame) -> DataFrame:
    """Compute the return between the closing NAVs of consecutive calendar months as ``step``."""
    return (
        monthly.withColumn("previous_close", lag_months("ending_nav"))
        .filter(col("previous_close").isNotNull())
        .select(
            "scheme_code",
            "month",
            simple_return("ending_nav", "previous_close").alias("step"),
        )
    )


def compute_peer_benchmark_metrics(
    monthly: DataFrame, universe: DataFrame, min_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute beta, annualized alpha and tracking error against the leave-one-out peer median.

    Beta and alpha are null when the benchmark has near-zero variance.
    """
    returns = materialize(
        with_attributes(
            _compute_month_over_month_returns(monthly), universe, *PEER_KEYS
        )
    )
    scheme_return = col("step")
    benchmark = col("median_of_others")
    variance = var_samp(benchmark)
    beta = when(
        variance >= _FLAT_BENCHMARK_TOLERANCE**2,
        covar_samp(scheme_return, benchmark) / variance,
    )
    return (
        with_median_of_others(returns, returns, [*PEER_KEYS, "month"], "step")
        .filter(benchmark.isNotNull())
        .groupBy("scheme_code", *PEER_KEYS)
        .agg(
            count("*").alias("months"),
            beta.alias("beta"),
            (MONTHS_PER_YEAR * (avg(scheme_return) - beta * avg(benchmark))).alias(
                "alpha"
            ),
            annualize(stddev_samp(scheme_return - benchmark), MONTHS_PER_YEAR).alias(
                "tracking_error"
            ),
        )
        .filter(col("months") >= min_months)
    )


def build_category_index(
    monthly: DataFrame, universe: DataFrame, base: float = 100.0
) -> DataFrame:
    """Build an equal-weighted growth index per category group from month-over-month returns.

    The cumulative product runs after aggregation, so each window has only one row per month.
    """
    cumulative_window = Window.partitionBy(GROUP_COLUMN).orderBy("month")
    return (
        with_attributes(
            _compute_month_over_month_returns(monthly), universe, GROUP_COLUMN
        )
        .groupBy(GROUP_COLUMN, "month")
        .agg(count("*").alias("schemes"), avg("step").alias("mean_return"))
        .withColumn(
            "index_level",
            base * product(1 + col("mean_return")).over(cumulative_window),
        )
    )


def approx_return_quantiles(
    returns: DataFrame, universe: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per category group and year.

    Each estimate is an observed return with a relative rank error of at most ``1 / accuracy``.
    Only fixed-size summaries are shuffled.
    """
    quantiles = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        with_attributes(filter_non_null_returns(returns), universe, GROUP_COLUMN)
        .groupBy(GROUP_COLUMN, calendar_year())
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def approx_monthly_coverage(navs: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count NAV rows per month and estimate the monthly and cumulative distinct scheme counts.

    Distinct counts shuffle only HyperLogLog sketches (0.8% standard error at 14 bits). Sketches are
    mergeable, so the cumulative count is a window over one sketch per calendar month.
    """
    scheme_sketch = hll_sketch_agg("scheme_code", precision_bits)
    monthly_sketches = (
        navs.filter(col("scheme_code").isNotNull())
        .groupBy(calendar_month())
        .agg(count("nav_date").alias("nav_rows"), scheme_sketch.alias("sketch"))
        .filter(col("nav_rows") > 0)
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "nav_rows",
        hll_sketch_estimate("sketch").alias("approx_schemes"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_schemes_to_date"),
    )
