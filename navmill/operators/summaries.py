"""Summaries of the per-scheme tables by category, AMC (fund house), plan and option.

Means are unweighted and ignore nulls. Labels are matched exactly, and nulls form their own group.
Functions that compute a median scan their input twice, so pass them a materialized table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    when,
    zeroifnull,
)

from navmill.functions.finance import to_percent
from navmill.operators.ordering import aggregate_with_median
from navmill.operators.schemes import CATEGORY_GROUPS, PEER_KEYS, PLANS

_CLEAN_MEANS = {
    "avg_return_1y": "return_1y",
    "avg_cagr_3y": "cagr_3y",
    "avg_cagr_5y": "cagr_5y",
    "avg_volatility": "annualized_volatility",
    "avg_max_drawdown": "maximum_drawdown",
}


def _summarize_clean_schemes(
    analytics: DataFrame, group_key: str, mean_columns: Mapping[str, str]
) -> DataFrame:
    return analytics.groupBy(group_key).agg(
        count("*").alias("scheme_count"),
        *(avg(metric).alias(name) for name, metric in mean_columns.items()),
        F.sum("aaum_cr_quarterly_avg").alias("total_aum_cr"),
    )


def summarize_categories(analytics: DataFrame) -> DataFrame:
    """Compute mean return, risk and AUM of the clean schemes in each category group."""
    mean_columns = {**_CLEAN_MEANS, "avg_aum_cr": "aaum_cr_quarterly_avg"}
    return _summarize_clean_schemes(analytics, "category_group_clean", mean_columns)


def summarize_amcs(analytics: DataFrame) -> DataFrame:
    """Compute mean return, mean risk and total AUM of each AMC's clean schemes."""
    return _summarize_clean_schemes(analytics, "amc", _CLEAN_MEANS)


def _filter_non_null_cagr_3y(analytics: DataFrame) -> DataFrame:
    return analytics.filter(col("cagr_3y").isNotNull())


def compute_amc_analytics(analytics: DataFrame) -> DataFrame:
    """Compute scheme mix, return, risk and consistency per AMC, over schemes with a 3-year CAGR."""
    category_counts = {
        f"{group.split()[0].lower()}_schemes": count_if(
            col("category_group_clean") == group
        )
        for group in CATEGORY_GROUPS
    }
    leading_columns = {
        "total_schemes": count("*"),
        "active_schemes": count_if("is_active"),
        **category_counts,
        "average_3y_cagr": avg("cagr_3y"),
    }
    trailing_columns = {
        "average_volatility": avg("annualized_volatility"),
        "average_maximum_drawdown": avg("maximum_drawdown"),
        "cagr_consistency_spread": stddev_samp("cagr_3y"),
    }
    aggregates = [
        expr.alias(name) for name, expr in (leading_columns | trailing_columns).items()
    ]
    return aggregate_with_median(
        _filter_non_null_cagr_3y(analytics),
        ["amc"],
        aggregates,
        of="cagr_3y",
        name="median_3y_cagr",
    ).select("amc", *leading_columns, "median_3y_cagr", *trailing_columns)


def compute_category_distribution(analytics: DataFrame) -> DataFrame:
    """Compute scheme counts per category group, with 3-year CAGR and volatility in percent."""
    aggregates = [
        count("*").alias("schemes"),
        count_if("is_active").alias("active_schemes"),
        avg("cagr_3y").alias("mean"),
        avg("annualized_volatility").alias("volatility"),
    ]
    return aggregate_with_median(
        analytics, ["category_group_clean"], aggregates, of="cagr_3y", name="median"
    ).select(
        "category_group_clean",
        "schemes",
        "active_schemes",
        to_percent("mean").alias("average_3y_cagr_pct"),
        to_percent("median").alias("median_3y_cagr_pct"),
        to_percent("volatility").alias("average_volatility_pct"),
    )


def compare_direct_to_regular(performance: DataFrame) -> DataFrame:
    """Compare the 3-year CAGR of Direct and Regular plans per sub-category.

    The input must include both plans; a Direct-only universe leaves the Regular columns empty.
    """
    group_keys = [*PEER_KEYS, "category_sub"]
    aggregates = [count("*").alias("schemes"), avg("cagr_3y").alias("avg")]
    plan_stats = aggregate_with_median(
        _filter_non_null_cagr_3y(performance),
        [*group_keys, "scheme_plan"],
        aggregates,
        "cagr_3y",
        "median",
    )

    def pivot_metric(plan: str, metric: str) -> Column:
        return F.max(when(col("scheme_plan") == plan, col(metric)))

    return plan_stats.groupBy(*group_keys).agg(
        *(
            zeroifnull(pivot_metric(p, "schemes")).alias(f"{p.lower()}_schemes")
            for p in PLANS
        ),
        *(pivot_metric(p, "avg").alias(f"avg_{p.lower()}_3y_cagr") for p in PLANS),
        *(
            pivot_metric(p, "median").alias(f"median_{p.lower()}_3y_cagr")
            for p in PLANS
        ),
    )


def compare_growth_to_idcw(performance: DataFrame) -> DataFrame:
    """Compare Growth and IDCW 3-year CAGR per category group. Payouts are not added back."""
    cagr_by_option = {
        option.lower(): when(col("scheme_option") == option, col("cagr_3y"))
        for option in ("Growth", "IDCW")
    }
    return (
        _filter_non_null_cagr_3y(performance)
        .groupBy("category_group_clean")
        .agg(
            *(
                count(cagr).alias(f"{option}_schemes")
                for option, cagr in cagr_by_option.items()
            ),
            *(
                avg(cagr).alias(f"avg_{option}_3y_cagr")
                for option, cagr in cagr_by_option.items()
            ),
        )
    )
