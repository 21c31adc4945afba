"""Data quality checks for the model and its outputs. Checks return findings and never fail a job."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from navmill.functions.finance import simple_return
from navmill.functions.windows import date_ordered_window
from navmill.operators.investor_analysis import LOOKBACK_COLUMNS, RETURN_COLUMNS
from navmill.operators.prices import filter_to_schemes, aggregate_for_schemes
from navmill.operators.profiling import compute_null_rates

# Scheme master flag thresholds: maximum days since the last NAV (active), maximum NAV count (stale).
ACTIVE_WITHIN_DAYS = 45
STALE_UP_TO_DAYS = 2

SHARED_METRICS = (*RETURN_COLUMNS, "annualized_volatility", "maximum_drawdown")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, including null keys, with their row count as ``cnt``."""
    return df.groupBy(*keys).agg(count("*").alias("cnt")).filter(col("cnt") > 1)


def find_model_duplicate_keys(navs: DataFrame, master: DataFrame) -> DataFrame:
    """Return duplicate keys in the NAV history and scheme master, labelled by ``table_name``."""
    nav_duplicates = find_duplicate_keys(navs, ["scheme_code", "nav_date"])
    master_duplicates = find_duplicate_keys(master, ["scheme_code"])
    return nav_duplicates.select(
        lit("nav_history").alias("table_name"), "*"
    ).unionByName(
        master_duplicates.withColumn("table_name", lit("scheme_master")),
        allowMissingColumns=True,
    )


def count_rows_by_scheme_code(navs: DataFrame, master: DataFrame) -> DataFrame:
    """Count master, active and NAV rows per scheme code, flagging master codes as ``matched``.

    Both tables are counted in one aggregation, which avoids joining or shuffling individual NAV rows.
    """
    combined = master.select(
        "scheme_code", "is_active", lit(True).alias("in_master")
    ).unionByName(
        navs.select("scheme_code", lit(False).alias("in_master")),
        allowMissingColumns=True,
    )
    return combined.groupBy("scheme_code").agg(
        count_if("in_master").alias("versions"),
        count_if("is_active").alias("active"),
        count_if(~col("in_master")).alias("prices"),
        (col("scheme_code").isNotNull() & F.max("in_master")).alias("matched"),
    )


def summarize_model(scheme_counts: DataFrame) -> DataFrame:
    """Roll up :func:`count_rows_by_scheme_code` into total, duplicate and unmatched counts."""
    is_matched = col("matched")
    totals = {
        "schemes": col("versions"),
        "active_schemes": col("active"),
        "duplicate_scheme_codes": when(col("versions") > 1, 1),
        "total_nav_rows": col("prices"),
        "matched_rows": when(is_matched, col("prices")),
        "unmatched_rows": when(~is_matched, col("prices")),
    }
    return scheme_counts.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in totals.items())
    )


def referential_integrity(navs: DataFrame, master: DataFrame) -> DataFrame:
    """Return a single row counting all NAV rows and those with and without a match in the master."""
    summary = summarize_model(count_rows_by_scheme_code(navs, master))
    return summary.select("total_nav_rows", "matched_rows", "unmatched_rows")


def _compute_history_ranges(prices: DataFrame) -> DataFrame:
    return prices.groupBy("scheme_code").agg(
        count("*").alias("history_rows"),
        F.min("nav_date").alias("history_first_date"),
        F.max("nav_date").alias("history_last_date"),
    )


def nav_coverage(universe: DataFrame, navs: DataFrame) -> DataFrame:
    """Summarize raw NAV history per category group, including schemes without any NAVs."""
    return (
        universe.join(
            aggregate_for_schemes(navs, universe, _compute_history_ranges),
            "scheme_code",
            "left",
        )
        .groupBy("category_group_clean")
        .agg(
            count("*").alias("schemes"),
            zeroifnull(F.sum("history_rows")).alias("nav_records"),
            F.min("history_first_date").alias("earliest_nav"),
            F.max("history_last_date").alias("latest_nav"),
        )
    )


def audit_scheme_master(
    schemes: DataFrame, daily: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return mismatches between the scheme master and NAV history, one row per scheme and issue."""
    first_date = col("history_first_date")
    last_date = col("history_last_date")
    history_days = zeroifnull("history_rows")
    in_master = col("in_master").isNotNull()
    expected = {
        "first_date": first_date,
        "last_date": last_date,
        "is_active": datediff(lit(as_of), last_date) <= ACTIVE_WITHIN_DAYS,
        "is_stale": history_days <= STALE_UP_TO_DAYS,
    }
    mismatches = (
        when(~col(name).eqNullSafe(value), name) for name, value in expected.items()
    )
    issues = (
        when(~in_master, array(lit("not_in_master")))
        .when(history_days == 0, array(lit("no_history")))
        .otherwise(array_compact(array(*mismatches)))
    )
    return (
        schemes.withColumn("in_master", lit(True))
        .join(_compute_history_ranges(daily), "scheme_code", "full")
        .select(
            "scheme_code",
            explode(issues).alias("issue"),
            history_days.alias("history_days"),
            first_date,
            last_date,
        )
    )


def find_nav_gaps(daily: DataFrame, longer_than_days: int = 14) -> DataFrame:
    """Find long gaps between positive NAVs, which daily returns and lookbacks silently span.

    ``unusable_days`` counts the dates within a gap that have a row but no valid NAV.
    """
    valid_navs = daily.withColumn(
        "day", row_number().over(date_ordered_window())
    ).filter(col("nav") > 0)
    previous_date = lag("nav_date").over(date_ordered_window())
    unusable_days = col("day") - lag("day").over(date_ordered_window()) - 1
    return valid_navs.select(
        "scheme_code",
        previous_date.alias("previous_date"),
        "nav_date",
        datediff("nav_date", previous_date).cast("bigint").alias("gap_days"),
        unusable_days.cast("bigint").alias("unusable_days"),
        simple_return("nav", lag("nav").over(date_ordered_window())).alias(
            "gap_return"
        ),
    ).filter(col("gap_days") > longer_than_days)


def violates_nesting() -> Column:
    """Return a predicate for schemes that have a long-horizon return but lack a shorter one."""
    missing_1y, missing_3y, missing_5y = map(isnull, RETURN_COLUMNS)
    return (~missing_5y & missing_3y) | (~missing_3y & missing_1y)


def find_nesting_violations(dataset: DataFrame) -> DataFrame:
    """Return the schemes matching :func:`violates_nesting`, with their returns."""
    return dataset.filter(violates_nesting()).select(
        "scheme_code", "scheme_name", *RETURN_COLUMNS
    )


def compute_metric_coverage(analytics: DataFrame) -> DataFrame:
    """Compute null and non-null counts for each metric in an investor table."""
    return compute_null_rates(
        analytics, [*SHARED_METRICS, "cagr_since_inception", *LOOKBACK_COLUMNS]
    )


def compute_return_null_rates(analytics: DataFrame) -> DataFrame:
    """Compute null rates for returns, volatility and the underlying lookback NAVs."""
    return compute_null_rates(
        analytics, [*RETURN_COLUMNS, "annualized_volatility", *LOOKBACK_COLUMNS]
    )


def count_exclusion_leaks(analytics: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return a single row counting excluded schemes still in ``analytics``. The count must be 0."""
    return filter_to_schemes(analytics, excluded).agg(
        count("*").alias("leaked_schemes")
    )


def build_exclusion_audit(
    excluded: DataFrame, blocklist: DataFrame, analytics: DataFrame, dataset: DataFrame
) -> DataFrame:
    """Report where each flagged or blocklisted scheme appears and whether the blocklist omits it."""
    tables = {
        "flagged": excluded,
        "listed": blocklist,
        "in_fund_analytics": analytics,
        "in_investor_dataset": dataset,
    }
    tagged_codes = (
        df.select("scheme_code", lit(name).alias("seen")) for name, df in tables.items()
    )
    is_flagged = col("flagged")
    is_blocklisted = col("listed")
    return (
        reduce(DataFrame.unionByName, tagged_codes)
        .groupBy("scheme_code")
        .agg(*(F.max(col("seen") == name).alias(name) for name in tables))
        .filter(col("scheme_code").isNotNull() & (is_flagged | is_blocklisted))
        .withColumn(
            "missed_by_list", is_flagged & col("in_investor_dataset") & ~is_blocklisted
        )
    )


def reconcile_analytics(
    clean_metrics: DataFrame, investor_metrics: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return per-scheme metric mismatches between the clean and investor analyses, with a reason."""
    clean_values = clean_metrics.select(
        "scheme_code", struct(*SHARED_METRICS).alias("clean")
    )
    metric_pairs = (
        struct(
            lit(name).alias("metric"),
            col("clean")[name].alias("clean_value"),
            col(name).alias("investor_value"),
        )
        for name in SHARED_METRICS
    )
    reason = when(col("has_break"), "excluded").otherwise("price_rules")
    clean_value = col("clean_value")
    investor_value = col("investor_value")
    return (
        investor_metrics.join(clean_values, "scheme_code", "left")
        .select("scheme_code", inline(array(*metric_pairs)), reason.alias("reason"))
        .filter(
            (clean_value.isNull() != investor_value.isNull())
            | (F.abs(clean_value - investor_value) > tolerance)
        )
    )
