"""Stages of the batch rebuild.

Each stage reads its inputs from a :class:`Warehouse`, fails if any are missing, overwrites its own
tables and prints a report. Any stage can therefore be rerun or used to resume an interrupted run.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from navmill.operators import (
    breaks,
    clean_analysis,
    dashboard,
    investor_analysis,
    leaderboards,
    prices,
    profiling,
    quality,
    rankings,
    returns,
    schemes,
    summaries,
)
from navmill.plans import report
from navmill.runtime import materialize
from navmill.sources import raw
from navmill.sources.warehouse import Warehouse

CLEAN_TABLES = (
    "fund_analytics",
    "fund_annual_returns",
    "fund_monthly_returns",
    "fund_category_summary",
    "fund_amc_summary",
)
INVESTOR_TABLES = (
    "fund_performance",
    "fund_risk",
    "investor_analytics",
    "fund_rankings",
    "investor_fund_dataset",
    "amc_analytics",
    "direct_regular_comparison",
    "growth_idcw_comparison",
)


def _build_labelled_preview(
    navs: DataFrame, master: DataFrame, counts_by_code: DataFrame, max_rows: int = 10
) -> DataFrame:
    """Return up to ``max_rows`` NAV rows joined with their scheme labels.

    Each selected code has at least one price, so ``max_rows`` codes are enough to fill the preview.
    """
    codes = [
        row.scheme_code
        for row in counts_by_code.filter("matched AND prices > 0").take(max_rows)
    ]
    is_selected = col("scheme_code").isin(codes)
    labels = schemes.build_scheme_dimension(master.filter(is_selected)).limit(max_rows)
    return prices.with_scheme_labels(navs.filter(is_selected), labels).limit(max_rows)


def build_model(warehouse: Warehouse, nav_path: str, scheme_path: str) -> DataFrame:
    """Load the raw files into ``nav_master`` and ``scheme_master`` and return a summary.

    A malformed date fails the job before the existing tables are modified. Duplicate scheme codes
    and prices with no matching scheme are reported but do not fail the job.
    """
    navs, master = warehouse.write_all(
        nav_master=raw.scan_nav_history(warehouse.spark, nav_path),
        scheme_master=raw.scan_scheme_master(warehouse.spark, scheme_path),
    )
    counts_by_code = materialize(quality.count_rows_by_scheme_code(navs, master))
    summary = quality.summarize_model(counts_by_code)
    preview = _build_labelled_preview(navs, master, counts_by_code)
    sections = {"Model": summary, "Prices with their schemes": preview}
    if duplicate_count := summary.first()["duplicate_scheme_codes"]:
        duplicate_codes = counts_by_code.filter("versions > 1").select(
            "scheme_code", "versions"
        )
        sections[f"WARNING: {duplicate_count} scheme codes are repeated"] = (
            profiling.get_ordered_sample(duplicate_codes, ["scheme_code"], 10)
        )
    report.show(sections)
    return summary


def choose_universe(warehouse: Warehouse) -> DataFrame:
    """Write and return ``fund_universe``, the active Direct Growth schemes."""
    dimension = schemes.build_scheme_dimension(warehouse.read("scheme_master"))
    universe = warehouse.write("fund_universe", schemes.fund_universe(dimension))
    report.show(
        {
            "Fund universe": profiling.summarize_universe(universe),
            "Schemes per group": profiling.count_schemes_by(
                universe, "category_group_clean"
            ),
            "Largest fund houses": profiling.get_top_amcs_by_count(universe),
        }
    )
    return universe


def compute_daily_returns(warehouse: Warehouse) -> DataFrame:
    """Store and return ``fund_daily_returns``."""
    navs, universe = warehouse.require("nav_master", "fund_universe")
    daily_navs = prices.daily_navs(navs, universe, counted=False)
    daily_returns = warehouse.write(
        "fund_daily_returns", returns.daily_returns(daily_navs)
    )
    first_rows = profiling.get_ordered_sample(
        daily_returns, ["scheme_code", "nav_date"], 15
    )
    report.show(
        {
            "Daily returns": returns.compute_series_size(daily_returns),
            "First rows": first_rows,
        }
    )
    return daily_returns


def flag_discontinuities(warehouse: Warehouse) -> DataFrame:
    """Write ``nav_discontinuities`` and ``excluded_schemes`` and return ``nav_discontinuities``."""
    breaks_and_first_rows = materialize(
        breaks.filter_breaks_and_first_rows(warehouse.read("fund_daily_returns"))
    )
    detected_breaks = breaks.detect_nav_discontinuities(breaks_and_first_rows)
    discontinuities, _ = warehouse.write_all(
        nav_discontinuities=detected_breaks,
        excluded_schemes=breaks.excluded_schemes(detected_breaks),
    )
    report.show(
        {
            "Schemes with price breaks": breaks.compute_exclusion_share(
                breaks_and_first_rows
            ),
            "Breaks by type": breaks.summarize_break_types(discontinuities),
        }
    )
    return discontinuities


def _sort_by_scheme(df: DataFrame, period_column: str) -> DataFrame:
    """Sort within partitions to enable data skipping when readers filter the export by scheme."""
    return df.sortWithinPartitions("scheme_code", period_column)


def run_clean_analysis(warehouse: Warehouse) -> DataFrame:
    """Export the five :data:`CLEAN_TABLES` and return ``fund_analytics``."""
    universe, daily_returns, excluded = warehouse.require(
        "fund_universe", "fund_daily_returns", "excluded_schemes"
    )
    return export_clean_analysis(warehouse, universe, daily_returns, excluded)


def export_clean_analysis(
    warehouse: Warehouse,
    universe: DataFrame,
    daily_returns: DataFrame,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Export :data:`CLEAN_TABLES` in one pass over the returns and return ``fund_analytics``.

    If ``excluded`` is omitted, the excluded schemes are derived from the same pass.
    """
    scheme_stats = materialize(clean_analysis.aggregate_scheme_stats(daily_returns))
    excluded = scheme_stats.filter("broken") if excluded is None else excluded
    clean_stats = prices.exclude_schemes(scheme_stats, excluded)
    monthly_returns = returns.compute_monthly_returns(
        clean_analysis.get_month_boundary_navs(clean_stats)
    )
    analytics, stored_monthly_returns = warehouse.write_all(
        fund_analytics=clean_analysis.build_master_table(clean_stats, universe),
        fund_monthly_returns=_sort_by_scheme(monthly_returns, "month"),
    )
    aum_desc = desc("total_aum_cr")
    warehouse.write_all(
        fund_annual_returns=_sort_by_scheme(
            returns.compute_annual_returns(stored_monthly_returns), "year"
        ),
        fund_category_summary=summaries.summarize_categories(analytics).orderBy(
            aum_desc
        ),
        fund_amc_summary=summaries.summarize_amcs(analytics).orderBy(aum_desc),
    )
    report.show(
        {
            "Exclusions": excluded.agg(count("*").alias("excluded_schemes")),
            "Returns before and after exclusions": breaks.roll_up_series_stats(
                scheme_stats
            ),
            "Exported tables": warehouse.row_counts(CLEAN_TABLES),
            "Leak check (must be 0)": quality.count_exclusion_leaks(
                analytics, excluded
            ),
            "Top funds by three-year CAGR": leaderboards.top_funds_3y(analytics),
        }
    )
    return analytics


def compute_investor_metrics(selected_schemes: DataFrame, navs: DataFrame) -> DataFrame:
    """Build investor analytics for ``selected_schemes`` in a single scan of the typed NAVs."""
    price_stats = investor_analysis.aggregate_price_history(
        prices.daily_navs(navs, selected_schemes, counted=False)
    )
    return investor_analysis.investor_analytics(
        investor_analysis.compute_scheme_metrics(selected_schemes, price_stats)
    )


def run_investor_analysis(warehouse: Warehouse) -> DataFrame:
    """Export the eight :data:`INVESTOR_TABLES` and return ``investor_fund_dataset``.

    The two comparison tables cover active schemes of every plan and option; the other tables cover
    only the universe. All are computed from a single pass over the prices.
    """
    universe, navs, _, master = warehouse.require(
        "fund_universe", "nav_master", "fund_daily_returns", "scheme_master"
    )
    active_schemes = schemes.fund_universe(
        schemes.build_scheme_dimension(master), plan=None, option=None
    )
    selected_schemes = materialize(
        universe.unionByName(prices.exclude_schemes(active_schemes, universe))
    )
    metrics = materialize(compute_investor_metrics(selected_schemes, navs))
    active_metrics = metrics.filter("is_active")

    analytics = warehouse.write(
        "investor_analytics", prices.filter_to_schemes(metrics, universe)
    )
    fund_rankings, amc_analytics, *_ = warehouse.write_all(
        fund_rankings=rankings.fund_rankings(analytics),
        amc_analytics=summaries.compute_amc_analytics(analytics),
        fund_performance=investor_analysis.fund_performance(analytics),
        fund_risk=investor_analysis.select_fund_risk(analytics),
        direct_regular_comparison=summaries.compare_direct_to_regular(active_metrics),
        growth_idcw_comparison=summaries.compare_growth_to_idcw(active_metrics),
    )
    dataset = warehouse.write(
        "investor_fund_dataset", rankings.investor_dataset(fund_rankings)
    )
    category_distribution = summaries.compute_category_distribution(dataset).orderBy(
        desc("schemes")
    )
    report.show(
        {
            "Metric coverage": quality.compute_metric_coverage(dataset),
            "Top equity funds": leaderboards.get_top_funds_in_group(dataset),
            "Top fund houses": leaderboards.get_top_amcs_by_cagr(amc_analytics),
            "Category groups": category_distribution,
        }
    )
    return dataset


def add_fund_age_tier(warehouse: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Overwrite ``investor_fund_dataset``, adding age tiers at ``as_of`` (today by default)."""
    tiered_dataset = dashboard.with_age_tier(
        warehouse.read("investor_fund_dataset"), as_of
    )
    report.show(
        {"Schemes per age tier": dashboard.compute_age_tier_coverage(tiered_dataset)}
    )
    return warehouse.write("investor_fund_dataset", tiered_dataset)


def check_nesting(warehouse: Warehouse) -> DataFrame:
    """Return the exported schemes that have a long-horizon return but lack a shorter one."""
    dataset = warehouse.read("investor_fund_dataset")
    violations = quality.find_nesting_violations(dataset)
    report.show(
        {
            "Nesting check": violations.agg(count("*").alias("violations")),
            "Null rates": quality.compute_return_null_rates(dataset),
        }
    )
    return violations
