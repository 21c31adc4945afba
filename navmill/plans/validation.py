"""Data quality checks on exported tables before the dashboard consumes them."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from navmill.errors import InputError
from navmill.functions.finance import AGE_TIERS, is_break
from navmill.operators import quality
from navmill.operators.investor_analysis import LOOKBACK_COLUMNS, RETURN_COLUMNS
from navmill.plans import report
from navmill.sources.warehouse import Warehouse


def _counts(is_violation: Column) -> list[Column]:
    return [
        F.count("*").alias("checked_rows"),
        count_if(is_violation).alias("findings"),
    ]


def _count_findings_by_scheme(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.groupBy("scheme_code").agg(*_counts(is_violation))


def _filter_findings_by_membership(
    scheme_counts: DataFrame, schemes: DataFrame, listed: bool
) -> DataFrame:
    """Set ``findings`` to null unless the scheme's membership in ``schemes`` matches ``listed``."""
    codes = schemes.select("scheme_code", lit(True).alias("listed")).distinct()
    findings = when(isnotnull("listed") == listed, col("findings"))
    return scheme_counts.join(codes, "scheme_code", "left").withColumn(
        "findings", findings
    )


def _check_key_uniqueness(master: DataFrame) -> DataFrame:
    duplicate_flag = (col("checked_rows") > 1).cast("bigint")
    return _count_findings_by_scheme(master, lit(True)).withColumn(
        "findings", duplicate_flag
    )


def _check_referential_integrity(navs: DataFrame, master: DataFrame) -> DataFrame:
    return _filter_findings_by_membership(
        _count_findings_by_scheme(navs, lit(True)), master, listed=False
    )


def _check_positive_navs(returns: DataFrame) -> DataFrame:
    return returns.agg(*_counts(isnull("nav") | (col("nav") <= 0)))


def _check_nav_continuity(returns: DataFrame, excluded: DataFrame) -> DataFrame:
    break_counts = _count_findings_by_scheme(returns, is_break("nav", "previous_nav"))
    return _filter_findings_by_membership(break_counts, excluded, listed=False)


def _check_exclusion_leaks(analytics: DataFrame, excluded: DataFrame) -> DataFrame:
    return _filter_findings_by_membership(
        _count_findings_by_scheme(analytics, lit(True)), excluded, listed=True
    )


def _check_nesting(dataset: DataFrame) -> DataFrame:
    report.show_all("Nesting violations", quality.find_nesting_violations(dataset))
    report.show({"Null rates": quality.compute_return_null_rates(dataset)})
    return dataset.agg(*_counts(quality.violates_nesting()))


def _check_age_consistency(dataset: DataFrame) -> DataFrame:
    is_youngest_tier = col("fund_age_tier").eqNullSafe(AGE_TIERS[0])
    return dataset.agg(*_counts(isnull("return_1y") != is_youngest_tier))


class Check(NamedTuple):
    """A data quality check.

    ``reads`` maps each input table to its required columns. ``count`` takes those tables and
    returns the counts of checked rows and findings.
    """

    count: Callable[..., DataFrame]
    reads: Mapping[str, Sequence[str]]


_CODE_COLUMNS = ("scheme_code",)
_NESTING_COLUMNS = (
    "scheme_name",
    *RETURN_COLUMNS,
    "annualized_volatility",
    *LOOKBACK_COLUMNS,
)

CHECKS = {
    "key_uniqueness": Check(_check_key_uniqueness, {"scheme_master": _CODE_COLUMNS}),
    "referential_integrity": Check(
        _check_referential_integrity,
        {"nav_master": _CODE_COLUMNS, "scheme_master": _CODE_COLUMNS},
    ),
    "return_hygiene": Check(_check_positive_navs, {"fund_daily_returns": ["nav"]}),
    "nav_continuity": Check(
        _check_nav_continuity,
        {
            "fund_daily_returns": [*_CODE_COLUMNS, "nav", "previous_nav"],
            "excluded_schemes": _CODE_COLUMNS,
        },
    ),
    "exclusion_proof": Check(
        _check_exclusion_leaks,
        {"fund_analytics": _CODE_COLUMNS, "excluded_schemes": _CODE_COLUMNS},
    ),
    "nesting": Check(
        _check_nesting, {"investor_fund_dataset": [*_CODE_COLUMNS, *_NESTING_COLUMNS]}
    ),
    "age_reconciliation": Check(
        _check_age_consistency,
        {"investor_fund_dataset": ["return_1y", "fund_age_tier"]},
    ),
}


def _load_required_tables(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    table_names = list(dict.fromkeys(name for check in checks for name in check.reads))
    tables = dict(zip(table_names, warehouse.require(*table_names)))
    missing_columns = {
        f"{name}.{column}"
        for check in checks
        for name, columns in check.reads.items()
        for column in columns
        if column not in tables[name].columns
    }
    if missing_columns:
        raise InputError(
            f"Missing columns in {warehouse.root}: {', '.join(sorted(missing_columns))}"
        )
    return tables


def validate_exports(
    warehouse: Warehouse, check_names: Sequence[str] | None = None
) -> DataFrame:
    """Run the named :data:`CHECKS` (all by default) and return row and finding counts per check.

    Findings never fail the job. An unknown check name or a missing required table or column does.
    """
    if unknown_checks := set(check_names or ()) - CHECKS.keys():
        raise InputError(
            f"Unknown checks {sorted(unknown_checks)}; choose from {', '.join(CHECKS)}"
        )
    selected_checks = {name: CHECKS[name] for name in check_names or CHECKS}
    tables = _load_required_tables(warehouse, list(selected_checks.values()))
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("checked_rows", "findings")
    ]
    results = (
        check.count(*map(tables.get, check.reads)).select(
            lit(name).alias("check_name"), *totals
        )
        for name, check in selected_checks.items()
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("findings") == 0
    )
