"""Read-only data inspection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from navmill.operators import profiling, quality
from navmill.plans import report
from navmill.runtime import materialize
from navmill.sources import raw
from navmill.sources.warehouse import Warehouse


def inspect_nav_file(spark: SparkSession, path: str) -> DataFrame:
    """Preview the raw NAV file and return its column profile."""
    raw_navs = raw.read_parquet(spark, path)
    report.show({"Price file": raw_navs.limit(10)})
    return profiling.profile_columns(raw_navs, key="scheme_code")


def inspect_scheme_file(spark: SparkSession, path: str) -> DataFrame:
    """Preview the raw scheme file and return the missing value count per column."""
    raw_schemes = raw.read_scheme_file(spark, path)
    report.show({"Scheme file": raw_schemes.limit(5)})
    return profiling.count_missing_cells(raw_schemes)


def describe_scheme_master(spark: SparkSession, path: str) -> DataFrame:
    """Load the scheme master, print its schema and return the DataFrame."""
    master = raw.load_scheme_master(spark, path)
    report.show_rows("Scheme master", ["column_name", "data_type"], master.dtypes)
    return master


def check_coverage(warehouse: Warehouse) -> DataFrame:
    """Return NAV history coverage for each category group in the universe."""
    return quality.nav_coverage(*warehouse.require("fund_universe", "nav_master"))


def audit_exclusions(warehouse: Warehouse, blocklist: DataFrame) -> DataFrame:
    """Reconcile detected breaks with the manual blocklist and report any exclusion leaks."""
    excluded, analytics, dataset = warehouse.require(
        "excluded_schemes", "fund_analytics", "investor_fund_dataset"
    )
    audit = materialize(
        quality.build_exclusion_audit(excluded, blocklist, analytics, dataset)
    )
    leak_count = count_if(col("flagged") & col("in_fund_analytics")).alias(
        "leaked_schemes"
    )
    report.show({"Leak check (must be 0)": audit.agg(leak_count)})
    return audit
