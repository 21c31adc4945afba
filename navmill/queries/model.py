"""Queries that load, profile and validate the raw NAV history and scheme master."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import lineage, market, prices, profiling, quality
from navmill.plans import inspection, rebuild, stages, validation
from navmill.plans.tables import FundTables
from navmill.queries import SNAPSHOT_DATE
from navmill.runtime import create_work_dir
from navmill.sources import raw
from navmill.sources.warehouse import Warehouse, create_temp_warehouse


def full_rebuild(
    spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Rebuild all 19 tables from the raw files and return their row counts."""
    tables = FundTables(spark, data_dir)
    output_dir = create_work_dir(spark, "rebuild")
    return rebuild.full_rebuild(
        spark,
        tables.path("nav_history"),
        tables.path("scheme_master"),
        output_dir,
        as_of,
    )


def validate_exports(
    spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Rebuild the tables and run the seven data quality checks on the stored output."""
    tables = FundTables(spark, data_dir)
    output_dir = create_work_dir(spark, "rebuild")
    rebuild.full_rebuild(
        spark,
        tables.path("nav_history"),
        tables.path("scheme_master"),
        output_dir,
        as_of,
    )
    return validation.validate_exports(Warehouse(spark, output_dir))


def inspect_nav_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data types, nulls and duplicate rows in the raw NAV file."""
    return inspection.inspect_nav_file(
        spark, FundTables(spark, data_dir).path("nav_history")
    )


def inspect_scheme_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the scheme file."""
    return inspection.inspect_scheme_file(
        spark, FundTables(spark, data_dir).path("scheme_master")
    )


def load_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full typed NAV history. A malformed date fails the job."""
    return raw.load_nav_history(spark, FundTables(spark, data_dir).path("nav_history"))


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both typed tables and count duplicate scheme codes and orphan NAV rows."""
    tables = FundTables(spark, data_dir)
    return stages.build_model(
        create_temp_warehouse(spark),
        tables.path("nav_history"),
        tables.path("scheme_master"),
    )


def profile_scheme_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scheme master by AMC, plan, option, category group, status and eligibility."""
    return profiling.profile_scheme_master(FundTables(spark, data_dir).master)


def scheme_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheme dimension, with one typed master row per scheme."""
    return FundTables(spark, data_dir).schemes


def fund_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fund universe: active schemes with the Direct plan and Growth option."""
    master_df = FundTables(spark, data_dir).master
    return stages.choose_universe(create_temp_warehouse(spark, scheme_master=master_df))


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schemes and AMCs in the universe."""
    return profiling.summarize_universe(FundTables(spark, data_dir).universe)


def top_amcs_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 AMCs by number of schemes in the universe."""
    return profiling.get_top_amcs_by_count(FundTables(spark, data_dir).universe)


def daily_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one NAV per scheme and date."""
    return FundTables(spark, data_dir).daily_navs


def valid_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily NAVs to positive values, as required for computing returns."""
    return prices.filter_valid_navs(FundTables(spark, data_dir).daily_prices)


def universe_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily NAVs for schemes in the universe."""
    return FundTables(spark, data_dir).universe_navs


def latest_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's first and last NAV dates and its latest NAV."""
    return prices.latest_navs(FundTables(spark, data_dir).navs)


def nav_with_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join NAV rows to their scheme master labels, dropping unknown schemes."""
    tables = FundTables(spark, data_dir)
    return prices.with_scheme_labels(tables.navs, tables.schemes)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the scheme master and the NAV history."""
    tables = FundTables(spark, data_dir)
    return quality.find_model_duplicate_keys(tables.navs, tables.master)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the scheme file."""
    return profiling.count_duplicate_rows(
        FundTables(spark, data_dir).raw("scheme_master")
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NAV rows with and without a match in the scheme master. Nothing is written."""
    tables = FundTables(spark, data_dir)
    return quality.referential_integrity(tables.navs, tables.master)


def nav_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw NAV history coverage for each category group in the universe."""
    tables = FundTables(spark, data_dir)
    return quality.nav_coverage(tables.universe, tables.navs)


def audit_scheme_master(
    spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Find scheme master dates and flags that are inconsistent with the NAV history."""
    tables = FundTables(spark, data_dir)
    return quality.audit_scheme_master(tables.schemes, tables.daily_prices, as_of)


def nav_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two weeks in each scheme's NAV history."""
    return quality.find_nav_gaps(FundTables(spark, data_dir).daily_prices)


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of reporting schemes."""
    return market.approx_monthly_coverage(FundTables(spark, data_dir).navs)


def scheme_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merged and re-coded schemes by their shared identifiers."""
    tables = FundTables(spark, data_dir)
    return lineage.build_scheme_lineage(tables.navs, tables.master)


def scheme_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each scheme's name and ISIN."""
    return lineage.build_scheme_identity_history(FundTables(spark, data_dir).navs)
