"""Queries for the dashboard dataset and pages."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import dashboard, investor_analysis, leaderboards, logos, prices
from navmill.plans import dashboard_job, stages
from navmill.plans.tables import FundTables
from navmill.queries import SNAPSHOT_DATE
from navmill.sources.warehouse import create_temp_warehouse


def add_fund_age_tier(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = SNAPSHOT_DATE
) -> DataFrame:
    """Export the investor dataset, read it back and republish it with age tiers."""
    warehouse = create_temp_warehouse(spark)
    warehouse.write(
        "investor_fund_dataset", FundTables(spark, data_dir).investor_dataset
    )
    return stages.add_fund_age_tier(warehouse, as_of)


def dashboard_dataset(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = SNAPSHOT_DATE
) -> DataFrame:
    """Export the investor dataset with age tiers and read it back without excluded schemes."""
    tables = FundTables(spark, data_dir)
    excluded_df = tables.stored_metrics.filter("has_break")
    warehouse = create_temp_warehouse(spark, excluded_schemes=excluded_df)
    tiered_df = dashboard.with_age_tier(tables.investor_dataset, as_of)
    warehouse.write("investor_fund_dataset", tiered_df)
    return dashboard_job.read_dataset(warehouse, tables.raw("scheme_blocklist"))


def exclude_listed_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investor analytics filtered only by the manually maintained blocklist."""
    tables = FundTables(spark, data_dir)
    analytics_df = investor_analysis.investor_analytics(tables.investor_metrics)
    return prices.exclude_schemes(analytics_df, tables.raw("scheme_blocklist"))


def age_tier_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = SNAPSHOT_DATE
) -> DataFrame:
    """Count schemes and missing returns by age tier."""
    metrics_df = FundTables(spark, data_dir).investor_metrics
    return dashboard.compute_age_tier_coverage(
        dashboard.with_age_tier(metrics_df, as_of)
    )


def age_tier_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = SNAPSHOT_DATE
) -> DataFrame:
    """Count schemes in the universe by age tier, using only the scheme master."""
    universe_df = FundTables(spark, data_dir).universe
    return dashboard.count_schemes_by_age_tier(
        dashboard.with_age_tier(universe_df, as_of)
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's overview KPIs."""
    return dashboard.overview_kpis(FundTables(spark, data_dir).dashboard_funds)


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each dashboard fund's 1-, 3- and 5-year returns to long format."""
    return dashboard.unpivot_horizon_returns(
        FundTables(spark, data_dir).dashboard_funds
    )


def fund_vs_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dashboard fund's returns with those of its category group."""
    return dashboard.fund_vs_category(FundTables(spark, data_dir).dashboard_funds)


def top_risk_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 dashboard funds by return per unit of volatility."""
    return leaderboards.top_risk_adjusted(FundTables(spark, data_dir).dashboard_funds)


def amc_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AMC's scheme-count rank, mean 3-year CAGR and logo."""
    tables = FundTables(spark, data_dir)
    logos_df = tables.logos_of(
        logos.filter_mapping_by_amcs(tables.logo_mapping, tables.universe)
    )
    return dashboard.build_amc_overview(tables.dashboard_funds, logos_df)
