"""Merge and streaming queries, each run from scratch until all input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import prices
from navmill.plans import refresh
from navmill.plans.price_store import PriceStore
from navmill.plans.tables import FundTables
from navmill.runtime import create_work_dir
from navmill.streaming.break_alerts import BreakAlerts
from navmill.streaming.feed_jobs import FeedHealth, FeedIngest, LatestNavs
from navmill.streaming.price_jobs import MonthlyReturns, RiskMonitor


def upsert_nav_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily NAVs, upsert the feed and return each NAV with its merge outcome."""
    tables = FundTables(spark, data_dir)
    store = PriceStore(spark, create_work_dir(spark, "prices"))
    store.create_if_absent(tables.daily_prices)
    store.merge(tables.raw("nav_feed"))
    return store.prices()


def refresh_fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean metrics for the NAV history, then refresh those affected by the feed."""
    tables = FundTables(spark, data_dir)
    store = PriceStore(spark, create_work_dir(spark, "metrics"), tables.universe)
    store.create_if_absent(prices.daily_navs(tables.navs, store.schemes, counted=False))
    store.merge(tables.raw("nav_feed"))
    return refresh.refresh_fund_metrics(store, store.schemes)


def stream_ingest_nav_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed feed messages, with a rejection reason where applicable."""
    job = FeedIngest(spark, create_work_dir(spark, "feed-ingest"))
    return job.catch_up(FundTables(spark, data_dir).path("nav_feed"))


def stream_latest_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest NAV in the feed for each scheme."""
    tables = FundTables(spark, data_dir)
    job = LatestNavs(spark, create_work_dir(spark, "latest-navs"), tables.schemes)
    return job.catch_up(tables.path("nav_feed"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages, rejects, late NAVs and unknown schemes by day and AMC."""
    tables = FundTables(spark, data_dir)
    job = FeedHealth(spark, create_work_dir(spark, "feed-health"), tables.schemes)
    return job.catch_up(tables.path("nav_feed"))


def stream_break_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price breaks that remain after applying the feed to the NAV history."""
    tables = FundTables(spark, data_dir)
    job = BreakAlerts(spark, create_work_dir(spark, "break-alerts"), tables.universe)
    job.load_history(tables.navs)
    return job.catch_up(tables.path("nav_feed"))


def stream_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the NAV files and compute monthly returns for schemes in the universe."""
    tables = FundTables(spark, data_dir)
    job = MonthlyReturns(
        spark, create_work_dir(spark, "monthly-returns"), tables.universe
    )
    return job.catch_up(tables.path("nav_history"))


def stream_risk_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the NAV files and compute volatility and drawdowns for schemes in the universe."""
    tables = FundTables(spark, data_dir)
    job = RiskMonitor(spark, create_work_dir(spark, "risk-monitor"), tables.universe)
    return job.catch_up(tables.path("nav_history"))
