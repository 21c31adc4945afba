"""Job that builds one table per dashboard page from the rebuilt warehouse tables."""

from pyspark.sql import DataFrame

from navmill.operators import dashboard, leaderboards, summaries
from navmill.plans import report
from navmill.sources.warehouse import Warehouse


def read_dataset(warehouse: Warehouse, blocklist: DataFrame) -> DataFrame:
    """Read the investor dataset, add tiers, and drop excluded or blocklisted schemes."""
    dataset, excluded = warehouse.require("investor_fund_dataset", "excluded_schemes")
    return dashboard.build_dashboard_dataset(dataset, excluded, blocklist)


def publish_dashboard(
    warehouse: Warehouse, blocklist: DataFrame, resolved_logos: DataFrame | None = None
) -> None:
    """Publish ``dashboard_dataset`` and the page tables, including the AMC page if logos are given.

    The dashboard may be reading concurrently, so no table is overwritten in place.
    """
    funds = warehouse.write("dashboard_dataset", read_dataset(warehouse, blocklist))
    pages = {
        "dashboard_overview": dashboard.overview_kpis(funds),
        "dashboard_age_tiers": dashboard.count_schemes_by_age_tier(funds),
        "dashboard_categories": summaries.compute_category_distribution(funds),
        "dashboard_top_risk_adjusted": leaderboards.top_risk_adjusted(funds),
        "dashboard_fund_vs_category": dashboard.fund_vs_category(funds),
    }
    if resolved_logos is not None:
        pages["dashboard_houses"] = dashboard.build_amc_overview(funds, resolved_logos)
    for name, page in pages.items():
        warehouse.write(name, page)
    report.show({"Overview": warehouse.read("dashboard_overview")})
