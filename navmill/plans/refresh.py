"""Incremental refresh of the clean fund metrics from the price store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from navmill.operators.breaks import clean_returns
from navmill.operators.clean_analysis import compute_clean_metrics
from navmill.operators.prices import filter_to_schemes
from navmill.operators.returns import daily_returns
from navmill.plans.pinned_universe import get_or_pin_universe
from navmill.plans.price_store import PriceStore

_METRICS_SCHEMA = (
    "scheme_code bigint, latest_nav_date date, latest_nav decimal(18,4), return_1y double, "
    "cagr_3y double, cagr_5y double, cagr_10y double, trading_days bigint, "
    "annualized_volatility double, maximum_drawdown double, refreshed boolean"
)


def _recompute_metrics(
    prices: DataFrame, schemes: DataFrame, refreshed: bool
) -> DataFrame:
    returns = clean_returns(daily_returns(filter_to_schemes(prices, schemes)))
    return compute_clean_metrics(returns).withColumn("refreshed", lit(refreshed))


def refresh_fund_metrics(store: PriceStore, universe: DataFrame) -> DataFrame:
    """Refresh ``fund_metrics`` to the price store's current version and return the table.

    Only schemes with price changes are recomputed. Schemes with a new NAV break are deleted, and
    those whose breaks were corrected are reinserted. The metrics track the price version they
    reflect, so the next refresh catches up after a skipped or interrupted one. Raises
    ``InputError`` if ``universe`` has changed.
    """
    universe = get_or_pin_universe(store.warehouse, universe)
    metrics_table = store.warehouse.versioned("fund_metrics", _METRICS_SCHEMA)
    if not metrics_table.versions():
        metrics_table.commit(
            _recompute_metrics(store.history(), universe, refreshed=False), version=0
        )
    changed_schemes = filter_to_schemes(
        store.years_changed_after(metrics_table.last_version()), universe
    )
    metrics_table.upsert(
        _recompute_metrics(store.prices(), changed_schemes, refreshed=True),
        keys=["scheme_code"],
        version=store.version(),
        replacing=changed_schemes,
    )
    return metrics_table.read()
