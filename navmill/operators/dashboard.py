"""Datasets and aggregates for the dashboard."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from navmill.functions.finance import AGE_TIERS, age_tier, trailing_return_name
from navmill.functions.text import strip
from navmill.operators.joins import join_lookup
from navmill.operators.logos import get_amc_logos
from navmill.operators.lookbacks import HORIZONS, format_horizon_label
from navmill.operators.ordering import build_group_key, with_rank
from navmill.operators.prices import exclude_schemes
from navmill.runtime import materialize


def with_age_tier(funds: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add or replace ``fund_age_tier``, measuring age from ``first_date`` to ``as_of`` or today."""
    return funds.withColumn(
        "fund_age_tier", age_tier("first_date", as_of or dt.date.today())
    )


def _aggregate_by_tier(tiered_funds: DataFrame, *aggregates: Column) -> DataFrame:
    tier_order = array_position(lit(list(AGE_TIERS)), col("fund_age_tier")).alias(
        "tier_order"
    )
    return tiered_funds.groupBy("fund_age_tier", tier_order).agg(
        count("*").alias("schemes"), *aggregates
    )


def count_schemes_by_age_tier(tiered_funds: DataFrame) -> DataFrame:
    """Count schemes per age tier, youngest tier first."""
    return _aggregate_by_tier(tiered_funds).orderBy("tier_order").drop("tier_order")


def compute_age_tier_coverage(tiered_funds: DataFrame) -> DataFrame:
    """Count schemes and missing returns per age tier, youngest tier first.

    Only young funds should lack a one-year return. ``reconciliation_gap`` is the number of
    schemes without one, minus the size of the youngest tier.
    """
    return_cols = map(trailing_return_name, HORIZONS)
    null_counts = (
        count_if(isnull(name)).alias(f"missing_{name}") for name in return_cols
    )
    youngest_tier_count = when(col("tier_order") == 1, col("schemes")).otherwise(0)
    all_tiers_window = Window.partitionBy()
    gap = F.sum(col("missing_return_1y") - youngest_tier_count).over(all_tiers_window)
    return (
        _aggregate_by_tier(tiered_funds, *null_counts)
        .withColumn("reconciliation_gap", gap)
        .orderBy("tier_order")
    )


def build_dashboard_dataset(
    dataset: DataFrame, excluded: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Drop excluded and blocklisted schemes. Ranks are not recomputed, so rank 1 may be missing."""
    return exclude_schemes(exclude_schemes(dataset, excluded), blocklist)


def overview_kpis(funds: DataFrame) -> DataFrame:
    """Return one row with scheme and AMC counts, mean three-year CAGR and mean maximum drawdown."""
    return funds.agg(
        count("*").alias("schemes"),
        count_distinct("amc").alias("amcs"),
        avg("cagr_3y").alias("avg_cagr_3y"),
        avg("maximum_drawdown").alias("avg_max_drawdown"),
    )


def unpivot_horizon_returns(
    funds: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot returns to one row per scheme and horizon. Insufficient history gives null, never -1."""
    return_cols = [
        col(trailing_return_name(n)).alias(format_horizon_label(n)) for n in HORIZONS
    ]
    return funds.unpivot(
        ["scheme_code", *extra_cols], return_cols, "horizon", "fund_return"
    )


def fund_vs_category(
    funds: DataFrame, peer_keys: Sequence[str] = ("category_group_clean",)
) -> DataFrame:
    """Compare each fund's returns with its peer group mean, which includes the fund itself.

    The means are aggregated and joined back, as a window would put a whole group in one task.
    """
    group_cols = ["horizon", *peer_keys]
    returns = materialize(unpivot_horizon_returns(funds, peer_keys)).select(
        "*", build_group_key(group_cols)
    )
    peer_means = returns.groupBy("_group").agg(
        avg("fund_return").alias("category_return"),
        count("fund_return").alias("category_schemes"),
    )
    return join_lookup(returns, peer_means, ["_group"]).select(
        "scheme_code", *group_cols, "fund_return", "category_return", "category_schemes"
    )


def build_amc_overview(funds: DataFrame, resolved_logos: DataFrame) -> DataFrame:
    """Return each AMC's rank by scheme count, its mean three-year CAGR and its verified logo."""
    amc_stats = (
        funds.filter(col("amc").isNotNull())
        .groupBy("amc")
        .agg(count("*").alias("schemes"), avg("cagr_3y").alias("avg_cagr_3y"))
    )
    return (
        with_rank(materialize(amc_stats), [], -col("schemes"), "scheme_rank")
        .withColumn("house", strip("amc"))
        .join(get_amc_logos(resolved_logos), "house", "left")
        .select("amc", "schemes", "scheme_rank", "avg_cagr_3y", "logo_url")
    )
