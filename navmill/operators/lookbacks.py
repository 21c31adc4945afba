"""Lookups of each scheme's NAV as of a given number of years before its latest NAV date.

This is a backward as-of join with only a few targets per scheme, so it is implemented as one
conditional aggregation over the daily rows, avoiding a join and a copy of the history per horizon.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from navmill.functions.finance import years_before
from navmill.functions.windows import full_history_window
from navmill.operators.prices import priced_date

HORIZONS = (1, 3, 5)


def format_horizon_label(years: int) -> str:
    """Return the horizon label used in long-format tables, such as ``3Y``."""
    return f"{years}Y"


def past_nav_name(years: int) -> str:
    """Return the name of the lookback NAV column for a horizon of ``years``."""
    return f"nav_{years}y_ago"


def anchor_date() -> Column:
    """Return the scheme's last priced date as ``anchor``, for :func:`build_lookback_aggregates`."""
    return F.max(priced_date()).over(full_history_window()).alias("anchor")


def _date_if_on_or_before_target(years: int) -> Column:
    return when(col("nav_date") <= years_before("anchor", years), col("nav_date"))


def build_lookback_aggregates(years: Sequence[int]) -> list[Column]:
    """Build per-scheme aggregates for the latest NAV, its date, and each horizon's lookback NAV.

    The lookback NAV comes from the last row on or before the target date, however old. It is null
    if that row has no NAV; drop such rows first to fall back to an earlier NAV.
    """
    return [
        F.max("anchor").alias("latest_nav_date"),
        max_by("nav", priced_date()).alias("latest_nav"),
        *(
            max_by("nav", _date_if_on_or_before_target(n)).alias(past_nav_name(n))
            for n in years
        ),
    ]


def get_lookback_navs(
    daily_navs: DataFrame, years: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per scheme with its latest NAV and one lookback NAV column per horizon."""
    return (
        daily_navs.select("*", anchor_date())
        .groupBy("scheme_code")
        .agg(*build_lookback_aggregates(years))
    )


def _build_target_columns(years: int) -> list[Column]:
    return [
        lit(format_horizon_label(years)).alias("horizon"),
        years_before("latest_nav_date", years).alias("target_date"),
    ]


def horizon_targets(
    latest_navs: DataFrame, years: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per scheme and horizon with the lookback target date."""
    targets = array(*(struct(*_build_target_columns(n)) for n in years))
    return latest_navs.select("scheme_code", "latest_nav_date", inline(targets))


def horizon_navs(daily_navs: DataFrame, years: Sequence[int] = HORIZONS) -> DataFrame:
    """Return the lookback NAV and its date per scheme and horizon, omitting null NAVs."""
    match_dates = (
        F.max(_date_if_on_or_before_target(n)).alias(f"match_{n}") for n in years
    )
    scheme_groups = daily_navs.select("*", anchor_date()).groupBy("scheme_code")
    lookbacks = scheme_groups.agg(*build_lookback_aggregates(years), *match_dates)
    horizon_structs = (
        struct(
            *_build_target_columns(n),
            col(past_nav_name(n)).alias("historical_nav"),
            col(f"match_{n}").alias("historical_nav_date"),
        )
        for n in years
    )
    return lookbacks.select(
        "scheme_code", "latest_nav_date", inline(array(*horizon_structs))
    ).filter(col("historical_nav").isNotNull())


def pivot_horizon_navs(
    horizon_navs: DataFrame, years: Sequence[int] = HORIZONS
) -> DataFrame:
    """Pivot the output of :func:`horizon_navs` to one row per scheme with a column per horizon."""
    label_to_col = {format_horizon_label(n): past_nav_name(n) for n in years}
    pivoted = (
        horizon_navs.groupBy("scheme_code")
        .pivot("horizon", list(label_to_col))
        .max("historical_nav")
    )
    return pivoted.withColumnsRenamed(label_to_col)
