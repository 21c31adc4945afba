"""Analysis of large NAV moves and surrounding prices, to distinguish data errors from real moves."""

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    exists,
    explode,
    lag,
    lit,
    row_number,
    size,
    struct,
    when,
)

from navmill.functions.finance import break_type, to_percent, safe_divide
from navmill.functions.windows import date_ordered_window
from navmill.operators.joins import join_lookup
from navmill.operators.leaderboards import get_top_funds_5y
from navmill.operators.ordering import with_median_of_others
from navmill.operators.prices import daily_navs, filter_valid_navs
from navmill.operators.schemes import PEER_KEYS, with_attributes
from navmill.runtime import materialize

SUSPECT_MOVE_THRESHOLD = 0.25
NOTABLE_MOVE_THRESHOLD = 0.02


def _exceeds_threshold(threshold: float) -> Column:
    return F.abs("daily_return") > threshold


def filter_large_moves(
    returns: DataFrame, threshold: float = SUSPECT_MOVE_THRESHOLD
) -> DataFrame:
    """Return all daily gains and losses above ``threshold`` as percentages, including NAV breaks."""
    return returns.filter(_exceeds_threshold(threshold)).select(
        "scheme_code",
        "nav_date",
        "previous_nav",
        "nav",
        to_percent("daily_return", 1).alias("pct"),
    )


def get_largest_moves(
    returns: DataFrame, threshold: float = NOTABLE_MOVE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return each scheme's ``k`` largest moves above ``threshold``; ties go to the earlier date."""
    magnitude_window = Window.partitionBy("scheme_code").orderBy(
        F.abs("daily_return").desc(), "nav_date"
    )
    return (
        returns.filter(_exceeds_threshold(threshold))
        .withColumn("position", row_number().over(magnitude_window))
        .filter(col("position") <= k)
        .select(
            "scheme_code",
            col("position").cast("bigint"),
            "nav_date",
            "nav",
            "previous_nav",
            to_percent("daily_return").alias("daily_return_pct"),
        )
    )


def summarize_suspect_moves(
    returns: DataFrame, threshold: float = SUSPECT_MOVE_THRESHOLD, k: int = 30
) -> DataFrame:
    """Return the ``k`` schemes with the largest move above ``threshold``, with suspect day counts."""
    return (
        returns.filter(_exceeds_threshold(threshold))
        .groupBy("scheme_code")
        .agg(
            count("*").alias("suspect_days"),
            F.max(F.abs("daily_return")).alias("max_abs_move"),
        )
        .orderBy(desc("max_abs_move"), "scheme_code")
        .limit(k)
    )


def break_context(
    returns: DataFrame, threshold: float = SUSPECT_MOVE_THRESHOLD, days: int = 3
) -> DataFrame:
    """Return the NAVs within ``days`` calendar days of each large move, one row per move and date.

    A permanent break stays at its new level, while a transient error reverts. With one row per day,
    a move within ``days`` days is also within ``days`` rows, so a window avoids a self-join.
    """
    move_date = when(_exceeds_threshold(threshold), col("nav_date"))
    nearby_move_dates = [
        lag("own_move", offset).over(date_ordered_window())
        for offset in range(-days, days + 1)
    ]
    return (
        returns.withColumn("own_move", move_date)
        .withColumn("nearby_moves", array(*nearby_move_dates))
        .select(
            "scheme_code", explode("nearby_moves").alias("move_date"), "nav_date", "nav"
        )
        .filter(F.abs(datediff("nav_date", "move_date")) <= days)
    )


def classify_moves(
    returns: DataFrame, threshold: float = SUSPECT_MOVE_THRESHOLD, days: int = 3
) -> DataFrame:
    """Return each large move with its ``break_type``, ``context_prices`` count and ``outcome``.

    The outcome is 'reversed' if a NAV in the next ``days`` days is within ``threshold`` of the
    pre-move NAV, 'lasting' if that period has NAVs but none reverts, and 'unknown' if it has none.
    """
    nav_record = struct("nav_date", "nav")
    window_navs = array(
        *(
            lag(nav_record, offset).over(date_ordered_window())
            for offset in range(-days, days + 1)
        )
    )
    context_navs = F.filter(
        "around", lambda x: F.abs(datediff(x["nav_date"], "nav_date")) <= days
    )
    following_navs = F.filter(context_navs, lambda x: x["nav_date"] > col("nav_date"))
    tolerance = col("previous_nav") * lit(Decimal(str(threshold)))
    is_reversed = exists(
        following_navs, lambda x: F.abs(x["nav"] - col("previous_nav")) <= tolerance
    )
    outcome = (
        when(is_reversed, "reversed")
        .when(size(following_navs) > 0, "lasting")
        .otherwise("unknown")
    )
    return (
        returns.withColumn("around", window_navs)
        .filter(_exceeds_threshold(threshold))
        .select(
            "scheme_code",
            "nav_date",
            "previous_nav",
            "nav",
            "daily_return",
            break_type(safe_divide("nav", "previous_nav")).alias("break_type"),
            size(context_navs).cast("bigint").alias("context_prices"),
            outcome.alias("outcome"),
        )
    )


def with_peer_moves(
    moves: DataFrame, returns: DataFrame, universe: DataFrame
) -> DataFrame:
    """Add the scheme name, same-day peer count and peer median return to materialized ``moves``.

    Only returns on dates with a move are joined to their peer groups and sorted.
    """
    keys = [*PEER_KEYS, "nav_date"]
    enriched_moves = with_attributes(moves, universe, "scheme_name", *PEER_KEYS)
    move_dates = moves.select("nav_date").distinct()
    same_day_returns = join_lookup(
        returns.dropna(subset="daily_return"), move_dates, ["nav_date"], "left_semi"
    )
    peer_returns = with_attributes(same_day_returns, universe, *PEER_KEYS).select(
        *keys, "daily_return"
    )
    moves_with_median = with_median_of_others(
        enriched_moves, materialize(peer_returns), keys, "daily_return"
    )
    return moves_with_median.select(
        "scheme_code",
        "scheme_name",
        *moves.columns[1:],
        col("others").alias("peers"),
        col("median_of_others").alias("peer_median_return"),
    )


def top_performer_navs(
    navs: DataFrame, performance: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Return daily NAVs in the inclusive ``periods`` for the scheme with the best five-year CAGR.

    The scheme code is collected first so the filter can be pushed down to the scan of ``navs``,
    which does not need to be deduplicated.
    """
    top_scheme_codes = [
        row.scheme_code for row in get_top_funds_5y(performance, k=1).collect()
    ]
    in_any_period = reduce(
        or_, (col("nav_date").between(*period) for period in periods)
    )
    return filter_valid_navs(
        daily_navs(
            navs.filter(col("scheme_code").isin(top_scheme_codes) & in_any_period)
        )
    )


def get_five_year_review_periods(as_of: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Return date ranges around the five-year lookback date and for the most recent data."""
    day = min(as_of.day, 28) if as_of.month == 2 else as_of.day
    lookback = dt.date(as_of.year - 5, as_of.month, day)
    before = dt.timedelta(days=11)
    after = dt.timedelta(days=5)
    return [(lookback - before, lookback + after), (as_of - before, dt.date.max)]
