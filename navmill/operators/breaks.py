"""Detect price breaks: roughly 10x or 100x jumps caused by unit changes rather than market moves.

A single break invalidates all of a scheme's return and risk metrics. Its cause cannot be verified
from prices alone, so the scheme is excluded rather than rescaled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from navmill.functions.finance import (
    BREAK_BANDS,
    Bands,
    break_type,
    is_break,
    safe_divide,
)
from navmill.functions.windows import full_history_window


def detect_nav_discontinuities(
    returns: DataFrame, bands: Bands = BREAK_BANDS
) -> DataFrame:
    """Return the price breaks in ``returns``, with the ``ratio`` of NAV to previous NAV."""
    return returns.filter(is_break("nav", "previous_nav", bands)).select(
        "scheme_code",
        "nav_date",
        "previous_nav",
        "nav",
        safe_divide("nav", "previous_nav").alias("ratio"),
    )


def filter_breaks_and_first_rows(
    returns: DataFrame, bands: Bands = BREAK_BANDS
) -> DataFrame:
    """Keep breaks and each scheme's first row, a small subset that still covers every scheme."""
    return returns.filter(
        isnull("previous_nav") | is_break("nav", "previous_nav", bands)
    )


def with_break_type(breaks: DataFrame, bands: Bands = BREAK_BANDS) -> DataFrame:
    """Label each break with the band that contains its ratio."""
    return breaks.withColumn("break_type", break_type(col("ratio"), bands))


def excluded_schemes(breaks: DataFrame) -> DataFrame:
    """Return the distinct codes of schemes with a break."""
    return breaks.select("scheme_code").distinct()


def clean_returns(returns: DataFrame, bands: Bands = BREAK_BANDS) -> DataFrame:
    """Drop the whole history of every scheme with a break.

    The window reuses the sort that produced ``returns``, whereas an anti-join would repeat it.
    """
    has_break = F.max(is_break("nav", "previous_nav", bands)).over(
        full_history_window()
    )
    return returns.withColumn("broken", has_break).filter(~col("broken")).drop("broken")


def summarize_break_types(breaks: DataFrame, bands: Bands = BREAK_BANDS) -> DataFrame:
    """Count breaks and affected schemes by break type, most frequent first."""
    return (
        with_break_type(breaks, bands)
        .groupBy("break_type")
        .agg(count("*").alias("events"), count_distinct("scheme_code").alias("schemes"))
        .orderBy(desc("events"), "break_type")
    )


def build_series_aggregates(bands: Bands = BREAK_BANDS) -> list[Column]:
    """Build per-scheme aggregates for row and return counts, the date range and a break flag."""
    return [
        count("*").alias("rows"),
        count("daily_return").alias("returns"),
        F.min("nav_date").alias("first"),
        F.max("nav_date").alias("last"),
        F.max(is_break("nav", "previous_nav", bands)).alias("broken"),
    ]


def summarize_series(returns: DataFrame, bands: Bands = BREAK_BANDS) -> DataFrame:
    """Summarize the returns table before (stage ``all``) and after (``clean``) exclusions."""
    return roll_up_series_stats(
        returns.groupBy("scheme_code").agg(*build_series_aggregates(bands))
    )


def roll_up_series_stats(scheme_stats: DataFrame) -> DataFrame:
    """Roll up :func:`build_series_aggregates` columns into the :func:`summarize_series` output."""
    stages = (
        struct(
            lit(stage).alias("stage"),
            zeroifnull(F.sum(when(is_included, col("rows")))).alias("nav_rows"),
            count_if(is_included).alias("schemes"),
            F.min(when(is_included, col("first"))).alias("earliest_date"),
            F.max(when(is_included, col("last"))).alias("latest_date"),
            zeroifnull(F.sum(when(is_included, col("returns")))).alias(
                "calculated_returns"
            ),
            count_if(is_included & col("broken")).alias("broken_schemes"),
        )
        for stage, is_included in (("all", lit(True)), ("clean", ~col("broken")))
    )
    return (
        scheme_stats.agg(array(*stages).alias("stages"))
        .select(inline("stages"))
        .withColumn("broken_share", try_divide("broken_schemes", "schemes"))
    )


def compute_exclusion_share(
    returns: DataFrame, bands: Bands = BREAK_BANDS
) -> DataFrame:
    """Return one row with the excluded and total scheme counts and the fraction excluded."""
    return (
        summarize_series(returns, bands)
        .filter(col("stage") == "all")
        .select("broken_schemes", "schemes", "broken_share")
    )
