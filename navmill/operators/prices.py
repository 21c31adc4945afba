"""Parse raw NAV data and deduplicate it to one NAV per scheme and date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when

from navmill.functions.parsing import lenient_date, lenient_price, strict_date
from navmill.operators.joins import is_broadcastable, join_lookup
from navmill.operators.partitions import repartition_aggregate_by_key

SCHEME_LABELS = (
    "scheme_name",
    "amc",
    "category_group_clean",
    "scheme_plan",
    "scheme_option",
)

_DAYS_PER_WEEK = 7


def cast_navs(raw_navs: DataFrame, strict: bool = False) -> DataFrame:
    """Cast raw dates and NAVs. Malformed dates fail the job if ``strict``, or else become null."""
    parse_date = strict_date if strict else lenient_date
    typed = raw_navs.withColumns(
        {"date": parse_date("date"), "nav": lenient_price("nav")}
    )
    return typed.withColumnRenamed("date", "nav_date")


def filter_to_schemes(df: DataFrame, schemes: DataFrame) -> DataFrame:
    """Keep rows whose scheme is in ``schemes``. For raw rows, see :func:`aggregate_for_schemes`."""
    return df.join(schemes.select("scheme_code"), "scheme_code", "left_semi")


def exclude_schemes(df: DataFrame, schemes: DataFrame) -> DataFrame:
    """Drop rows whose scheme is in ``schemes``, where null and duplicate codes have no effect."""
    return df.join(schemes.select("scheme_code"), "scheme_code", "left_anti")


def aggregate_for_schemes(
    raw_df: DataFrame,
    schemes: DataFrame | None,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an aggregation grouped by scheme and other keys, filtered to ``schemes`` if given.

    A small scheme list is broadcast and joined first to avoid parsing and shuffling unneeded rows.
    A larger one is joined after aggregation, when scheme codes are no longer hot keys.
    """
    if schemes is None:
        return aggregate(raw_df)
    codes = schemes.select("scheme_code")
    if is_broadcastable(codes):
        return aggregate(filter_to_schemes(raw_df, broadcast(codes)))
    return filter_to_schemes(aggregate(raw_df), codes)


def _get_max_nav_per_day(navs: DataFrame, counted: bool) -> DataFrame:
    """Compute each scheme's maximum NAV per day by pivoting to weekly rows and then unpivoting.

    Nearly all scheme-date pairs are unique, so grouping by date would send every row through a hash
    table and two shuffles. Grouping by week pays that cost once per five to seven rows.
    """
    slots = range(_DAYS_PER_WEEK)
    count_exprs = [
        expr(f"count(if(slot = {n}, 1, NULL)) AS source_rows_{n}") for n in slots
    ]
    weekly = (
        navs.filter("scheme_code IS NOT NULL")
        .withColumn("slot", expr(f"pmod(unix_date(nav_date), {_DAYS_PER_WEEK})"))
        .withColumn("week", expr("unix_date(nav_date) - slot"))
        .groupBy("scheme_code", "week")
        .agg(
            expr("bit_or(shiftleft(1, slot)) AS filled_slots"),
            *(expr(f"max(if(slot = {n}, nav, NULL)) AS nav_{n}") for n in slots),
            *(count_exprs if counted else []),
        )
    )

    def build_slot_expr(name: str) -> str:
        when_clauses = " ".join(f"WHEN {n} THEN {name}_{n}" for n in slots)
        return f"CASE slot {when_clauses} END AS {name}"

    return (
        repartition_aggregate_by_key(weekly, "scheme_code")
        .selectExpr("*", f"explode(sequence(0, {slots[-1]})) AS slot")
        .filter("getbit(filled_slots, slot) = 1")
        .selectExpr(
            "scheme_code",
            "date_from_unix_date(week + slot) AS nav_date",
            *map(build_slot_expr, ["nav", "source_rows"] if counted else ["nav"]),
        )
    )


def daily_navs(
    navs: DataFrame, schemes: DataFrame | None = None, counted: bool = True
) -> DataFrame:
    """Deduplicate to one row per scheme and date, with the highest NAV and the source row count.

    Rows with a null scheme or date are dropped, and ``schemes`` optionally filters the result. All
    per-scheme processing starts here because it removes the skew from schemes with many NAVs per
    day: their rows are partially aggregated in each scan task and distributed by date. The result
    is partitioned by scheme, so downstream windows and aggregations need no further shuffle.

    For large inputs, this step is planned before Spark can prune unused columns. Set ``counted`` to
    ``False`` to omit ``source_rows`` from both the result and the first shuffle.
    """
    return aggregate_for_schemes(
        navs, schemes, partial(_get_max_nav_per_day, counted=counted)
    )


def filter_valid_navs(daily: DataFrame, positive_only: bool = True) -> DataFrame:
    """Keep rows with a positive NAV, or with any non-null NAV if ``positive_only`` is false."""
    is_valid = col("nav") > 0 if positive_only else col("nav").isNotNull()
    return daily.filter(is_valid).select("scheme_code", "nav_date", "nav")


def priced_date() -> Column:
    """Return ``nav_date``, or null where the NAV is null so that aggregations skip those rows."""
    return when(col("nav").isNotNull(), col("nav_date"))


def latest_navs(navs: DataFrame) -> DataFrame:
    """Return each scheme's first and latest dates with a NAV, and its highest NAV on the latest.

    Accepts raw rows: partial aggregation leaves one row per scheme and task before the only shuffle.
    """
    latest = F.max(struct("nav_date", "nav"))
    return (
        navs.filter("scheme_code IS NOT NULL")
        .withColumn("nav_date", priced_date())
        .groupBy("scheme_code")
        .agg(
            F.min("nav_date").alias("first_nav_date"),
            latest["nav_date"].alias("latest_nav_date"),
            latest["nav"].alias("latest_nav"),
        )
        .filter("first_nav_date IS NOT NULL")
    )


def with_scheme_labels(navs: DataFrame, schemes: DataFrame) -> DataFrame:
    """Add the scheme name, AMC, category group, plan and option, dropping unmatched NAV rows."""
    labels = schemes.select("scheme_code", *SCHEME_LABELS)
    labelled = join_lookup(
        navs.select("scheme_code", "nav_date", "nav"), labels, ["scheme_code"]
    )
    return labelled.select(*labels.columns, "nav_date", "nav")
