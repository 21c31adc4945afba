"""Scheme lineage and identity history across renames, mergers and code changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    trim,
    upper,
    when,
    zeroifnull,
)

from navmill.operators.components import with_component_id
from navmill.operators.joins import join_lookup, with_group_size
from navmill.operators.returns import calendar_month
from navmill.runtime import materialize

_ISIN_PATTERN = r"\A[A-Za-z0-9]{12}\z"


def _normalize_isin() -> Column:
    """Trim and uppercase the ISIN, returning null for malformed values such as '-'."""
    trimmed_isin = trim("isin")
    return when(trimmed_isin.rlike(_ISIN_PATTERN), upper(trimmed_isin))


def get_scheme_identifiers(navs: DataFrame, master: DataFrame) -> DataFrame:
    """Return each scheme's current and historical ISINs. Placeholders such as '-' become null."""
    master_isins = master.select(
        "scheme_code", explode(array("isin", "isin2")).alias("isin")
    )
    return (
        navs.select("scheme_code", "isin")
        .unionByName(master_isins)
        .filter(col("scheme_code").isNotNull())
        .distinct()
        .withColumn("isin", _normalize_isin())
    )


def build_scheme_lineage(navs: DataFrame, master: DataFrame) -> DataFrame:
    """Group schemes into lineages, the connected components formed by shared ISINs.

    Schemes that share an ISIN are linked to the smallest scheme code among them, not pairwise.
    """
    identifiers = materialize(get_scheme_identifiers(navs, master))
    scheme_isins = identifiers.dropna(subset="isin").withColumnRenamed(
        "scheme_code", "high"
    )
    min_scheme_codes = scheme_isins.groupBy("isin").agg(F.min("high").alias("low"))
    edges = join_lookup(scheme_isins, min_scheme_codes, ["isin"]).filter(
        col("high") > col("low")
    )
    schemes = identifiers.select("scheme_code").distinct()
    lineages = with_component_id(schemes, edges, "lineage_id")
    return with_group_size(lineages, "lineage_id", "lineage_size")


def _get_daily_identities(navs: DataFrame) -> DataFrame:
    """Return the lexicographically greatest name and ISIN per scheme and day, partitioned by scheme.

    These values rarely change, so they are shuffled as one row per month with a bitmask of days.
    """
    month_window = Window.partitionBy("scheme_code", "attribute", "month").orderBy(
        desc("value")
    )
    covered_days = bit_or("days").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        navs.filter("scheme_code IS NOT NULL")
        .groupBy("scheme_code", calendar_month(), "scheme_name", "isin")
        .agg(expr("bit_or(shiftleft(1, day(nav_date) - 1)) AS days"))
        .withColumns({"scheme_name": trim("scheme_name"), "isin": _normalize_isin()})
        .unpivot(
            ["scheme_code", "month", "days"],
            ["scheme_name", "isin"],
            "attribute",
            "value",
        )
        .filter("days IS NOT NULL AND value <> ''")
        .withColumn(
            "days", col("days").bitwiseAND(bitwise_not(zeroifnull(covered_days)))
        )
        .filter("days <> 0")
        .repartition("scheme_code")
        .selectExpr("*", "explode(sequence(0, 30)) AS day")
        .filter("getbit(days, day) = 1")
        .selectExpr("scheme_code", "attribute", "value", "month + day AS nav_date")
    )


def build_scheme_identity_history(navs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each scheme's name or ISIN.

    Missing values do not close a version. ``valid_to`` is the next version's start date, if any.
    """
    attribute_window = Window.partitionBy("scheme_code", "attribute")
    date_window = attribute_window.orderBy("nav_date")
    return (
        _get_daily_identities(navs)
        .withColumn("changes", ~col("value").eqNullSafe(lag("value").over(date_window)))
        .withColumn(
            "valid_from", F.max(when(col("changes"), col("nav_date"))).over(date_window)
        )
        .groupBy("scheme_code", "attribute", "value", "valid_from")
        .agg(F.max("nav_date").alias("last_seen"), count("*").alias("days_seen"))
        .withColumn(
            "valid_to", lead("valid_from").over(attribute_window.orderBy("valid_from"))
        )
        .select(
            "scheme_code",
            "attribute",
            "value",
            "valid_from",
            "valid_to",
            "last_seen",
            "days_seen",
        )
    )
