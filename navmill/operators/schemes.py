"""Type casting, deduplication and fund universe selection for the scheme master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from navmill.functions.parsing import lenient_date, lenient_number, strict_date
from navmill.functions.text import null_if_empty

CATEGORY_GROUPS = ("Equity Scheme", "Debt Scheme", "Hybrid Scheme", "Other Scheme")
PLANS = ("Direct", "Regular")
OPTIONS = ("Growth", "IDCW", "Bonus")

# Grouping keys that define a scheme's peer group.
PEER_KEYS = ("category_group_clean", "category")

# Descriptive attributes of a scheme.
DESCRIPTION_COLUMNS = (
    "scheme_code",
    "scheme_name",
    "amc",
    "scheme_type",
    "category",
    "category_sub",
    "category_group_clean",
    "category_group",
    "scheme_plan",
    "scheme_option",
)

_DATE_COLUMNS = ("first_date", "last_date", "aaum_quarter_end", "nav_date")
_AMOUNT_COLUMNS = ("aaum_cr_quarterly_avg", "nav")


def typed_schemes(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the raw master's columns. Malformed dates fail the job if ``strict``, else become null."""
    parse_date = strict_date if strict else lenient_date
    return (
        raw.withColumns(
            {
                name: null_if_empty(name)
                for name, dtype in raw.dtypes
                if dtype == "string"
            }
        )
        .withColumns({name: parse_date(name) for name in _DATE_COLUMNS})
        .withColumns({name: lenient_number(name) for name in _AMOUNT_COLUMNS})
        .withColumnsRenamed({"nav_date": "latest_nav_date", "nav": "latest_nav"})
    )


def build_scheme_dimension(master: DataFrame) -> DataFrame:
    """Deduplicate the master by scheme code so that joins to it never fan out.

    Keeps the row with the latest ``last_date``. Ties go to the greatest row, compared column by
    column, so the result does not depend on input order.
    """
    attributes = [name for name in master.columns if name != "scheme_code"]
    version = struct(col("last_date").alias("recency"), *attributes)
    return (
        master.filter(col("scheme_code").isNotNull())
        .groupBy("scheme_code")
        .agg(F.max(version).alias("winner"))
        .select("scheme_code", "winner.*")
        .drop("recency")
    )


def fund_universe(
    schemes: DataFrame,
    active: bool | None = True,
    plan: str | None = "Direct",
    option: str | None = "Growth",
) -> DataFrame:
    """Select the schemes to analyse. Labels must match exactly; ``None`` disables a filter.

    Restricting to one plan and option avoids counting a fund's variants as separate funds.
    """
    filters = {"is_active": active, "scheme_plan": plan, "scheme_option": option}
    for name, value in filters.items():
        if value is not None:
            schemes = schemes.filter(col(name) == value)
    return schemes.select(
        *DESCRIPTION_COLUMNS,
        *(c for c in schemes.columns if c not in DESCRIPTION_COLUMNS)
    )


def with_attributes(df: DataFrame, schemes: DataFrame, *attributes: str) -> DataFrame:
    """Join the given scheme attributes on ``scheme_code``, dropping unmatched rows."""
    return df.join(schemes.select("scheme_code", *attributes), "scheme_code")
