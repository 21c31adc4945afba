"""Return, risk and age formulas. Metrics are fractions, computed in doubles and left unrounded."""

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, datediff, lit, when

ColumnOrName = Column | str
Bands = Mapping[str, tuple[float, float]]

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365.25
MONTHS_PER_YEAR = 12

# Inclusive ranges of consecutive-price ratios that suggest a NAV break (a change of unit).
BREAK_BANDS: Bands = {
    "x10": (8.0, 12.0),
    "x100": (80.0, 120.0),
    "/10": (0.08, 0.125),
    "/100": (0.008, 0.0125),
}

# Age tiers in ascending order, with exclusive upper bounds in days. The last tier is unbounded.
AGE_TIERS = ("<1Y", "1-3Y", "3-5Y", "5Y+")
AGE_TIER_LIMITS = (365, 1095, 1825)


def _to_double(value: ColumnOrName) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    divisor = _to_double(denominator)
    return _to_double(numerator) / when(divisor > 0, divisor)


def simple_return(nav: ColumnOrName, base_nav: ColumnOrName) -> Column:
    """Compute the return from ``base_nav`` to ``nav``, or null if the base is not positive."""
    return safe_divide(nav, base_nav) - 1


def cagr(
    nav: ColumnOrName, base_nav: ColumnOrName, periods_per_year: Column | float
) -> Column:
    """Compute the compound annual growth rate over ``1 / periods_per_year`` years.

    A negative price has no real root and yields null, since NaN would sort above every number.
    """
    growth = safe_divide(nav, base_nav)
    return when(growth >= 0, F.pow(growth, periods_per_year) - 1)


def trailing_return_name(years: int) -> str:
    """Return the column name for the trailing return over ``years``."""
    return "return_1y" if years == 1 else f"cagr_{years}y"


def trailing_return(nav: ColumnOrName, base_nav: ColumnOrName, years: int) -> Column:
    """Compute the one-year simple return or multi-year CAGR, aliased to its standard name."""
    value = (
        simple_return(nav, base_nav) if years == 1 else cagr(nav, base_nav, 1.0 / years)
    )
    return value.alias(trailing_return_name(years))


def years_before(date: ColumnOrName, years: int) -> Column:
    """Subtract ``years`` calendar years; 29 February becomes the 28th in non-leap years."""
    return add_months(date, -12 * years)


def annualize(
    deviation: Column, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualize a per-period deviation using the square-root-of-time rule."""
    return deviation * math.sqrt(periods_per_year)


def to_percent(fraction: ColumnOrName, decimals: int = 2) -> Column:
    """Convert a fraction to a rounded percentage for reporting."""
    return F.round(_to_double(fraction) * 100, decimals)


def break_type(price_ratio: Column, bands: Bands = BREAK_BANDS) -> Column:
    """Return the name of the band containing ``price_ratio``, or null if none matches."""
    return coalesce(
        *(
            when(price_ratio.between(low, high), name)
            for name, (low, high) in bands.items()
        )
    )


def is_break(
    nav: ColumnOrName, previous_nav: ColumnOrName, bands: Bands = BREAK_BANDS
) -> Column:
    """Return whether ``nav / previous_nav`` suggests a change of unit. Never null."""
    return break_type(safe_divide(nav, previous_nav), bands).isNotNull()


def age_tier(first_date: ColumnOrName, as_of: dt.date) -> Column:
    """Return the age tier on ``as_of``. A null first date defaults to the oldest tier."""
    age_days = datediff(lit(as_of), first_date)
    tier_cases = (
        when(age_days < limit, tier) for tier, limit in zip(AGE_TIERS, AGE_TIER_LIMITS)
    )
    return coalesce(*tier_cases, lit(AGE_TIERS[-1]))
