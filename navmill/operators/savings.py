"""Returns of a fixed monthly savings plan (systematic investment plan, or SIP)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    datediff,
    exp,
    expm1,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    log,
    months_between,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from navmill.functions.finance import (
    CALENDAR_DAYS_PER_YEAR,
    MONTHS_PER_YEAR,
    safe_divide,
)
from navmill.functions.windows import date_ordered_window, full_history_window
from navmill.operators.lookbacks import HORIZONS, anchor_date, format_horizon_label

_NEWTON_STEPS = 16


def _count_payments_since(date_col: str) -> Column:
    """Count the monthly payments before ``anchor`` that fall on or after ``date_col``."""
    months = months_between(trunc("anchor", "month"), trunc(date_col, "month")).cast(
        "int"
    )
    return months - (add_months("anchor", -months) < col(date_col)).cast("int")


def _money_weighted_return(holding_years: Column, final_value: Column) -> Column:
    """Solve for the annual rate (XIRR) at which unit payments grow to ``final_value``.

    ``holding_years`` gives each payment's holding period. The log of the future value is convex and
    nearly linear in the log growth rate, so Newton's method converges quickly from any initial guess.
    """

    def newton_step(log_growth: Column, _: Column) -> Column:
        future_value = aggregate(
            holding_years, lit(0.0), lambda acc, t: acc + exp(log_growth * t)
        )
        derivative = aggregate(
            holding_years, lit(0.0), lambda acc, t: acc + t * exp(log_growth * t)
        )
        return log_growth - log(future_value / final_value) * future_value / derivative

    return expm1(aggregate(sequence(lit(1), lit(_NEWTON_STEPS)), lit(0.0), newton_step))


def savings_plan_returns(
    prices: DataFrame, years: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute final value and money-weighted return of investing 1 a month, per scheme and horizon.

    ``prices`` must hold positive daily NAVs. Each payment buys at the latest NAV on or before its
    date. Counting the payments between consecutive NAV dates avoids a join to a payment schedule.
    Horizons that start before a scheme's first NAV are omitted.
    """

    def aggregate_plan(horizon: int) -> Column:
        expected_payments = lit(MONTHS_PER_YEAR * horizon)
        payments_at_nav = least("since", expected_payments) - least(
            "since_next", expected_payments
        )
        return struct(
            lit(format_horizon_label(horizon)).alias("horizon"),
            F.max("anchor").alias("latest_nav_date"),
            when(
                F.sum(payments_at_nav) == expected_payments, F.sum(payments_at_nav)
            ).alias("payments"),
            F.sum(payments_at_nav * safe_divide("latest_nav", "nav")).alias(
                "final_value"
            ),
        )

    nav_intervals = prices.select(
        "*",
        anchor_date(),
        last("nav").over(full_history_window()).alias("latest_nav"),
        lead("nav_date").over(date_ordered_window()).alias("next_date"),
    )
    plans = (
        nav_intervals.filter(
            col("next_date") > add_months("anchor", -MONTHS_PER_YEAR * max(years))
        )
        .withColumn("since", _count_payments_since("nav_date"))
        .withColumn("since_next", _count_payments_since("next_date"))
        .groupBy("scheme_code")
        .agg(array(*map(aggregate_plan, years)).alias("plans"))
        .select("scheme_code", inline("plans"))
        .filter(isnotnull("payments"))
    )
    end_date = col("latest_nav_date")
    holding_years = transform(
        sequence(lit(1), col("payments").cast("int")),
        lambda months: datediff(end_date, add_months(end_date, -months))
        / CALENDAR_DAYS_PER_YEAR,
    )
    rate = _money_weighted_return(col("invested"), col("final_value"))
    return plans.withColumn("invested", holding_years).select(
        *plans.columns, rate.alias("money_weighted_return")
    )
