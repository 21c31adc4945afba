"""Streaming jobs that consume price files, keeping the highest price per scheme and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, unix_date, when

from navmill.functions.finance import simple_return
from navmill.operators import yearly_risk
from navmill.operators.prices import (
    daily_navs,
    filter_to_schemes,
    cast_navs,
    filter_valid_navs,
)
from navmill.operators.returns import calendar_month, calendar_year
from navmill.plans.pinned_universe import get_or_pin_universe
from navmill.sources import schemas
from navmill.streaming.base import StreamJob


def _aggregate_monthly_returns(navs: DataFrame) -> DataFrame:
    """Compute monthly returns from raw rows. ``max`` tolerates duplicate and out-of-order rows."""
    return (
        navs.withColumn("day", when(col("nav") > 0, unix_date("nav_date")))
        .groupBy("scheme_code", calendar_month())
        .agg(
            F.max(struct(-col("day"), "nav"))["nav"].alias("beginning_nav"),
            F.max(struct("day", "nav"))["nav"].alias("ending_nav"),
            count("day").alias("usable_rows"),
        )
        .filter(col("usable_rows") > 0)
        .withColumn("monthly_return", simple_return("ending_nav", "beginning_nav"))
    )


class MonthlyReturns(StreamJob):
    """Maintains ``fund_monthly_returns``, including the current partial month.

    State holds the first and last price per month for every scheme, regardless of the universe
    and its size. Each micro-batch rewrites only the affected year partitions.
    """

    input_columns = schemas.NAV_HISTORY
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, universe: DataFrame) -> None:
        super().__init__(spark, root)
        self._universe = get_or_pin_universe(self.warehouse, universe)
        self._months = self.warehouse.versioned(
            "fund_monthly_returns",
            "scheme_code bigint, month date, beginning_nav decimal(18,4), "
            "ending_nav decimal(18,4), monthly_return double, year bigint",
            partition="year",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _aggregate_monthly_returns(cast_navs(stream))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        updates = filter_to_schemes(self._land(batch), self._universe)
        updates = updates.select("*", calendar_year("month"))
        self._months.upsert(updates, ["scheme_code", "month"], batch_id)

    def result(self) -> DataFrame:
        return self._months.read().drop("year")


class RiskMonitor(StreamJob):
    """Maintains ``fund_risk``: each scheme's latest price, volatility and drawdowns.

    For each price, on time or late, the job recomputes only the summary for that scheme and year,
    and rewrites only that year's partition of the summaries.
    """

    input_columns = schemas.NAV_HISTORY

    def __init__(self, spark: SparkSession, root: str, universe: DataFrame) -> None:
        super().__init__(spark, root)
        self._universe = get_or_pin_universe(self.warehouse, universe)
        self._prices = self.warehouse.log(
            "price_log",
            "scheme_code bigint, nav_date date, nav decimal(18,4), year bigint",
        )
        self._years = self.warehouse.versioned(
            "yearly_risk", yearly_risk.SUMMARY_SCHEMA, "year"
        )
        self._risk = self.warehouse.versioned(
            "fund_risk",
            "scheme_code bigint, latest_nav_date date, latest_nav decimal(18,4), "
            "return_observations bigint, annualized_volatility double, current_drawdown double, "
            "maximum_drawdown double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("scheme_code", "date", "nav")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["scheme_code", "year"]
        valid_navs = filter_valid_navs(
            daily_navs(cast_navs(batch), self._universe, counted=False)
        )
        # Sort by year so later batches can skip unaffected years using Parquet statistics.
        sorted_navs = valid_navs.select("*", calendar_year()).sortWithinPartitions(
            "year"
        )
        appended = self._prices.append(sorted_navs, batch_id)
        changed_keys = appended.select(*keys).distinct()
        years = changed_keys.agg(collect_set("year")).first()[0]
        prices = self._prices.read().filter(col("year").isin(years))
        daily_prices = daily_navs(
            prices.join(changed_keys, keys, "left_semi"), counted=False
        )
        summaries = yearly_risk.summarize_years(daily_prices)
        self._years.upsert(summaries, keys, batch_id, replacing=changed_keys)

        risk = yearly_risk.combine_yearly_summaries(
            filter_to_schemes(self._years.read(), changed_keys)
        )
        self._risk.upsert(risk, ["scheme_code"], batch_id, replacing=changed_keys)

    def result(self) -> DataFrame:
        return self._risk.read()
