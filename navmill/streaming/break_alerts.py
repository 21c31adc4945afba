"""Alerts for NAV unit changes, raised as the feed arrives and retracted when it is corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from navmill.functions.windows import date_ordered_window
from navmill.operators import breaks
from navmill.operators.prices import daily_navs, filter_to_schemes, filter_valid_navs
from navmill.operators.returns import calendar_year, daily_returns
from navmill.plans.price_store import KEY_COLUMNS, PriceStore
from navmill.runtime import ScratchTable
from navmill.sources import schemas
from navmill.streaming.base import StreamJob

_SCHEME_YEAR_KEYS = ["scheme_code", "year"]


def _detect_breaks(returns: DataFrame) -> DataFrame:
    return breaks.with_break_type(breaks.detect_nav_discontinuities(returns))


def _get_year_boundary_prices(prices: DataFrame) -> DataFrame:
    """Return the first and last positive price per scheme and year."""
    boundaries = array(
        struct(
            F.min("nav_date").alias("nav_date"), min_by("nav", "nav_date").alias("nav")
        ),
        struct(
            F.max("nav_date").alias("nav_date"), max_by("nav", "nav_date").alias("nav")
        ),
    )
    yearly = (
        filter_valid_navs(prices)
        .groupBy("scheme_code", calendar_year())
        .agg(boundaries.alias("edges"))
    )
    return yearly.select(*_SCHEME_YEAR_KEYS, inline(array_distinct("edges")))


class BreakAlerts(StreamJob):
    """Maintains ``break_alerts`` and ``excluded_schemes`` for the schemes in ``universe``.

    Call :meth:`load_history` before the first start.
    """

    input_columns = schemas.NAV_FEED

    def __init__(self, spark: SparkSession, root: str, universe: DataFrame) -> None:
        super().__init__(spark, root)
        self._steps = ScratchTable(spark)
        self._store = PriceStore(spark, root, universe)
        self._alerts = self.warehouse.versioned(
            "break_alerts",
            "scheme_code bigint, nav_date date, previous_nav decimal(18,4), nav decimal(18,4), "
            "ratio double, break_type string, is_new boolean",
        )
        self.excluded = self.warehouse.versioned(
            "excluded_schemes", "scheme_code bigint"
        )

    def load_history(self, navs: DataFrame) -> None:
        """Bootstrap the job with typed historical prices and their breaks, unless already done."""
        if self.excluded.versions():
            return
        self._store.create_if_absent(
            daily_navs(navs, self._store.schemes, counted=False)
        )
        history = self._store.history()
        known_breaks, _ = self.warehouse.write_all(
            history_breaks=_detect_breaks(daily_returns(history)),
            year_edges=_get_year_boundary_prices(history),
        )
        self._publish(known_breaks.withColumn("is_new", lit(False)), version=0)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self._store.merge(self._land(batch), version)
        returns = self._steps.hold(
            self._steps_touching(self._store.years_changed_after(batch_id))
        )
        known_breaks = self.warehouse.read("history_breaks").select(
            *KEY_COLUMNS, lit(False).alias("is_new")
        )
        recomputed = (
            _detect_breaks(returns)
            .join(known_breaks, KEY_COLUMNS, "left")
            .fillna({"is_new": True})
        )
        unchanged = self._alerts.read().join(returns, KEY_COLUMNS, "left_anti")
        self._publish(unchanged.unionByName(recomputed), version)

    def result(self) -> DataFrame:
        """Return all active alerts; ``is_new`` is true unless the history had a break that day."""
        return self._alerts.read()

    def _steps_touching(self, changed: DataFrame) -> DataFrame:
        """Compute returns within each ``changed`` scheme and year, and across year boundaries.

        For a scheme's other years, only the first and last prices are read, from ``year_edges``.
        """
        years = changed.agg(collect_set("year")).first()[0]
        history = self._store.history(years).select("*", calendar_year())
        boundaries = filter_to_schemes(self.warehouse.read("year_edges"), changed)
        stored = history.join(changed, _SCHEME_YEAR_KEYS, "semi").unionByName(
            boundaries.join(changed, _SCHEME_YEAR_KEYS, "anti")
        )
        prices = self._store.overlay(stored.drop("year"), changed)
        is_first_in_year = ~col("year").eqNullSafe(
            lag("year").over(date_ordered_window())
        )
        return (
            daily_returns(prices)
            .select("*", calendar_year())
            .withColumn("opens_year", is_first_in_year)
            .join(changed.withColumn("changed", lit(True)), _SCHEME_YEAR_KEYS, "left")
            .filter("changed OR opens_year")
        )

    def _publish(self, alerts: DataFrame, version: int) -> None:
        self._alerts.commit(alerts, version)
        self.excluded.commit(breaks.excluded_schemes(self._alerts.read()), version)
