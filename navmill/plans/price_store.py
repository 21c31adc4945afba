"""Versioned price table with merge-on-read upserts from the NAV feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    struct,
    when,
    year,
)

from navmill.operators import feed
from navmill.operators.joins import semi_join, anti_join
from navmill.operators.prices import filter_to_schemes, aggregate_for_schemes
from navmill.operators.returns import calendar_year
from navmill.plans.pinned_universe import get_or_pin_universe
from navmill.runtime import ScratchTable
from navmill.sources.warehouse import Warehouse

KEY_COLUMNS = ["scheme_code", "nav_date"]
COMPACTION_INTERVAL = 32

_HISTORY_SCHEMA = "scheme_code bigint, nav_date date, nav decimal(18,4), year bigint"
_CHANGES_SCHEMA = f"{feed.MESSAGE_SCHEMA}, outcome string, merged_in bigint"


class PriceStore:
    """One price per scheme and date, stored as an immutable base history plus a change log.

    The feed restates a few prices in nearly every past month, so an in-place merge would rewrite
    the full history each time. Instead, a merge appends the latest message per key to
    ``nav_changes`` under the next version, which also records price lineage. Version 0 is the base
    history. To apply the changes to the base history, create a new store from :meth:`prices`.

    Every ``compact_every`` merges, the change log is compacted into a single table, and log
    versions up to that point are no longer read.

    ``schemes`` permanently restricts the store to those schemes; messages for others are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemes: DataFrame | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.warehouse = Warehouse(spark, root)
        self.quarantine = self.warehouse.log("nav_quarantine", feed.VALIDATED_SCHEMA)
        self._history = self.warehouse.versioned(
            "daily_navs", _HISTORY_SCHEMA, partition="year"
        )
        self._log = self.warehouse.log("nav_changes", _CHANGES_SCHEMA)
        self._compacted = self.warehouse.versioned("compacted_changes", _CHANGES_SCHEMA)
        self._compact_every = compact_every
        self.schemes = (
            None if schemes is None else get_or_pin_universe(self.warehouse, schemes)
        )
        self._scratch = ScratchTable(spark)

    def create_if_absent(self, daily_navs: DataFrame) -> None:
        """Write ``daily_navs`` as the base history, partitioned by year, unless one exists."""
        self._history.commit(
            daily_navs.select(*KEY_COLUMNS, "nav", calendar_year()), version=0
        )

    def version(self) -> int:
        """Return the version of the last committed merge."""
        return self._log.last_version()

    def history(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return the base history without merged changes. Pass ``years`` to prune partitions."""
        base_navs = self._history.read()
        return (
            base_navs if years is None else base_navs.filter(col("year").isin(years))
        ).drop("year")

    def prices(self) -> DataFrame:
        """Return the current prices, each with its ``outcome`` from the last merge."""
        return self.overlay(self.history())

    def overlay(
        self, history: DataFrame, schemes: DataFrame | None = None
    ) -> DataFrame:
        """Apply the changes, optionally filtered to ``schemes``, to a subset of :meth:`history`."""
        changes = (
            self._changes()
            if schemes is None
            else filter_to_schemes(self._changes(), schemes)
        )
        outcome = when(col("merged_in") == self.version(), col("outcome"))
        return (
            anti_join(history, changes.select(KEY_COLUMNS))
            .unionByName(feed.winning_messages(changes), allowMissingColumns=True)
            .select(
                *KEY_COLUMNS, "nav", outcome.otherwise("unchanged").alias("outcome")
            )
        )

    def years_changed_after(self, version: int) -> DataFrame:
        """Return each ``scheme_code`` and ``year`` with a price change after ``version``."""
        is_changed = (col("merged_in") > version) & (col("outcome") != "unchanged")
        return (
            self._changes()
            .filter(is_changed)
            .select("scheme_code", calendar_year())
            .distinct()
        )

    def _changes(self) -> DataFrame:
        uncompacted = self._log.read(since=self._compacted.last_version() + 1)
        return self._compacted.read().unionByName(uncompacted)

    def _compact(self, version: int) -> None:
        """Retain the latest message and the latest price-changing message for each key."""
        changes = self._changes()
        latest_price_changes = feed.winning_messages(
            changes.filter(col("outcome") != "unchanged")
        )
        self._compacted.commit(
            feed.winning_messages(changes).union(latest_price_changes).distinct(),
            version,
        )

    def merge(self, raw_messages: DataFrame, version: int | None = None) -> None:
        """Upsert valid messages and quarantine rejected ones.

        The most recently received message sets the price for each key, regardless of merge order.
        Merges are idempotent, and an interrupted merge leaves prices unchanged.
        """
        version = version or self.version() + 1
        messages = feed.validate_messages(raw_messages)
        self._set_aside(feed.filter_rejected_messages(messages))
        updates = aggregate_for_schemes(
            feed.filter_valid_messages(messages), self.schemes, feed.winning_messages
        )
        changes = self._effects_of(self._scratch.hold(updates))
        self._log.append(changes.withColumn("merged_in", lit(version)), version)
        if version >= self._compacted.last_version() + self._compact_every:
            self._compact(version)

    def _set_aside(self, rejected: DataFrame) -> None:
        newly_rejected = rejected.distinct().join(
            self.quarantine.read(), "feed_id", "left_anti"
        )
        self.quarantine.append(newly_rejected, self.quarantine.last_version() + 1)

    def _effects_of(self, updates: DataFrame) -> DataFrame:
        """Drop stale or replayed updates and label the rest as inserted, updated or unchanged."""
        years = updates.agg(collect_set(year("nav_date"))).first()[0]
        # Unlike an outer join, a semi-join can broadcast a small feed to filter the history scan.
        base_navs = semi_join(self.history(years), updates.select(KEY_COLUMNS))
        latest_merged = feed.winning_messages(
            self._changes().join(updates, KEY_COLUMNS, "left_semi")
        )
        is_newer = expr("(received_at, feed_id) > (merged.received_at, merged.feed_id)")
        outcome = (
            when(isnull("stored") & isnull("merged"), "inserted")
            .when(col("nav") == coalesce("merged.nav", "stored.nav"), "unchanged")
            .otherwise("updated")
        )
        return (
            updates.join(
                base_navs.select(*KEY_COLUMNS, struct("nav").alias("stored")),
                KEY_COLUMNS,
                "left",
            )
            .join(
                latest_merged.select(*KEY_COLUMNS, struct("*").alias("merged")),
                KEY_COLUMNS,
                "left",
            )
            .filter(isnull("merged") | is_newer)
            .select(*updates.columns, outcome.alias("outcome"))
        )
