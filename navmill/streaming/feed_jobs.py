"""Streaming jobs that consume the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from navmill.operators import feed
from navmill.sources import schemas
from navmill.streaming.base import StreamJob


def _deduplicate_messages(stream: DataFrame) -> DataFrame:
    """Deduplicate and validate an update-mode stream, keeping one state row per message.

    ``dropDuplicates`` would shuffle all copies of a message to one task, overloading it during mass
    redelivery; an aggregation combines them map-side first. In a stream, ``current_timestamp`` is
    constant within a micro-batch, so a message is new if all its copies have the same timestamp.
    """
    deduplicated = (
        stream.withColumn("seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )
    return feed.validate_messages(deduplicated.filter("is_new"))


class FeedIngest(StreamJob):
    """Appends valid messages to ``nav_messages`` and rejected ones to ``nav_quarantine``."""

    input_columns = schemas.NAV_FEED
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.messages = self.warehouse.log("nav_messages", feed.MESSAGE_SCHEMA)
        self.quarantine = self.warehouse.log("nav_quarantine", feed.VALIDATED_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_messages(stream)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = self._land(batch)
        self.messages.append(feed.filter_valid_messages(new_messages), batch_id)
        self.quarantine.append(feed.filter_rejected_messages(new_messages), batch_id)

    def result(self) -> DataFrame:
        """Return all ingested messages; ``reject_reason`` is null for accepted ones."""
        combined = self.messages.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined.select(*feed.MESSAGE_COLUMNS, "reject_reason")


class LatestNavs(StreamJob):
    """Maintains each scheme's latest price in ``latest_navs``, with one state row per scheme."""

    input_columns = schemas.NAV_FEED
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, schemes: DataFrame) -> None:
        super().__init__(spark, root)
        self._names = schemes.select("scheme_code", "scheme_name", "amc")
        self._latest = self.warehouse.versioned(
            "latest_navs",
            "scheme_code bigint, scheme_name string, amc string, latest_nav_date date, "
            "latest_nav decimal(18,4), received_at timestamp, feed_id bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        latest = feed.get_latest_prices(
            feed.filter_valid_messages(feed.validate_messages(stream))
        )
        return latest.withColumnsRenamed(
            {"nav_date": "latest_nav_date", "nav": "latest_nav"}
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        enriched = self._land(batch).join(self._names, "scheme_code", "left")
        self._latest.upsert(enriched, ["scheme_code"], batch_id)

    def result(self) -> DataFrame:
        return self._latest.read()


class FeedHealth(StreamJob):
    """Maintains ``feed_health``: volume, rejects, late prices and unknown schemes per day and AMC.

    Counts are stored per day and scheme, which makes the distinct scheme count exact and avoids
    skew from large AMCs. Each micro-batch rewrites only the affected date partitions.
    """

    input_columns = schemas.NAV_FEED
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, schemes: DataFrame) -> None:
        super().__init__(spark, root)
        self._schemes = schemes
        counts_ddl = "messages bigint, rejected bigint, late bigint"
        self._deliveries = self.warehouse.versioned(
            "feed_deliveries",
            f"received_date date, scheme_code bigint, {counts_ddl}",
            "received_date",
        )
        self._health = self.warehouse.versioned(
            "feed_health",
            f"received_date date, amc string, {counts_ddl}, unmatched bigint, schemes bigint",
            "received_date",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_messages(stream)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = self._land(feed.count_deliveries_by_scheme(batch))
        existing_counts = self._deliveries.read_partitions_of(batch_counts)
        self._deliveries.commit(
            feed.merge_delivery_counts(existing_counts, batch_counts), batch_id
        )
        updated_counts = self._deliveries.read_partitions_of(batch_counts)
        self._health.commit(
            feed.summarize_feed_health(updated_counts, self._schemes), batch_id
        )

    def result(self) -> DataFrame:
        return self._health.read()
