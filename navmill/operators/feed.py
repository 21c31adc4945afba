"""Processing of price feed messages, which extend or correct the NAV history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from navmill.functions.parsing import lenient_date, lenient_price

MESSAGE_COLUMNS = ("feed_id", "received_at", "scheme_code", "nav_date", "nav")
MESSAGE_SCHEMA = "feed_id bigint, received_at timestamp, scheme_code bigint, nav_date date, nav decimal(18,4)"
VALIDATED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, reject_reason string, raw_date string, raw_nav string"
)

_SECONDS_PER_DAY = 86_400


def validate_messages(raw_messages: DataFrame) -> DataFrame:
    """Parse each message, keep its raw values, and set ``reject_reason`` if it is invalid."""
    reject_reason = (
        when(isnull("scheme_code"), "no_scheme")
        .when(isnull("nav_date"), "bad_date")
        .when(isnull("nav") | (col("nav") <= 0), "bad_nav")
    )
    return (
        raw_messages.withColumnsRenamed({"date": "raw_date", "nav": "raw_nav"})
        .withColumns(
            {"nav_date": lenient_date("raw_date"), "nav": lenient_price("raw_nav")}
        )
        .select(
            *MESSAGE_COLUMNS,
            reject_reason.alias("reject_reason"),
            "raw_date",
            "raw_nav",
        )
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return messages.filter(isnull("reject_reason")).select(*MESSAGE_COLUMNS)


def filter_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their raw values and reject reason."""
    return messages.filter(isnotnull("reject_reason"))


def _get_max_row_per_key(
    messages: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    payload_cols = [name for name in messages.columns if name not in keys + order_cols]
    max_row = F.max(struct(*order_cols, *payload_cols)).alias("winner")
    return messages.groupBy(*keys).agg(max_row).select(*keys, "winner.*")


def winning_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate valid messages by scheme and NAV date, keeping the last received regardless of price."""
    return _get_max_row_per_key(
        messages, ["scheme_code", "nav_date"], ["received_at", "feed_id"]
    )


def get_latest_prices(messages: DataFrame) -> DataFrame:
    """Return each scheme's last message for its latest NAV date, ignoring late data for older dates."""
    return _get_max_row_per_key(
        messages, ["scheme_code"], ["nav_date", "received_at", "feed_id"]
    )


def count_deliveries_by_scheme(messages: DataFrame) -> DataFrame:
    """Count total, rejected and late messages per UTC arrival date and scheme, after validation."""
    epoch_days = floor(unix_seconds("received_at") / _SECONDS_PER_DAY)
    is_valid = isnull("reject_reason")
    return (
        messages.withColumn(
            "received_date", date_from_unix_date(epoch_days.cast("int"))
        )
        .groupBy("received_date", "scheme_code")
        .agg(
            count("*").alias("messages"),
            count_if(~is_valid).alias("rejected"),
            count_if(is_valid & (col("nav_date") < col("received_date"))).alias("late"),
        )
    )


def _sum_delivery_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("messages", "rejected", "late")]


def merge_delivery_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Sum two results of :func:`count_deliveries_by_scheme` over disjoint sets of messages."""
    return (
        old_counts.unionByName(new_counts)
        .groupBy("received_date", "scheme_code")
        .agg(*_sum_delivery_counts())
    )


def summarize_feed_health(delivery_counts: DataFrame, schemes: DataFrame) -> DataFrame:
    """Roll up :func:`count_deliveries_by_scheme` by AMC, grouping unknown schemes under a null AMC."""
    amc_lookup = schemes.select("scheme_code", "amc", lit(True).alias("known"))
    valid_count = col("messages") - col("rejected")
    return (
        delivery_counts.join(amc_lookup, "scheme_code", "left")
        .groupBy("received_date", "amc")
        .agg(
            *_sum_delivery_counts(),
            F.sum(when(isnull("known"), valid_count).otherwise(0)).alias("unmatched"),
            count_if(valid_count > 0).alias("schemes"),
        )
    )
