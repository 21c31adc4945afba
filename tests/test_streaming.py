"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import pyarrow.parquet as pq
import pytest

from navmill.errors import InputError
from navmill.queries import sql
from navmill.runtime import materialize
from navmill.streaming.break_alerts import BreakAlerts
from navmill.streaming.feed_jobs import FeedHealth, FeedIngest, LatestNavs
from navmill.streaming.price_jobs import MonthlyReturns, RiskMonitor
from tests import builders as b


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


def break_alerts(tables, root):
    job = BreakAlerts(tables.spark, root, materialize(tables.universe))
    job.load_history(tables.navs)
    return job


JOBS = {
    "stream_ingest_nav_feed": (
        "nav_feed",
        lambda tables, root: FeedIngest(tables.spark, root),
    ),
    "stream_latest_navs": (
        "nav_feed",
        lambda tables, root: LatestNavs(tables.spark, root, tables.schemes),
    ),
    "stream_feed_health": (
        "nav_feed",
        lambda tables, root: FeedHealth(tables.spark, root, tables.schemes),
    ),
    "stream_break_alerts": ("nav_feed", break_alerts),
    "stream_monthly_returns": (
        "nav_history",
        lambda tables, root: MonthlyReturns(tables.spark, root, tables.universe),
    ),
    "stream_risk_monitor": (
        "nav_history",
        lambda tables, root: RiskMonitor(tables.spark, root, tables.universe),
    ),
}


def fail_after_write(write_fn):
    def write_then_fail(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise RuntimeError("stopped in the middle of a batch")

    return write_then_fail


def test_break_alert_is_raised_then_retracted(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = BreakAlerts(spark, str(tmp_path / "job"), b.universe(spark, 1, 2))
    history_with_gap = {-900: 1, -800: 5, -799: 10, -798: 0, 2: None}
    job.load_history(b.create_daily_prices(spark, {1: history_with_gap, 2: [10, 100]}))

    def process_message(*message):
        pq.write_table(
            b.create_raw_table("nav_feed", [b.feed_row(*message)]),
            input_dir / str(message[0]),
        )
        alerts = b.collect_sorted_tuples(
            job.catch_up(str(input_dir)), "scheme_code", "break_type", "is_new"
        )
        assert b.collect_sorted_tuples(job.excluded.read()) == [
            alert[:1] for alert in alerts
        ]
        return alerts

    assert process_message(1, 1, 1, 3, 1000) == [(1, "x100", True), (2, "x10", False)]
    assert process_message(2, 2, 1, 3, 10) == [(2, "x10", False)]
    assert process_message(3, 3, 2, 1, 10) == []


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("job", [MonthlyReturns, RiskMonitor, BreakAlerts])
def test_restart_rejects_changed_universe(
    spark, tmp_path, configure, job, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    job(spark, str(tmp_path), b.universe(spark, 1, 2))
    with pytest.raises(InputError, match="2 schemes added, 1 dropped"):
        job(spark, str(tmp_path), b.universe(spark, 2, 3, 4))


def test_late_price_rewrites_only_its_year_partition(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RiskMonitor(spark, str(tmp_path / "job"), b.universe(spark, 1))
    for batch_id, days in enumerate(
        [["2021-05-03", "2022-05-03", "2023-05-03"], ["2022-01-03"]]
    ):
        rows = [b.nav_row(1, day, 10) for day in days]
        pq.write_table(
            b.create_raw_table("nav_history", rows), input_dir / str(batch_id)
        )
        result_df = job.catch_up(str(input_dir))
    assert b.collect_sorted_tuples(result_df, "return_observations") == [(3,)]
    rewritten_partitions = (tmp_path / "job" / "yearly_risk" / "version=1").glob(
        "year=*"
    )
    assert [partition.name for partition in rewritten_partitions] == ["year=2022"]


def test_historical_correction_reads_only_its_year_partition(spark, tmp_path):
    job = BreakAlerts(spark, str(tmp_path / "job"), b.universe(spark, 1))
    history = {"2020-06-01": 10, "2020-12-30": 10, "2021-01-04": 10, "2021-06-01": 100}
    job.load_history(b.create_daily_prices(spark, {1: history | {"2021-12-30": 100}}))
    for file in (tmp_path / "job" / "daily_navs").glob("*/year=2021/*.parquet"):
        file.write_text("Spoilt on purpose: reading this year fails the test.")
    correction = b.create_raw_table("nav_feed", [b.feed_row(1, 1, 1, "2020-12-30", 1)])
    pq.write_table(correction, tmp_path / "feed.parquet")
    alerts_df = job.catch_up(str(tmp_path / "feed.parquet"))
    assert b.collect_sorted_tuples(alerts_df, "nav_date", "break_type", "is_new") == [
        (b.day("2020-12-30"), "/10", True),
        (b.day("2021-01-04"), "x10", True),
        (b.day("2021-06-01"), "x10", False),
    ]


def test_polling_stream_deduplicates_across_micro_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    valid = b.feed_row(1, 9, 1, 0, 5)
    invalid = b.feed_row(2, 9, 1, 0, "-")
    late = b.feed_row(3, 0, 1, 0, 4)
    for batch_id, messages in enumerate(
        [[valid, valid, invalid], [invalid, valid], [late, valid]]
    ):
        pq.write_table(
            b.create_raw_table("nav_feed", messages), input_dir / str(batch_id)
        )

    job = FeedIngest(spark, str(tmp_path / "job"))
    query = job.start(str(input_dir), every="100 milliseconds", files_per_batch=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.messages.versions() == [0, 1, 2]
    assert b.collect_sorted_tuples(job.messages.read(), "feed_id") == [(1,), (3,)]
    assert b.collect_sorted_tuples(job.quarantine.read(), "feed_id", "raw_nav") == [
        (2, "-")
    ]
