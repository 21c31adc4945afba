"""Tests for merging the feed into the price store and incrementally refreshing fund metrics."""

import pytest

from navmill.errors import InputError
from navmill.plans.price_store import PriceStore
from navmill.plans.refresh import refresh_fund_metrics
from navmill.sources.versioned import AppendOnlyTable
from tests import builders as b
from tests import executed


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


def feed(spark, *messages):
    return b.raw(spark, "nav_feed", [b.feed_row(*message) for message in messages])


def collect_price_outcomes(store):
    return [row[2:] for row in b.collect_sorted_tuples(store.prices())]


def test_merge_applies_latest_message_and_quarantines_invalid_messages(spark, store):
    store.create_if_absent(b.create_daily_prices(spark, {1: [10, None, 12, 13]}))
    feed_df = feed(
        spark,
        (1, 9, 1, 0, 7),
        (2, 5, 1, 0, 99),
        (3, 5, 1, 1, 99),
        (4, 5, 1, 1, 11),
        (5, 5, 1, 2, 12),
        (6, 5, 1, 4, 14),
        (6, 5, 1, 4, 14),
        (7, 9, None, "x", "x"),
        (8, 9, 1, "2024-01", "x"),
        (9, 9, 1, 3, 0),
        (9, 9, 1, 3, 0),
    )
    store.merge(feed_df)
    assert collect_price_outcomes(store) == [
        (7, "updated"),
        (11, "updated"),
        (12, "unchanged"),
        (13, "unchanged"),
        (14, "inserted"),
    ]
    store.merge(feed_df)
    assert collect_price_outcomes(store) == [
        (nav, "unchanged") for nav in (7, 11, 12, 13, 14)
    ]
    assert b.collect_sorted_tuples(
        store.quarantine.read(), "feed_id", "reject_reason", "raw_date"
    ) == [
        (7, "no_scheme", "x"),
        (8, "bad_date", "2024-01"),
        (9, "bad_nav", "2024-01-04"),
    ]


def test_merge_ignores_stale_message_in_later_batch(spark, store):
    store.create_if_absent(b.create_daily_prices(spark, {1: [10, 11]}))
    store.merge(feed(spark, (3, 9, 1, 0, 10), (4, 9, 1, 1, 20)))
    store.merge(feed(spark, (1, 5, 1, 0, 99), (5, 10, 1, 1, 11)))
    assert collect_price_outcomes(store) == [(10, "unchanged"), (11, "updated")]


def test_interrupted_merge_leaves_prices_unchanged_and_can_be_retried(
    spark, store, tmp_path
):
    store.create_if_absent(b.create_daily_prices(spark, {1: [10]}))
    feed_df = feed(spark, (1, 1, 1, 0, 9), (2, 1, 1, 1, 8), (3, 1, 1, 2, "N.A."))
    store.merge(feed_df)
    (tmp_path / "nav_changes" / "version=1" / "_SUCCESS").unlink()
    assert collect_price_outcomes(store) == [(10, "unchanged")]

    restarted_store = PriceStore(spark, str(tmp_path))
    restarted_store.merge(feed_df)
    assert collect_price_outcomes(restarted_store) == [(9, "updated"), (8, "inserted")]
    assert restarted_store.quarantine.read().count() == 1


def test_refresh_processes_all_merges_since_last_refresh(spark, store):
    unchanged, appended, broken, corrected, out_of_universe = range(1, 6)
    histories = {
        code: [10, 11] for code in (unchanged, appended, broken, out_of_universe)
    } | {corrected: [10, 110]}
    universe_df = b.universe(spark, unchanged, appended, broken, corrected)
    store.create_if_absent(b.create_daily_prices(spark, histories))

    def run_refresh():
        metrics_df = refresh_fund_metrics(store, universe_df)
        return b.collect_sorted_tuples(
            metrics_df, "scheme_code", "latest_nav", "refreshed"
        )

    assert run_refresh() == [
        (unchanged, 11, False),
        (appended, 11, False),
        (broken, 11, False),
    ]
    store.merge(
        feed(
            spark,
            (1, 1, appended, 2, 12),
            (2, 1, unchanged, 1, 11),
            (3, 1, out_of_universe, 2, 12),
        )
    )
    store.merge(feed(spark, (4, 2, broken, 2, 110), (5, 2, corrected, 1, 11)))
    assert run_refresh() == [
        (unchanged, 11, False),
        (appended, 12, True),
        (corrected, 11, True),
    ]
    assert run_refresh() == [
        (unchanged, 11, False),
        (appended, 12, True),
        (corrected, 11, True),
    ]


def test_refresh_rejects_changed_universe(spark, store):
    store.create_if_absent(b.create_daily_prices(spark, {1: [10, 11], 2: [10, 12]}))
    refresh_fund_metrics(store, b.universe(spark, 1))
    with pytest.raises(InputError, match="1 schemes added, 0 dropped"):
        refresh_fund_metrics(store, b.universe(spark, 1, 2))


def test_compaction_preserves_prices_and_changes_and_reads_skip_older_versions(
    spark, tmp_path
):
    store = PriceStore(spark, str(tmp_path), compact_every=2)
    store.create_if_absent(b.create_daily_prices(spark, {1: [10], 2: [20]}))
    for message in [(1, 1, 1, 0, 9), (2, 2, 1, 0, 9), (3, 3, 2, 0, 21)]:
        store.merge(feed(spark, message))
    assert collect_price_outcomes(store) == [(9, "unchanged"), (21, "updated")]
    assert b.collect_sorted_tuples(store.years_changed_after(0)) == [
        (1, 2024),
        (2, 2024),
    ]
    versions_read = {
        file.split("/")[-2]
        for file in store.prices().inputFiles()
        if "nav_changes" in file
    }
    assert versions_read == {"version=3"}


@pytest.mark.parametrize(
    ("broadcast_limit", "most_shuffled"), [("600", 1000), ("12", 5000)]
)
def test_merge_filters_prices_before_shuffle_when_feed_exceeds_broadcast_threshold(
    spark, store, configure, monkeypatch, broadcast_limit, most_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    store.create_if_absent(
        b.create_daily_prices(spark, {code: [10] * 500 for code in range(10)})
    )
    feed_navs = {(n % 10, n * 2): 10 + n % 3 for n in range(300)}
    shuffle_row_counts = []
    original_append = AppendOnlyTable.append

    def append_spy(table, df, version):
        if "outcome" in df.columns:
            shuffle_row_counts.append(executed.get_max_shuffle_rows(df))
        return original_append(table, df, version)

    monkeypatch.setattr(AppendOnlyTable, "append", append_spy)
    store.merge(
        feed(
            spark,
            *((n, n, *key, nav) for n, (key, nav) in enumerate(feed_navs.items()))
        )
    )
    expected = {
        (code, day): (10, "unchanged") for code in range(10) for day in range(500)
    }
    for key, nav in feed_navs.items():
        change_type = "updated" if key in expected else "inserted"
        expected[key] = (
            nav,
            "unchanged" if key in expected and nav == 10 else change_type,
        )
    assert collect_price_outcomes(store) == [expected[key] for key in sorted(expected)]
    assert (
        max(shuffle_row_counts[0], executed.get_max_shuffle_rows(store.prices()))
        <= most_shuffled
    )
