"""Test raw file ingestion and crash-safe table writes."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, rand

from navmill.errors import InputError
from navmill.queries import model
from navmill.sources import csv_files, raw
from navmill.sources.files import HadoopFileSystem
from navmill.sources.versioned import AppendOnlyTable, VersionedTable
from navmill.sources.warehouse import Warehouse
from tests import builders as b

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def with_injected_failure(df):
    """Return a DataFrame with the same schema that fails the job when evaluated."""
    return df.repartition(1).filter(raise_error(rand().cast("string")).isNull())


def test_scheme_master_csv_round_trips_with_reordered_columns(spark, tmp_path):
    names = [
        " padded ",
        '"a", b',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        '\\"',
        "NA",
        "#फंड",
    ]
    rows = [
        b.scheme(code, scheme_name=name, nav="1e2") for code, name in enumerate(names)
    ]
    rows += [b.scheme(None, scheme_name="", first_date="", is_active=None), {}]
    raw_df = b.raw(spark, "scheme_master", rows)
    csv_files.write_csv(
        raw_df.select(*reversed(raw_df.columns)), str(tmp_path / "schemes")
    )
    loaded_df = raw.load_scheme_master(spark, str(tmp_path / "schemes"))
    assert loaded_df.dtypes == b.master(spark).dtypes
    assert b.collect_sorted_tuples(loaded_df) == b.collect_sorted_tuples(
        b.master(spark, *rows)
    )


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    # Generate synthetic fuzz input from characters that CSV readers treat specially.
    rng = random.Random(10)
    rows = [
        tuple(
            "".join(rng.choices('""\\,\n\r\t #\'a\0\ufeff😀', k=rng.randint(1, 5)))
            for _ in "ab"
        )
        for _ in range(5000)
    ]
    csv_files.write_csv(
        b.create_df(spark, "a string, b string", rows), str(tmp_path / "text")
    )
    assert b.collect_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path / "text"), "ab")
    ) == sorted(rows)


def test_load_scheme_master_rejects_missing_columns_and_malformed_dates(
    spark, tmp_path
):
    raw_df = b.raw(spark, "scheme_master", [b.scheme(1, nav_date="2026-09")])
    csv_files.write_csv(raw_df.drop("amc", "nav"), str(tmp_path / "narrow"))
    csv_files.write_csv(raw_df, str(tmp_path / "bad_date"))
    with pytest.raises(InputError, match="amc, nav"):
        raw.load_scheme_master(spark, str(tmp_path / "narrow"))
    with pytest.raises(JOB_FAILURE_ERRORS, match="Malformed date in column nav_date"):
        raw.load_scheme_master(spark, str(tmp_path / "bad_date")).collect()


def test_load_nav_history_rejects_missing_column(spark, tmp_path):
    path = str(tmp_path / "navs")
    b.raw(spark, "nav_history", [b.nav_row(1, 0, 5)]).drop("date").write.parquet(path)
    with pytest.raises(InputError, match="lacks the columns: date"):
        raw.load_nav_history(spark, path)


def test_query_rejects_renamed_column(spark, tmp_path):
    navs_df = b.raw(spark, "nav_history", [b.nav_row(1, 0, 5)]).withColumnRenamed(
        "date", "day"
    )
    navs_df.write.parquet(str(tmp_path / "nav_history.parquet"))
    with pytest.raises(InputError, match="lacks the columns: date"):
        model.daily_navs(spark, str(tmp_path))


def test_write_all_preserves_existing_tables_when_one_write_fails(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_all(one=spark.range(1), two=spark.range(1))
    with pytest.raises(JOB_FAILURE_ERRORS):
        warehouse.write_all(
            one=spark.range(5), two=with_injected_failure(spark.range(5))
        )
    for name in ("one", "two"):
        assert b.collect_sorted_tuples(spark.read.parquet(str(tmp_path / name))) == [
            (0,)
        ]


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_all(whole=spark.range(2), half=spark.range(2))
    (tmp_path / "half" / "_SUCCESS").unlink()
    with pytest.raises(InputError, match="half, absent"):
        warehouse.require("whole", "half", "absent")


def test_overwrite_recovers_from_write_and_rename_failures(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("t", spark.range(2))

    def read_with_doubled_ids():
        return warehouse.read("t").withColumn("id", col("id") * 2)

    with pytest.raises(JOB_FAILURE_ERRORS):
        warehouse.write("t", with_injected_failure(read_with_doubled_ids()))
    assert b.collect_sorted_tuples(spark.read.parquet(warehouse.path("t"))) == [
        (0,),
        (1,),
    ]

    original_move = HadoopFileSystem.move

    def fail_before_second_rename(fs, source, target):
        if source.endswith("/draft"):
            raise OSError("stopped")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "move", fail_before_second_rename)
        warehouse.write("t", read_with_doubled_ids())
    assert b.collect_sorted_tuples(warehouse.read("t")) == [(0,), (1,)]
    warehouse.create_views()
    assert b.collect_sorted_tuples(spark.table("t")) == [(0,), (1,)]
    assert b.collect_sorted_tuples(warehouse.write("t", read_with_doubled_ids())) == [
        (0,),
        (2,),
    ]


def test_removed_table_does_not_fall_back_to_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("t", warehouse.write("t", spark.range(2)))
    (tmp_path / "t").rename(tmp_path / "withdrawn")
    assert not warehouse.has("t")


def test_upsert_updates_deletes_and_is_idempotent(spark, tmp_path):
    schema = "k bigint, v string"
    table = VersionedTable(spark, str(tmp_path), schema)
    assert table.read().isEmpty()
    table.upsert(
        b.create_df(spark, schema, [(None, "a"), (1, "a"), (2, "a")]), ["k"], 0
    )
    updates_df = b.create_df(spark, schema, [(None, "b")])
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.upsert(with_injected_failure(updates_df), ["k"], 1)
    assert table.versions() == [0]
    table.upsert(
        updates_df, ["k"], 1, replacing=b.create_df(spark, "k bigint", [(None,), (1,)])
    )
    table.upsert(b.create_df(spark, schema, [(9, "replayed")]), ["k"], 1)
    assert b.collect_sorted_tuples(table.read()) == [(None, "b"), (2, "a")]


def test_upsert_rewrites_only_affected_partitions_and_vacuums_only_own_versions(
    spark, tmp_path
):
    schema = "k bigint, year bigint"

    def upsert_row(table, version, year):
        table.upsert(b.create_df(spark, schema, [(version, year)]), ["k"], version)

    upsert_row(VersionedTable(spark, str(tmp_path), schema, "year"), 0, 2025)
    reopened_table = VersionedTable(spark, str(tmp_path), schema, "year")
    for version, year in [(1, 2024), (2, 2025), (9, 2025), (10, 2025)]:
        upsert_row(reopened_table, version, year)
    assert b.collect_sorted_tuples(reopened_table.read()) == [
        (0, 2025),
        (1, 2024),
        (2, 2025),
        (9, 2025),
        (10, 2025),
    ]
    assert {str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/year=*")} == {
        "version=0/year=2025",
        "version=1/year=2024",
        "version=9/year=2025",
        "version=10/year=2025",
    }


def test_append_is_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert b.collect_sorted_tuples(table.read()) == [(0,), (1,)]
