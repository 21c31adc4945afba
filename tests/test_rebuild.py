"""Tests for the batch rebuild and the CLI commands that use its tables."""

import shutil

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from navmill import cli
from navmill.plans import rebuild, stages
from navmill.queries import model, sql
from navmill.sources.warehouse import Warehouse
from tests import builders as b
from tests.compare import assert_same_table, run_sql

# Tables whose reference SQL statement has a different name.
STATEMENT_BY_TABLE = {
    "nav_master": "load_nav_history",
    "scheme_master": "typed_schemes",
    "investor_fund_dataset": "add_fund_age_tier",
    "break_evidence": "export_break_evidence",
    "dashboard_overview": "overview_kpis",
    "dashboard_top_risk_adjusted": "top_risk_adjusted",
    "dashboard_fund_vs_category": "fund_vs_category",
}


def navmill(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*words, *flags])


def assert_stored_table_matches_sql(output_dir, table, data_dir):
    expected = run_sql(sql.statement(STATEMENT_BY_TABLE.get(table, table)), data_dir)
    assert_same_table(pq.read_table(output_dir / table), expected)


@pytest.fixture(scope="module")
def raw_files(data_dir, tmp_path_factory):
    scheme_file = tmp_path_factory.mktemp("raw") / "schemes.csv"
    pyarrow.csv.write_csv(
        pq.read_table(f"{data_dir}/scheme_master.parquet"), scheme_file
    )
    return {"navs": f"{data_dir}/nav_history.parquet", "schemes": scheme_file}


@pytest.fixture(scope="module")
def built(spark, raw_files, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    assert (
        navmill("rebuild", warehouse=warehouse_dir, as_of="2026-09-05", **raw_files)
        == 0
    )
    return warehouse_dir


@pytest.fixture
def copy(built, tmp_path):
    return shutil.copytree(built, tmp_path / "warehouse")


@pytest.mark.parametrize("table", rebuild.TABLES)
def test_rebuilt_table_is_plain_parquet_and_matches_reference_sql(
    built, data_dir, table
):
    assert_stored_table_matches_sql(built, table, data_dir)


def test_restart_from_stage_produces_same_tables(copy, raw_files, data_dir):
    (copy / "fund_rankings" / "_SUCCESS").unlink()
    navmill(
        "rebuild", warehouse=copy, as_of="2026-09-05", start_at="investor", **raw_files
    )
    for table in stages.INVESTOR_TABLES:
        assert_stored_table_matches_sql(copy, table, data_dir)


def test_stage_reports_missing_input_tables(spark, raw_files, tmp_path, capsys):
    assert navmill("rebuild", warehouse=tmp_path, start_at="investor", **raw_files) == 2
    assert "fund_universe, nav_master, fund_daily_returns" in capsys.readouterr().err


def test_malformed_date_fails_rebuild_before_overwriting_tables(
    copy, data_dir, tmp_path
):
    input_dir = b.write_tables(
        tmp_path / "bad", nav_history=[b.nav_row(1, "05-Sep-2026", 5)]
    )
    files = {
        "navs": f"{input_dir}/nav_history.parquet",
        "schemes": f"{input_dir}/scheme_master.parquet",
    }
    with pytest.raises((PySparkException, Py4JJavaError), match="05-Sep-2026"):
        navmill("rebuild", warehouse=copy, **files)
    for table in ("nav_master", "scheme_master"):
        assert_stored_table_matches_sql(copy, table, data_dir)


def test_age_tier_job_can_rerun_on_its_own_output(spark, copy):
    before = pq.read_table(copy / "investor_fund_dataset")
    after = stages.add_fund_age_tier(
        Warehouse(spark, str(copy)), b.day("2040-01-01")
    ).toArrow()
    assert (after.column_names, after.num_rows) == (
        before.column_names,
        before.num_rows,
    )
    assert set(after["fund_age_tier"].to_pylist()) == {"5Y+"}


def test_logos_and_dashboard_commands_publish_all_pages(
    copy, data_dir, tmp_path, capsys
):
    mapping_path = tmp_path / "houses.csv"
    logos_path = tmp_path / "logos"
    pyarrow.csv.write_csv(
        pq.read_table(f"{data_dir}/logo_mapping.parquet"), mapping_path
    )
    pages_path = f"{data_dir}/amc_pages.parquet"
    responses_path = f"{data_dir}/image_responses.parquet"
    navmill(
        "logos",
        mapping=mapping_path,
        result=logos_path,
        pages=pages_path,
        responses=responses_path,
    )

    blocklist_path = f"{data_dir}/scheme_blocklist.parquet"
    navmill("dashboard", warehouse=copy, blocklist=blocklist_path, logos=logos_path)
    for page in ("dataset", "overview", "top_risk_adjusted", "fund_vs_category"):
        assert_stored_table_matches_sql(copy, f"dashboard_{page}", data_dir)
    assert any(pq.read_table(copy / "dashboard_houses")["logo_url"].to_pylist())
    assert "leaked_schemes\n0\n" in capsys.readouterr().out


def test_preview_shows_matched_schemes_after_thousands_of_unmatched_rows(
    spark, tmp_path, capsys
):
    nav_rows = [b.nav_row(9, 0, 5)] * 5001 + [b.nav_row(1, day, 5) for day in range(50)]
    input_dir = b.write_tables(
        tmp_path, nav_history=nav_rows, scheme_master=[b.scheme(1)]
    )
    model.build_model(spark, input_dir)
    assert capsys.readouterr().out.count("Fund 1") == 10


def test_validation_check_requires_only_its_own_input_tables(built, tmp_path, capsys):
    shutil.copytree(built / "investor_fund_dataset", tmp_path / "investor_fund_dataset")
    assert navmill("validate", warehouse=tmp_path, checks="nesting") == 0
    assert "== Null rates ==" in capsys.readouterr().out
    assert navmill("validate", warehouse=tmp_path, checks="nav_continuity") == 2
    assert "fund_daily_returns, excluded_schemes" in capsys.readouterr().err


def test_inspect_and_investigate_commands_produce_reports(
    built, raw_files, data_dir, tmp_path, capsys
):
    navmill("inspect", **raw_files)
    navmill("investigate", warehouse=built, output=tmp_path)
    for table in ("top_performer_navs", "break_context", "break_evidence"):
        assert_stored_table_matches_sql(tmp_path, table, data_dir)
    stdout = capsys.readouterr().out
    for title in ("Price file profile", "Eligible schemes", "Large moves", "Coverage"):
        assert f"== {title} ==" in stdout


def test_refresh_and_stream_commands_bootstrap_from_warehouse(
    built, data_dir, tmp_path
):
    feed_path = f"{data_dir}/nav_feed.parquet"
    navmill("refresh", warehouse=built, feed=feed_path, store=tmp_path / "a")
    navmill(
        "stream",
        "break-alerts",
        warehouse=built,
        source=feed_path,
        store=tmp_path / "b",
    )
    table_by_query = {
        "refresh_fund_metrics": "a/fund_metrics",
        "stream_break_alerts": "b/break_alerts",
    }
    for name, table in table_by_query.items():
        actual = pq.read_table(tmp_path / table / "version=1", partitioning=None)
        assert_same_table(actual, run_sql(sql.statement(name), data_dir))


def test_query_command_writes_result(spark, data_dir, tmp_path):
    navmill("query", "nav_coverage", data=data_dir, output=tmp_path / "nav_coverage")
    assert_stored_table_matches_sql(tmp_path, "nav_coverage", data_dir)


def test_sql_command_queries_warehouse_tables(built, data_dir, tmp_path):
    statement = "SELECT * FROM fund_daily_returns ANTI JOIN excluded_schemes USING (scheme_code)"
    navmill("sql", statement, warehouse=built, output=tmp_path / "clean_returns")
    assert_stored_table_matches_sql(tmp_path, "clean_returns", data_dir)
