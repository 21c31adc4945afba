"""The command line: ``python -m navmill <command>``, or the same through ``spark-submit``."""

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from navmill.errors import InputError
from navmill.operators import prices, profiling, schemes
from navmill.plans import (
    dashboard_job,
    evidence,
    inspection,
    logo_job,
    rebuild,
    refresh,
    report,
    validation,
)
from navmill.plans.price_store import PriceStore
from navmill.queries.catalog import QUERIES
from navmill.runtime import build_session, materialize
from navmill.sources import logo_files, raw, schemas
from navmill.sources.warehouse import Warehouse
from navmill.streaming.base import StreamJob
from navmill.streaming.break_alerts import BreakAlerts
from navmill.streaming.feed_jobs import FeedHealth, FeedIngest, LatestNavs
from navmill.streaming.price_jobs import MonthlyReturns, RiskMonitor

_ALL_SCHEME_STREAM_JOBS = {"latest-navs": LatestNavs, "feed-health": FeedHealth}
_UNIVERSE_STREAM_JOBS = {
    "break-alerts": BreakAlerts,
    "monthly-returns": MonthlyReturns,
    "risk-monitor": RiskMonitor,
}

_OPTIONS = {
    "--navs": "raw price file or folder (Parquet)",
    "--schemes": "raw scheme file or folder (CSV, or Parquet if named *.parquet)",
    "--warehouse": "folder of the rebuilt tables",
    "--blocklist": "hand-kept list of schemes to hide (Parquet)",
    "--mapping": "list of fund houses (CSV)",
    "--result": "result of the logo job (CSV); an earlier one is resumed",
    "--pages": "stored home pages (Parquet)",
    "--responses": "stored image responses (Parquet)",
    "--feed": "price messages (Parquet)",
    "--store": "folder for the job's own tables; the same folder continues an earlier run",
    "--source": "folder in which Parquet files arrive",
    "--data": "folder of the delivered tables, each as <name>.parquet",
    "--output": "new folder for the whole result (Parquet); without it, the first rows are shown",
}


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every table and export from the two raw files."""
    counts = rebuild.full_rebuild(
        spark, args.navs, args.schemes, args.warehouse, args.as_of, args.start_at
    )
    report.show({"Stored tables": counts})


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the two raw files before loading them."""
    master = schemes.typed_schemes(raw.read_raw_schemes(spark, args.schemes))
    report.show(
        {
            "Price file profile": inspection.inspect_nav_file(spark, args.navs),
            "Scheme file profile": inspection.inspect_scheme_file(spark, args.schemes),
            "Scheme labels": profiling.count_scheme_values(master).orderBy(
                "column_name", "value"
            ),
            "Largest fund houses": profiling.get_top_amcs_by_count(master),
            "Eligible schemes": profiling.count_eligible_by_category(master),
        }
    )


def _investigate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the evidence behind implausible returns, and preview it."""
    warehouse = Warehouse(spark, args.warehouse)
    output = Warehouse(spark, args.output or warehouse.path("evidence"))
    suspects = evidence.investigate_nav_breaks(
        warehouse, output, args.as_of, args.codes, args.worst, args.rows
    )
    evidence.export_break_evidence(warehouse, output, args.codes)
    sections = {
        "Suspect schemes": suspects,
        "Coverage": inspection.check_coverage(warehouse),
    }
    report.show(sections, args.rows)
    report.print_finding(f"The whole evidence is in {output.root}")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data checks on the stored tables, without the raw files."""
    results = validation.validate_exports(Warehouse(spark, args.warehouse), args.checks)
    report.show({"Checks": results})


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard's tables, and audit the list of hidden schemes."""
    warehouse = Warehouse(spark, args.warehouse)
    blocklist = raw.read_parquet_with_schema(
        spark, args.blocklist, schemas.SCHEME_BLOCKLIST
    )
    logos = logo_files.load_logo_mapping(spark, args.logos) if args.logos else None
    dashboard_job.publish_dashboard(warehouse, blocklist, logos)
    audit = inspection.audit_exclusions(warehouse, blocklist)
    report.show({"Broken schemes that the list misses": audit.filter("missed_by_list")})


def _logos(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find and verify a logo for every fund house."""
    pages = raw.read_parquet_with_schema(spark, args.pages, schemas.AMC_PAGES)
    responses = raw.read_parquet_with_schema(
        spark, args.responses, schemas.IMAGE_RESPONSES
    )
    logo_job.resolve_amc_logos(spark, args.mapping, args.result, pages, responses)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge price messages into the stored prices and bring the fund metrics up to date."""
    navs, universe = Warehouse(spark, args.warehouse).require(
        "nav_master", "fund_universe"
    )
    store = PriceStore(spark, args.store)
    store.create_if_absent(prices.daily_navs(navs, counted=False))
    store.merge(raw.read_parquet_with_schema(spark, args.feed, schemas.NAV_FEED))
    metrics = refresh.refresh_fund_metrics(store, universe)
    report.show({"Fund metrics": profiling.count_schemes_by(metrics, "refreshed")})


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job == "ingest":
        return FeedIngest(spark, args.store)
    if not args.warehouse:
        raise InputError(f"The {args.job} stream needs --warehouse")
    warehouse = Warehouse(spark, args.warehouse)
    # A stream works on its own copy of the schemes, so that a rebuild cannot pull them away.
    if args.job in _ALL_SCHEME_STREAM_JOBS:
        known = materialize(
            schemes.build_scheme_dimension(warehouse.read("scheme_master"))
        )
        return _ALL_SCHEME_STREAM_JOBS[args.job](spark, args.store, known)
    job = _UNIVERSE_STREAM_JOBS[args.job](
        spark, args.store, warehouse.read("fund_universe")
    )
    if isinstance(job, BreakAlerts):
        job.load_history(warehouse.read("nav_master"))
    return job


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current while files arrive."""
    job = _build_stream_job(spark, args)
    job.start(args.source, args.every, args.files_per_batch).awaitTermination()
    report.show({args.job: job.result()})


def _show_or_save(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        report.show({"Result": result})


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the delivered tables."""
    _show_or_save(QUERIES[args.name](spark, args.data), args.output)


def _format_query_list() -> str:
    lines = (f"  {name:27}{query.__doc__}" for name, query in QUERIES.items())
    return "\n".join(["queries:", *lines])


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the rebuilt tables."""
    Warehouse(spark, args.warehouse).create_views()
    _show_or_save(spark.sql(args.statement), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(
        prog="navmill", description="Mutual-fund analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in required:
            sub.add_argument(option, required=True, help=_OPTIONS[option])
        return sub

    day = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    sub = command(_rebuild, "--navs", "--schemes", "--warehouse")
    sub.add_argument(
        "--as-of", help="day on which ages are taken (default: today)", **day
    )
    sub.add_argument("--start-at", choices=rebuild.STAGES, default=rebuild.STAGES[0])

    command(_inspect, "--navs", "--schemes")

    sub = command(_investigate, "--warehouse")
    sub.add_argument(
        "--as-of", help="last day of the price history (default: as stored)", **day
    )
    sub.add_argument(
        "--codes", type=int, nargs="+", default=(), help="schemes to examine"
    )
    sub.add_argument(
        "--worst", type=int, default=evidence.WORST_SCHEME_COUNT, help="else, how many"
    )
    sub.add_argument(
        "--rows", type=int, default=report.PREVIEW_ROWS, help="rows shown per table"
    )
    sub.add_argument(
        "--output", help="folder for the evidence (default: <warehouse>/evidence)"
    )

    sub = command(_validate, "--warehouse")
    sub.add_argument(
        "--checks", nargs="+", choices=validation.CHECKS, help="default: all"
    )

    sub = command(_dashboard, "--warehouse", "--blocklist")
    sub.add_argument("--logos", help="result of the logo job, for the fund-house page")

    command(_logos, "--mapping", "--result", "--pages", "--responses")
    command(_refresh, "--warehouse", "--feed", "--store")

    sub = command(_stream, "--source", "--store")
    sub.add_argument(
        "job", choices=["ingest", *_ALL_SCHEME_STREAM_JOBS, *_UNIVERSE_STREAM_JOBS]
    )
    sub.add_argument("--warehouse", help=_OPTIONS["--warehouse"])
    sub.add_argument(
        "--every", help="poll interval, as '1 minute' (default: stop when caught up)"
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = command(_query, "--data")
    sub.formatter_class, sub.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    sub.add_argument("--output", help=_OPTIONS["--output"])

    sub = command(_sql, "--warehouse")
    sub.add_argument("statement")
    sub.add_argument("--output", help=_OPTIONS["--output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 2 if the input is refused."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except InputError as error:
        print(f"navmill: {error}", file=sys.stderr)
        return 2
    return 0
