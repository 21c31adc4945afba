"""Restartable full rebuild of every table and export from the raw NAV and scheme files."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from navmill.errors import InputError
from navmill.plans import report, stages
from navmill.sources.warehouse import Warehouse

STAGES = (
    "model",
    "universe",
    "returns",
    "breaks",
    "clean",
    "investor",
    "age_tier",
    "nesting",
)
TABLES = (
    "nav_master",
    "scheme_master",
    "fund_universe",
    "fund_daily_returns",
    "nav_discontinuities",
    "excluded_schemes",
    *stages.CLEAN_TABLES,
    *stages.INVESTOR_TABLES,
)


def full_rebuild(
    spark: SparkSession,
    nav_path: str,
    scheme_path: str,
    output_dir: str,
    as_of: dt.date | None = None,
    start_at: str = STAGES[0],
) -> DataFrame:
    """Run the stages, writing to ``output_dir``, and return row counts for :data:`TABLES`.

    To resume an interrupted run from the persisted tables, pass the incomplete stage as
    ``start_at``. The result is identical to that of an uninterrupted run.
    """
    if start_at not in STAGES:
        raise InputError(f"Unknown stage '{start_at}'; choose from {', '.join(STAGES)}")
    jobs = {
        "model": partial(
            stages.build_model, nav_path=nav_path, scheme_path=scheme_path
        ),
        "universe": stages.choose_universe,
        "returns": stages.compute_daily_returns,
        "breaks": stages.flag_discontinuities,
        "clean": stages.run_clean_analysis,
        "investor": stages.run_investor_analysis,
        "age_tier": partial(stages.add_fund_age_tier, as_of=as_of),
        "nesting": stages.check_nesting,
    }
    warehouse = Warehouse(spark, output_dir)
    for stage in STAGES[STAGES.index(start_at) :]:
        report.print_finding(f"### Stage: {stage}")
        jobs[stage](warehouse)
    return warehouse.row_counts(TABLES)
