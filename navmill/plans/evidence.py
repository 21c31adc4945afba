"""Jobs that persist evidence for large NAV moves. Console output is only a preview."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from navmill.operators import leaderboards, moves
from navmill.operators.prices import filter_to_schemes
from navmill.plans import report
from navmill.runtime import materialize
from navmill.sources.warehouse import Warehouse

WORST_SCHEME_COUNT = 4


def _get_latest_nav_date(performance: DataFrame) -> dt.date:
    return performance.agg(F.max("latest_nav_date")).first()[0] or dt.date.today()


def investigate_nav_breaks(
    warehouse: Warehouse,
    output: Warehouse,
    as_of: dt.date | None = None,
    codes: Sequence[int] = (),
    top_n: int = WORST_SCHEME_COUNT,
    preview_rows: int = report.PREVIEW_ROWS,
) -> DataFrame:
    """Return the schemes with the largest suspect moves and write the evidence to ``output``.

    Move details cover the schemes in ``codes``, or the ``top_n`` suspect schemes if it is empty.
    ``as_of`` is the end date of the history and defaults to the latest NAV date in the data.
    """
    returns, performance = warehouse.require("fund_daily_returns", "fund_performance")
    suspect_schemes = output.write(
        "suspect_schemes", moves.summarize_suspect_moves(returns)
    )
    if codes:
        selected_returns = returns.filter(col("scheme_code").isin(*codes))
    else:
        selected_returns = filter_to_schemes(
            returns, materialize(moves.summarize_suspect_moves(returns, k=top_n))
        )
    periods = moves.get_five_year_review_periods(
        as_of or _get_latest_nav_date(performance)
    )
    top_funds, top_performer_navs, large_moves, move_context = output.write_all(
        top_funds_5y=leaderboards.get_top_funds_5y(performance),
        top_performer_navs=moves.top_performer_navs(returns, performance, periods),
        suspect_moves=moves.filter_large_moves(selected_returns),
        suspect_move_context=moves.break_context(selected_returns),
    )
    sections = {
        "Highest five-year CAGRs": top_funds.orderBy("position"),
        "Prices of the top performer": top_performer_navs.orderBy("nav_date"),
        "Large moves": large_moves.orderBy("scheme_code", "nav_date"),
        "Prices around them": move_context.orderBy(
            "scheme_code", "move_date", "nav_date"
        ),
    }
    report.show(sections, preview_rows)
    return suspect_schemes


def export_break_evidence(
    warehouse: Warehouse, output: Warehouse, codes: Sequence[int] = ()
) -> DataFrame:
    """Write ``break_evidence`` and ``break_context`` to ``output`` and return ``break_evidence``.

    The tables contain every large move and its surrounding prices for the schemes in ``codes``
    (all schemes by default). Each move is compared with all of the scheme's peers, including those
    not in ``codes``.
    """
    returns, universe = warehouse.require("fund_daily_returns", "fund_universe")
    selected_returns = (
        returns.filter(col("scheme_code").isin(*codes)) if codes else returns
    )
    affected_schemes = materialize(
        moves.filter_large_moves(selected_returns).select("scheme_code").distinct()
    )
    affected_returns = filter_to_schemes(selected_returns, affected_schemes)
    classified_moves = materialize(moves.classify_moves(affected_returns))
    evidence, _ = output.write_all(
        break_evidence=moves.with_peer_moves(classified_moves, returns, universe),
        break_context=moves.break_context(affected_returns),
    )
    return evidence
