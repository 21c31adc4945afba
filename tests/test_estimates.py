"""Tests that sketch-based queries stay within their documented error bounds."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import add_months, col, floor, lit
from pytest import approx

from navmill.operators import market
from navmill.queries import clean, model, sql
from tests import builders as b
from tests.compare import run_sql


def test_approx_quantiles_are_observed_returns_within_rank_error(spark, data_dir):
    query = sql.build_standalone_query(
        "SELECT category_group_clean, year(nav_date), list(daily_return ORDER BY daily_return) "
        "FROM clean_returns JOIN fund_universe USING (scheme_code) "
        "WHERE daily_return IS NOT NULL GROUP BY ALL"
    )
    returns_by_group = {
        (group, year): returns
        for group, year, returns in zip(*run_sql(query, data_dir).to_pydict().values())
    }
    estimates = clean.approx_return_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == set(returns_by_group)
    for row in estimates:
        values = np.array(returns_by_group[row[:2]])
        assert row.observations == len(values)
        for name, probability in market.RETURN_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_monthly_coverage_skips_rows_without_a_scheme_or_date(spark, awkward_dir):
    daily_navs = run_sql(sql.statement("daily_navs"), awkward_dir).to_pylist()
    row_counts = Counter()
    for row in daily_navs:
        row_counts[row["nav_date"].replace(day=1), row["scheme_code"]] += row[
            "source_rows"
        ]
    expected = [
        (
            month,
            sum(
                count
                for (nav_month, _), count in row_counts.items()
                if nav_month == month
            ),
            approx(sum(nav_month == month for nav_month, _ in row_counts), abs=2),
            approx(
                len({code for nav_month, code in row_counts if nav_month <= month}),
                abs=2,
            ),
        )
        for month in sorted({month for month, _ in row_counts})
    ]
    assert (
        b.collect_sorted_tuples(model.approx_monthly_coverage(spark, awkward_dir))
        == expected
    )


def test_monthly_coverage_is_within_tolerance_at_high_cardinality(spark):
    month_offset = floor(col("id") / 60_000).cast("int")
    navs_df = spark.range(180_000).select(
        (col("id") - month_offset * 30_000 + 2**40).alias("scheme_code"),
        add_months(lit(b.START), month_offset).alias("nav_date"),
    )
    assert [
        row[1:]
        for row in b.collect_sorted_tuples(market.approx_monthly_coverage(navs_df))
    ] == [
        (60_000, approx(60_000, rel=0.05), approx(cumulative_count, rel=0.05))
        for cumulative_count in (60_000, 90_000, 120_000)
    ]
