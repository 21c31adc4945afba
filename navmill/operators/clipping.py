"""Measure how much outlier returns contribute to a scheme's volatility, using sigma clipping."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, stddev_samp

from navmill.functions.finance import annualize
from navmill.operators.returns import filter_non_null_returns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIPPED_SCHEMA = (
    "scheme_code bigint, return_observations bigint, deviation double, "
    "kept_observations bigint, rounds bigint, kept_deviation double"
)


def _sigma_clip(returns: np.ndarray, sigmas: float) -> tuple[int, int, float | None]:
    """Return the inlier count, the number of rounds that removed outliers and the inlier stddev."""
    inliers, rounds = np.sort(returns), 0
    while len(inliers) > 1 and inliers[0] != inliers[-1]:
        stddev = inliers.std(ddof=1)
        is_inlier = np.abs(inliers - inliers.mean()) <= sigmas * stddev
        if is_inlier.all():
            return len(inliers), rounds, stddev
        inliers, rounds = inliers[is_inlier], rounds + 1
    return len(inliers), rounds, 0.0 if len(inliers) > 1 else None


def _sigma_clip_batches(
    batches: Iterator[pa.RecordBatch], sigmas: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clip_stats = [
            _sigma_clip(series.values.to_numpy(), sigmas) for series in batch["returns"]
        ]
        inlier_counts, rounds, stddevs = zip(*clip_stats)
        yield (
            batch.drop_columns(["returns"])
            .append_column("kept_observations", pa.array(inlier_counts, pa.int64()))
            .append_column("rounds", pa.array(rounds, pa.int64()))
            .append_column("kept_deviation", pa.array(stddevs, pa.float64()))
        )


def compute_clipped_volatility(returns: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Compute each scheme's volatility before and after sigma clipping.

    Daily returns more than ``sigmas`` standard deviations from the mean are removed iteratively
    until convergence. A scheme has at most one return per day, so its series fits in one array and
    the loop runs within a task. Running a Spark job per iteration would rescan every scheme until
    the slowest one converged.
    """
    series = (
        filter_non_null_returns(returns)
        .groupBy("scheme_code")
        .agg(
            count("*").alias("return_observations"),
            stddev_samp("daily_return").alias("deviation"),
            collect_list("daily_return").alias("returns"),
        )
    )
    return series.mapInArrow(
        partial(_sigma_clip_batches, sigmas=sigmas), _CLIPPED_SCHEMA
    ).select(
        "scheme_code",
        "return_observations",
        "kept_observations",
        "rounds",
        annualize(col("deviation")).alias("annualized_volatility"),
        annualize(col("kept_deviation")).alias("clipped_volatility"),
    )
