"""Document quality scoring with a calibrated kernel model over text statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate a Gaussian kernel, reducing the model to a fixed-size ridge regression. Each partition
computes partial sums of the normal equations, so every labelled row is used. Isotonic regression
then calibrates ridge scores into probabilities. To avoid label leakage, it is fitted on
leave-one-out scores, which ridge regression provides in closed form.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    struct,
    width_bucket,
)

from navmill.llm.arrays import list_array
from navmill.llm.columns import binary_labels, text_or_empty, with_struct_fields
from navmill.llm.text_statistics import STATISTICS, text_statistics
from navmill.operators.joins import join_lookup
from navmill.runtime import materialize

FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.05
QUALITY_THRESHOLD = 0.7

# Floor the scale so a statistic with low training variance does not make other texts outliers.
_MIN_FEATURE_SCALE = 0.05
_CALIBRATION_BINS = 1000


@dataclass(frozen=True)
class FourierMap:
    """Features whose dot product approximates a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, features: int, seed: int
    ) -> "FourierMap":
        """Sample a random feature map for the kernel exp(-|(x - y) / scale|^2 / 2)."""
        directions = np.random.default_rng(seed).normal(
            size=(len(centre), features // 2)
        )
        return cls(centre, directions / scale[:, None])

    @property
    def size(self) -> int:
        """The number of features, including the constant intercept term."""
        return 2 * self.frequencies.shape[1] + 1

    def features(self, statistics: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per non-empty list of statistics."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        phases = (values - self.centre) @ self.frequencies
        sinusoids = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(sinusoids), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration from ``ridge_scores`` to ``probabilities``."""

    fourier: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text is high quality, or 0 if it has no words."""

        def predict_proba(statistics: pa.Array) -> pa.Array:
            ridge_scores = self.fourier.features(statistics) @ self.weights
            scores = np.zeros(len(statistics))
            has_words = statistics.value_lengths().to_numpy() > 0
            scores[has_words] = np.interp(
                ridge_scores, self.ridge_scores, self.probabilities
            )
            return pa.array(scores)

        return arrow_udf(predict_proba, "double")(text_statistics(text))


def fit_isotonic_curve(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to (score, positive rate, row count) bins and return its knots.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, positive_rate, count in sorted(bins):
        min_score = score
        while pools and pools[-1][2] >= positive_rate:
            min_score, _, prev_rate, prev_count = pools.pop()
            positive_rate = (positive_rate * count + prev_rate * prev_count) / (
                count + prev_count
            )
            count += prev_count
        pools.append((min_score, score, positive_rate, count))
    table = np.array(pools)
    return table[:, :2].ravel(), table[:, 2].repeat(2)


def _fit_fourier_map(examples: DataFrame, features: int, seed: int) -> FourierMap:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.select(
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(
            *(
                greatest(stddev_pop(column), lit(_MIN_FEATURE_SCALE))
                for column in columns
            )
        ),
    ).first()
    mean, stddev = np.array(moments)
    # Scale so that two typical documents are one kernel bandwidth apart.
    return FourierMap.draw(mean, stddev * np.sqrt(2 * len(stddev)), features, seed)


def _normal_equations(
    examples: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y per partition, then sum them element-wise across partitions."""
    size = fourier.size

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            features = fourier.features(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        if sums.any():
            cells = list_array(sums.ravel(), np.full(size, size + 1))
            yield pa.record_batch({"row": np.arange(size), "cells": cells})

    cells = (
        examples.mapInArrow(compute_partial_sums, "row long, cells array<double>")
        .repartition("row")
        .select("row", posexplode("cells").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((size, size + 1))
    sums[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
        "value"
    ].to_numpy()
    return sums[:, :-1], sums[:, -1]


def _calibration_bins(
    examples: DataFrame,
    fourier: FourierMap,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = fourier.features(statistics)
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        return pa.array(
            (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    score = arrow_udf(predict_leave_one_out, "double")("statistics", "label")
    bins = (
        examples.select("label", score.alias("score"))
        .groupBy(
            width_bucket("score", lit(0.0), lit(1.0), _CALIBRATION_BINS).alias("bin")
        )
        .agg(avg("score"), avg("label"), F.count("*"))
    )
    return [tuple(row) for row in bins.drop("bin").collect()]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: int = FOURIER_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents labelled good (1) or bad (0) in ``labels``, joined on ``doc_id``.

    Features come from the text only. Null labels, null ids, ids with conflicting labels and texts
    without words are ignored. Labels are deduplicated, but duplicate documents count once per
    occurrence. With a single class, every text gets that label as its score; with no labels, every
    text scores 1.
    """
    doc_stats = docs.select(
        "doc_id", text_statistics(text_or_empty()).alias("statistics")
    )
    examples = materialize(
        join_lookup(doc_stats, binary_labels(labels, label_col), ["doc_id"])
    )
    examples = examples.filter(F.size("statistics") > 0).select("statistics", "label")
    fourier = _fit_fourier_map(examples, features, seed)
    gram, moments = _normal_equations(examples, fourier)
    # Avoid inv(): the threaded LU decomposition in some OpenBLAS builds hangs after a fork.
    gram_inverse = np.linalg.pinv(
        gram + ridge_penalty * np.eye(fourier.size), hermitian=True
    )
    weights = gram_inverse @ moments
    bins = _calibration_bins(examples, fourier, weights, gram_inverse)
    return QualityModel(
        fourier, weights, *fit_isotonic_curve(bins or [(0.0, 1.0, 1.0)])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Null texts and texts without words score 0. Texts are not truncated. Rows are scored
    independently without a shuffle, so duplicate rows get the same score and empty input produces
    empty output.
    """
    score = model.score(text_or_empty())
    predicted = (score >= threshold).cast("int")
    return with_struct_fields(
        docs, struct(score.alias("score"), predicted.alias("predicted"))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged."""
    return docs.filter(model.score(text_or_empty()) >= threshold)
