"""Score documents for toxicity by matching their clauses against a weighted grammar.

The grammar is defined in :mod:`navmill.llm.toxic_grammar`. Optional labels extend its lexicon and
calibrate how match weights map to scores. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    exp,
    length,
    lit,
    log1p,
    row_number,
    struct,
    xxhash64,
)

from navmill.llm.arrays import list_array, iter_slices
from navmill.llm.columns import binary_labels, text_or_empty, with_struct_fields
from navmill.llm.shingles import min_shingle_hash
from navmill.llm.toxic_grammar import CLAUSE_END, Grammar, LearnedInsults
from navmill.llm.toxic_lexicon import learn_insults
from navmill.runtime import materialize

EXAMPLES_PER_LABEL = 5000
TOXICITY_THRESHOLD = 0.5

# Without labels, reaching a score of 0.5 takes two untargeted insults or one targeted insult.
DEFAULT_COEFFICIENTS = (-4.5, 5.0, 0.0)

# Strength of regularization toward the defaults, and the reference length for match density.
_PRIOR_STRENGTH = 0.2
_DENSITY_CHARACTERS = 1000


def matched_clauses(text: Column, insults: LearnedInsults) -> Column:
    """Return the lowercased clauses that match the grammar, each with its ``weight``."""

    def match_texts(texts: pa.Array, grammar: Grammar) -> pa.Array:
        lowercased = pc.utf8_lower(texts)
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(lowercased, grammar.trigger)
        )
        clause_lists = pc.split_pattern_regex(
            lowercased.take(candidate_indices), CLAUSE_END
        )
        has_trigger = pc.match_substring_regex(clause_lists.flatten(), grammar.trigger)
        clauses = clause_lists.flatten().filter(has_trigger)
        text_indices = candidate_indices.take(
            pc.list_parent_indices(clause_lists).filter(has_trigger)
        )
        weights = np.array(
            [grammar.weigh(clause) for clause in clauses.to_pylist()], float
        )
        weighted_clauses = pa.StructArray.from_arrays(
            [clauses, weights], ["clause", "weight"]
        )
        match_counts = np.bincount(
            text_indices.to_numpy().astype(int)[weights > 0], minlength=len(texts)
        )
        return list_array(weighted_clauses.filter(weights > 0), match_counts)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(insults)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    match_texts(texts[row_slice], grammar)
                    for row_slice in iter_slices(texts, 1 << 23)
                ]
            )

    return arrow_udf(match_batches, "array<struct<clause: string, weight: double>>")(
        text
    )


def _build_features(text: Column, clauses: Column) -> list[Column]:
    """Return the intercept, log total match weight and log length-normalized match weight."""
    total_weight = aggregate(clauses["weight"], lit(0.0), lambda acc, x: acc + x)
    density = total_weight * _DENSITY_CHARACTERS / (length(text) + _DENSITY_CHARACTERS)
    return [lit(1.0), log1p(total_weight), log1p(density)]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` and logistic regression ``coefficients`` for the match weight features."""

    insults: LearnedInsults = LearnedInsults()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_label: int
) -> DataFrame:
    """Sample the texts with the lowest id hashes for each label. Near-duplicates are removed by
    minimum shingle hash so that words in heavily duplicated text are not learned as insults.
    """
    toxic, clean = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_label)
        for label in (1, 0)
    )
    sampled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    sampled = sampled.withColumn(
        "example", xxhash64(min_shingle_hash(col("text")), "label")
    )
    for key in ("doc_id", "example"):
        dedup_window = Window.partitionBy(key).orderBy(xxhash64("text"), "doc_id")
        sampled = sampled.withColumn("copy", row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    return sampled.select("example", "label", "text")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit using damped Newton steps, with a Gaussian prior centered on the default coefficients."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weights * (probabilities - labels))
        gradient += _PRIOR_STRENGTH * (coefficients - prior)
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return coefficients


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> ToxicityModel:
    """Fit a model on up to ``examples_per_label`` documents per class: toxic (1) and clean (0).

    Documents are sampled by a hash of ``doc_id`` and reweighted to the original class proportions.
    Features come only from the text. Null labels, null ids and ids with conflicting labels are
    ignored, and rows are deduplicated. Returns the default model unless both classes are present.
    """
    labels = binary_labels(labels, label_col)
    class_counts = dict(labels.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    examples = materialize(_sample_examples(docs, labels, examples_per_label))
    insults = learn_insults(examples)
    features = _build_features(col("text"), matched_clauses(col("text"), insults))
    rows = np.array(examples.select("label", *features).collect()).reshape(
        -1, len(features) + 1
    )
    class_weights = np.array(
        [max(1, class_counts[label] / examples_per_label) for label in (0, 1)]
    )
    weights = (class_weights / class_weights.min())[rows[:, 0].astype(int)]
    return ToxicityModel(
        insults,
        tuple(_fit_logistic_regression(rows[:, 1:], rows[:, 0], weights).tolist()),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    toxic_score: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= toxic_score``) and the matched ``clauses``.

    Existing columns with these names are replaced. Null or empty text gets no clauses and the
    model's lowest score. Text is never truncated. Rows are scored independently, so duplicates
    get the same score and empty input produces empty output.
    """
    clauses = matched_clauses(text_or_empty(), model.insults)
    terms = zip(model.coefficients, _build_features(text_or_empty(), clauses))
    score = 1 / (1 + exp(-sum(coefficient * feature for coefficient, feature in terms)))
    predicted = (score >= toxic_score).cast("int")
    return with_struct_fields(
        docs,
        struct(
            score.alias("score"), predicted.alias("predicted"), clauses.alias("clauses")
        ),
    )
