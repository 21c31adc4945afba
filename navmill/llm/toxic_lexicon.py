"""Learn new insult stems and reweight the built-in insults from labelled documents."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    log,
    lower,
    sequence,
    split,
    when,
)

from navmill.llm.toxic_grammar import INSULT, LEXICON, LearnedInsults

STEM_LENGTH_RANGE = (3, 9)
MAX_STEMS = 500

_CANDIDATES_PER_STEM = 4
# Minimum fraction of a stem's occurrences that must be in toxic documents.
_MIN_PRECISION = 0.7
_MIN_GAIN = 1.5
# Pseudocount of toxic documents added to each built-in insult.
_PRIOR_COUNT = 2


def _with_stems(words: DataFrame) -> DataFrame:
    min_length, max_length = STEM_LENGTH_RANGE
    lengths = sequence(lit(min_length), least(length("word"), lit(max_length)))
    return (
        words.where(length("word") >= min_length)
        .withColumn("letters", explode(lengths))
        .withColumn("stem", left("word", "letters"))
    )


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a stem's observed toxic rate against the base rate."""
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = when(
        clean_count > 0, clean_count * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    return toxic_count * log(toxic_rate / base_rate) + clean_term


def _count_by_label(words: DataFrame, key: Column | str) -> DataFrame:
    return words.groupBy(key).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )


def _find_candidate_stems(
    words: DataFrame, base_rate: float, num_tests: int, limit: int
) -> list[str]:
    """Return the stems significantly associated with toxicity, correcting for multiple testing."""
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    stems = (
        _with_stems(_count_by_label(words, "word"))
        .groupBy("stem")
        .agg(
            toxic_rate.alias("share"),
            _log_likelihood_ratio(toxic_count, clean_count, base_rate).alias(
                "surprise"
            ),
        )
        .where(col("share") > max(base_rate, _MIN_PRECISION))
        .where(col("surprise") > math.log(num_tests))
    )
    return [row.stem for row in stems.orderBy(desc("surprise"), "stem").take(limit)]


def _greedy_set_cover(
    occurrences: dict[str, tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    limit: int,
) -> list[str]:
    """Greedily select the stems that best cover toxic documents missed by earlier selections.

    A word that only co-occurs with an insult has too little marginal gain to be selected. The
    empty-string key holds the built-in insults. Ties go to the longest stem.
    """
    coverage = np.zeros(len(signed_labels))
    selected = []

    def add_coverage(stem: str) -> None:
        example_indices, counts = occurrences.pop(stem)
        coverage[example_indices] += counts

    def marginal_gain(stem: str) -> float:
        example_indices, counts = occurrences[stem]
        return float(
            signed_labels[example_indices]
            @ np.log1p(counts / (1 + coverage[example_indices]))
        )

    if "" in occurrences:
        add_coverage("")
    while occurrences and len(selected) < limit:
        best_gain, _, stem = max(
            (round(marginal_gain(stem), 9), len(stem), stem) for stem in occurrences
        )
        if best_gain < _MIN_GAIN:
            break
        add_coverage(stem)
        selected.append(stem)
        for other in list(occurrences):
            if other.startswith(stem) or stem.startswith(other):
                del occurrences[other]
    return selected


def _learn_stems(
    words: DataFrame, candidates: list[str], limit: int
) -> dict[str, float]:
    """Select stems and weight each by the fraction of its occurrences in toxic documents."""
    is_known = col("is_known")
    if not candidates:
        return {}
    prefixes = sorted({stem[: STEM_LENGTH_RANGE[0]] for stem in candidates})
    candidate_words = words.where(
        is_known | left("word", lit(STEM_LENGTH_RANGE[0])).isin(prefixes)
    )
    stem = when(~is_known, col("stem")).when(col("letters") == STEM_LENGTH_RANGE[0], "")
    stem_counts = (
        _with_stems(candidate_words)
        .withColumn("stem", stem)
        .where(col("stem").isin(["", *candidates]))
        .groupBy("stem", "example", "label")
        .agg(count("*").alias("words"))
        .toArrow()
        .to_pandas()
    )
    _, first_indices, stem_counts["example"] = np.unique(
        stem_counts["example"], return_index=True, return_inverse=True
    )
    by_stem = {
        stem: rows
        for stem, rows in stem_counts.groupby("stem")
        if rows["label"].sum() > 1 or not stem
    }
    occurrences = {
        stem: (rows["example"].to_numpy(), rows["words"].to_numpy())
        for stem, rows in by_stem.items()
    }
    selected = _greedy_set_cover(
        occurrences, 2 * stem_counts["label"].to_numpy()[first_indices] - 1, limit
    )
    return {
        stem: float(np.average(by_stem[stem]["label"], weights=by_stem[stem]["words"]))
        for stem in selected
    }


def learn_insults(examples: DataFrame, limit: int = MAX_STEMS) -> LearnedInsults:
    """Learn built-in insult weights and up to ``limit`` stems found in two or more toxic texts.

    A built-in insult has weight 1 if it occurs only in toxic documents, and 0 if it is no more
    predictive than other words. ``examples`` needs the columns ``example`` (a key), ``label`` and
    ``text``. Its size must be bounded because candidate occurrences are collected to the driver.
    """
    distinct_words = array_distinct(split(lower("text"), r"\P{L}+"))
    words = examples.select("example", "label", explode(distinct_words).alias("word"))
    words = words.withColumn("is_known", col("word").isin(LEXICON[INSULT].split()))
    known_word = when(col("is_known"), col("word"))
    counts = {
        word: (toxic, clean)
        for word, toxic, clean in _count_by_label(words, known_word).collect()
    }
    toxic_total, clean_total = counts.pop(None, (0, 0))
    if not (toxic_total and clean_total):
        return LearnedInsults()
    base_rate = toxic_total / (toxic_total + clean_total)
    weights = {
        word: max(1 - clean / (toxic + clean + _PRIOR_COUNT) / (1 - base_rate), 0.0)
        for word, (toxic, clean) in counts.items()
    }
    unknown_words = words.where("NOT is_known")
    candidates = _find_candidate_stems(
        unknown_words, base_rate, toxic_total, limit * _CANDIDATES_PER_STEM
    )
    return LearnedInsults(weights, _learn_stems(words, candidates, limit))
