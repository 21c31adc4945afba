"""Filter out documents whose character or word distributions differ from natural-language prose.

All rules are row-level built-in expressions, so the corpus is scanned once with no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_insert,
    array_intersect,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from navmill.llm.columns import typed_literal, let, text_or_empty, with_struct_fields
from navmill.llm.language_references import (
    FALLBACK_REFERENCE,
    STANDARD_REFERENCES,
    LanguageReference,
    character_counts,
    count_non_alpha_words,
    split_words,
)

_REFERENCE_SCHEMA = (
    "struct<lang: string, character_shares: array<double>,"
    " words: array<string>, word_shares: array<double>>"
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. The distance limits (0 to 1) are relaxed for short texts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.35


def jensen_shannon_distance(counts: Column, probs: Column) -> Column:
    """Return a histogram's distance from ``probs``: 0 (identical) to 1, or null if it is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(total: Column) -> Column:
        terms = zip_with(
            counts, probs, lambda n, q: kl_term(n / total, q) + kl_term(q, n / total)
        )
        divergence = aggregate(terms, lit(0.0), lambda acc, x: acc + x) / 2
        return when(total > 0, sqrt(greatest(divergence, lit(0.0))))

    return let(_array_sum(counts), compute_distance)


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda acc, x: acc + x)


def _is_within_limit(
    distance: Column, limit: float, n_bins: Column, sample_size: Column
) -> Column:
    """Check ``distance`` against ``limit``, allowing for twice the expected sampling bias."""
    sampling_bias = try_divide(n_bins - 1, 8 * math.log(2) * sample_size)
    return distance * distance <= limit * limit + 2 * sampling_bias


def _is_word_distance_within_limit(
    distance: Column, limit: float, counts: Column, n_words: Column
) -> Column:
    """Like :func:`_is_within_limit`, but with no sampling allowance if no common word occurs."""
    common_word_counts = F.slice(counts, 1, size(counts) - 2)
    return when(array_max(common_word_counts) == 0, distance <= limit).otherwise(
        _is_within_limit(distance, limit, size(counts), n_words)
    )


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def key_at(i: Column) -> Column:
            return key(get(sorted_values, i))

        return F.filter(
            sorted_values, lambda x, i: key(x).isin(key_at(i - 1), key_at(i + 1))
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is first packed into a long, with its
    hash in the high bits and its position in the low bits. Only trigrams with matching hashes are
    then compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos + i] for i in range(_REPEAT_WINDOW)]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return struct(concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at"))

    packed_trigrams = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW),
        lambda pos: shiftleft(xxhash64(*trigram_at(pos)), 31) + pos,
    )
    candidates = _keep_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, 31)
    )
    duplicates = _keep_duplicates(
        transform(candidates, unpack_trigram), lambda x: x["words"]
    )
    positions = transform(
        duplicates["at"], lambda pos: array(*(pos + i for i in range(_REPEAT_WINDOW)))
    )
    n_repeated = size(array_distinct(flatten(positions)))
    return when(size(words) > _REPEAT_WINDOW, n_repeated).otherwise(0)


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _select_reference(
    lang: Column, common_words: Column, references: Sequence[LanguageReference]
) -> Column:
    """Select the reference matching the most words, or the fallback if ``lang`` is unsupported."""
    candidates = typed_literal(
        [reference._asdict() for reference in references], f"array<{_REFERENCE_SCHEMA}>"
    )
    match_scores = transform(
        candidates,
        lambda reference, i: struct(
            size(array_intersect(common_words, reference["words"])),
            reference["lang"].eqNullSafe(lang),
            (-i).alias("precedence"),
        ),
    )
    is_supported = coalesce(
        array_contains(candidates["lang"], lang), lit(bool(references))
    )
    best_match = candidates[-array_max(match_scores)["precedence"]]
    return when(is_supported, best_match).otherwise(
        typed_literal(FALLBACK_REFERENCE._asdict(), _REFERENCE_SCHEMA)
    )


def _compute_metrics(
    text: Column, words: Column, lang: Column, references: Sequence[LanguageReference]
) -> Column:
    vocabulary = sorted({word for reference in references for word in reference.words})

    def build_word_histogram(common_words: Column, reference: Column) -> Column:
        def insert_other_bin(counts: Column) -> Column:
            return array_insert(counts, -2, size(words) - _array_sum(counts))

        reference_word_counts = transform(
            reference["words"],
            lambda word: size(common_words) - size(array_remove(common_words, word)),
        )
        return let(
            array_append(reference_word_counts, count_non_alpha_words(text)),
            insert_other_bin,
        )

    def build_metrics(common_words: Column, reference: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            reference.alias("reference"),
            character_counts(text).alias("characters"),
            build_word_histogram(common_words, reference).alias("words"),
        )

    return let(
        F.filter(words, lambda word: word.isin(vocabulary)),
        lambda common_words: let(
            _select_reference(lang, common_words, references),
            lambda reference: build_metrics(common_words, reference),
        ),
    )


def _evaluate_rules(metrics: Column, limits: QualityThresholds) -> Column:
    n_words = metrics["n_words"]
    reference = metrics["reference"]
    char_counts = metrics["characters"]
    word_counts = metrics["words"]
    base_failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )

    def build_result(distances: Column) -> Column:
        is_prose = _is_within_limit(
            distances[0], limits.max_character_distance, size(char_counts), n_words
        ) & _is_word_distance_within_limit(
            distances[1], limits.max_word_distance, word_counts, n_words
        )
        return struct(
            *(metrics[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            coalesce(~base_failed & is_prose, lit(False)).alias("kept"),
            reference["lang"].alias("reference_lang"),
            distances[0].alias("character_distance"),
            distances[1].alias("word_distance"),
        )

    distances = array(
        jensen_shannon_distance(char_counts, reference["character_shares"]),
        jensen_shannon_distance(word_counts, reference["word_shares"]),
    )
    return let(distances, build_result)


def _assess_documents(
    docs: DataFrame, references: Sequence[LanguageReference], limits: QualityThresholds
) -> Column:
    lang = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    metrics = let(
        text_or_empty(),
        lambda text: let(
            split_words(text),
            lambda words: _compute_metrics(text, words, lang, references),
        ),
    )
    return let(metrics, lambda doc_metrics: _evaluate_rules(doc_metrics, limits))


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference] = STANDARD_REFERENCES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags, replacing existing columns of the same names.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). ``base_failed`` flags a text that is too short or too repetitive for its histograms to
    be meaningful. Any other text is ``kept`` if its ``character_distance`` and ``word_distance``
    from the ``reference_lang`` reference are within the limits. The limits are relaxed for short
    texts, except for the word limit when a text contains none of the common words.

    The reference is selected from the text's words, so a null or incorrect ``lang`` is tolerated;
    ties go to the declared language and then to the first reference. A declared language with no
    reference uses a generic prose fallback. A null or empty text has zero counts and null distances
    and is not kept. Texts are never truncated. Rows are evaluated independently, so duplicate rows
    get the same result and empty input produces empty output.
    """
    return with_struct_fields(docs, _assess_documents(docs, references, limits))


def drop_rule_failures(
    docs: DataFrame,
    references: Sequence[LanguageReference] = STANDARD_REFERENCES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with their columns unchanged."""
    return docs.filter(_assess_documents(docs, references, limits)["kept"])
