"""Per-language reference distributions of character classes and common words in typical prose."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    split,
)

from navmill.llm.columns import let, text_or_empty

# Character classes used as histogram bins. An extra bin counts all other characters as symbols.
CHARACTER_CLASSES = {
    "lower case and uncased letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "white space": r"[\s\p{Z}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "punctuation": r"[.,;:?!¿¡'\x22()\p{Pd}\p{Pi}\p{Pf}。，、]+",
    "digits": r"\p{N}+",
}

# Approximate relative frequencies of those classes, then symbols, in alphabetic prose.
PROSE_CHARACTERS = (0.78, 0.16, 0.025, 0.028, 0.005, 0.002)

# The most common words in each language, in descending order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans à par sur au pas",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "it": "di e il la che in a per un è del non una i le si con della da al",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er ook als om",
}
# By Zipf's law, the word of rank r has a relative frequency of about this constant / (r + 0.5).
_ZIPF_CONSTANT = 0.095


class LanguageReference(NamedTuple):
    """Expected relative frequencies of the character classes and the common ``words``.

    ``word_shares`` ends with two extra entries: all other words, and tokens with no letters.
    """

    lang: str | None
    character_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def _build_reference(
    lang: str | None,
    char_freqs: Sequence[float],
    word_freqs: dict[str, float],
    non_alpha_freq: float = 0.01,
) -> LanguageReference:
    other_freq = max(1 - sum(word_freqs.values()) - non_alpha_freq, 0.0)
    return LanguageReference(
        lang,
        char_freqs,
        [*word_freqs],
        [*word_freqs.values(), other_freq, non_alpha_freq],
    )


# Used for languages without their own reference. Its common-word list is empty.
FALLBACK_REFERENCE = _build_reference(None, PROSE_CHARACTERS, {})

STANDARD_REFERENCES = tuple(
    _build_reference(
        lang,
        PROSE_CHARACTERS,
        {
            word: _ZIPF_CONSTANT / (rank + 0.5)
            for rank, word in enumerate(words.split(), 1)
        },
    )
    for lang, words in COMMON_WORDS.items()
)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def character_counts(
    text: Column, patterns: Sequence[str] = (*CHARACTER_CLASSES.values(),)
) -> Column:
    """Count the characters in each class, then the remainder. The first matching class applies."""
    if not patterns:
        return array(length(text))
    return let(
        regexp_replace(text, patterns[0], ""),
        lambda remaining: concat(
            array(length(text) - length(remaining)),
            character_counts(remaining, patterns[1:]),
        ),
    )


def count_non_alpha_words(text: Column) -> Column:
    """Count the words that contain no letters."""
    return regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)"))


def fit_references(
    docs: DataFrame, max_words: int = 20, max_languages: int = 200
) -> list[LanguageReference]:
    """Fit references for the ``max_languages`` most frequent ``lang`` values, using all their texts.

    The input should be mostly high-quality text. Documents are weighted equally so that long ones
    do not dominate. Rows with a null language or no words are ignored.
    """
    tokenized_df = docs.filter(
        col("lang").isNotNull() & text_or_empty().rlike(r"\S")
    ).select(
        "lang",
        text_or_empty().alias("text"),
        explode(array(split_words(text_or_empty()))).alias("words"),
    )
    counts_df = tokenized_df.select(
        "*", explode(array(character_counts(col("text")))).alias("counts")
    )
    char_freq_cols = [
        avg(col("counts")[i] / length("text")) for i in range(len(PROSE_CHARACTERS))
    ]
    language_stats = (
        counts_df.groupBy("lang")
        .agg(
            array(*char_freq_cols).alias("characters"),
            avg(count_non_alpha_words(col("text")) / size("words")).alias("letterless"),
            count("*").alias("documents"),
        )
        .orderBy(desc("documents"), "lang")
        .take(max_languages)
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("weight"), "word")
    top_words = (
        tokenized_df.filter(col("lang").isin([stats.lang for stats in language_stats]))
        .select(
            "lang", (1 / size("words")).alias("weight"), explode("words").alias("word")
        )
        .filter(col("word").rlike(r"\p{L}"))
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_words)
        .orderBy("rank")
        .collect()
    )
    return [
        _build_reference(
            lang,
            char_freqs,
            {row.word: row.weight / doc_count for row in top_words if row.lang == lang},
            non_alpha_freq,
        )
        for lang, char_freqs, non_alpha_freq, doc_count in language_stats
    ]
