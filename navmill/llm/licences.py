"""Detect licences by the digest of their normalized text, using only built-in Spark functions.

Text is normalized following the SPDX matching guidelines, hashed, and joined to the known texts on
the digest. Licences are usually embedded in longer documents, so the same lookup is applied to each
line, each paragraph and each paragraph sequence that starts with a known prefix. A licence is never
inferred from a mention of its name alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from navmill.errors import InputError
from navmill.llm.columns import typed_literal, let, text_or_empty
from navmill.llm.licence_texts import (
    FAMILIES,
    RIGHTS_RESERVED,
    KnownText,
    standard_catalogue,
)

# Limits the size of the broadcast digest table, which uses about 100 bytes per known text.
MAX_KNOWN_TEXTS = 100_000

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "whilst": "while",
}

# Leading indentation, comment markers and bullets.
_LINE_START = r"(?m)^[ \t#*/;%!<>-]*+"
# Require a symbol or year so that lines that merely start with "copyright" are not stripped.
_COPYRIGHT = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|[0-9]{4}|[\[<]y)|©|\(c\)[ \t]*[0-9]{4})"
    r".*?(?=all rights reserved|$)"
)
_LIST_MARKER = r"(?:[0-9]{1,2}\.|\(?[0-9a-z]\))(?=[ \t]+\S)"
_RIGHTS_RESERVED_PHRASE = "allrightsreserved"
# Variants of "licensed under", matched after whitespace is removed.
_GRANT = (
    "^(?:this(?:work|software|program|project|file|code|document|article|content|page|text)is)?"
    "(?:licensed|released|distributed|published|provided|available)under"
    "(?:thetermsof)?(?:the|a(?=creative|cc))?"
)
# Patterns that locate the copyright holder's name in licences with a disclaimer.
_DISCLAIMER = "innoeventshall"
_HOLDER = "|".join(
    f"(?<={before}).{{1,80}}?(?={after})"
    for before, after in [
        ("neitherthenameof", "northenames"),
        ("softwareisprovidedby", "asisandany"),
        (_DISCLAIMER, "beliable"),
    ]
)
_PREFIX_LENGTH = 16


def _normalize_lines(text: Column) -> Column:
    """Normalize to lowercase alphanumerics and newlines, without copyright notices or list markers."""
    text = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of the canonical text.

    "All rights reserved" is stripped as part of the copyright notice unless it is the entire text.
    """

    def hash_canonical_text(text: Column) -> Column:
        without_holder = when(
            text.contains(_DISCLAIMER), regexp_replace(text, _HOLDER, "")
        )
        stripped = replace(without_holder.otherwise(text), lit(_RIGHTS_RESERVED_PHRASE))
        canonical = regexp_replace(stripped, _GRANT, "licensedunder")
        return sha2(
            when(text == _RIGHTS_RESERVED_PHRASE, text).otherwise(canonical), 256
        )

    return let(replace(lines, lit("\n")), hash_canonical_text)


def _split_paragraphs(lines: Column) -> Column:
    return split(lines, "\n\n+")


def _text_prefix(lines: Column) -> Column:
    return left(replace(lines, lit("\n")), lit(_PREFIX_LENGTH))


def _passage_digests(lines: Column, prefixes: list[str], max_paragraphs: int) -> Column:
    """Return the digest of the entire text, followed by the digests of its other passages.

    Passages are lines, paragraphs and runs of up to ``max_paragraphs`` paragraphs that start with
    one of ``prefixes``.
    """

    def append_runs(paragraphs: Column) -> Column:
        def build_runs(paragraph: Column, index: Column) -> Column:
            sizes = when(
                _text_prefix(paragraph).isin(prefixes),
                sequence(lit(1), lit(max_paragraphs)),
            )
            return transform(
                sizes, lambda n: array_join(F.slice(paragraphs, index + 1, n), "")
            )

        return concat(
            paragraphs, flatten(array_compact(transform(paragraphs, build_runs)))
        )

    passages = concat(
        array(lines), let(_split_paragraphs(lines), append_runs), split(lines, "\n")
    )
    return transform(array_distinct(passages), lambda passage: _digest(passage))


def build_known_digests(
    spark: SparkSession, catalogue: Sequence[KnownText]
) -> DataFrame:
    """Build a ``digest``, ``licence``, ``family`` lookup table, keeping the first entry per digest.

    ``opening`` holds the normalized text's prefix and ``paragraphs`` its paragraph count.
    """
    if len(catalogue) > MAX_KNOWN_TEXTS:
        raise InputError(f"A catalogue holds at most {MAX_KNOWN_TEXTS} texts")
    if unknown_families := {entry.family for entry in catalogue} - set(FAMILIES):
        raise InputError(f"Unknown licence families: {sorted(unknown_families)}")
    entries = typed_literal(
        [entry._asdict() for entry in catalogue],
        "array<struct<licence: string, family: string, text: string>>",
    )
    return (
        spark.range(1)
        .select(posexplode(entries).alias("position", "known"))
        .withColumn("lines", _normalize_lines(col("known.text")))
        .withColumn("digest", _digest(col("lines")))
        .filter(col("digest") != sha2(lit(""), 256))
        .groupBy("digest")
        .agg(*(min_by(name, "position").alias(name) for name in ("known", "lines")))
        .select(
            "digest",
            "known.licence",
            "known.family",
            _text_prefix(col("lines")).alias("opening"),
            size(_split_paragraphs(col("lines"))).alias("paragraphs"),
        )
    )


def scan_licences(
    docs: DataFrame, catalogue: Sequence[KnownText] | None = None
) -> DataFrame:
    """Detect the licences declared in each document in a single scan, without shuffling text.

    Returns ``doc_id``, ``canonical_sha256`` (of the entire text), ``whole_text_licence`` (null
    unless the entire text matches a catalogue entry), ``licences`` (distinct and sorted) and
    ``family`` (the most restrictive match, or ``unknown``). "All rights reserved" is reported only
    if the document grants no licence.

    Null or empty text has no licence, and long text is never truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. Other columns are ignored.
    """
    catalogue = standard_catalogue() if catalogue is None else catalogue
    known_digests = build_known_digests(docs.sparkSession, catalogue)
    prefixes, max_paragraphs = (
        known_digests.filter("paragraphs > 1")
        .select(collect_set("opening"), F.max("paragraphs"))
        .first()
    )
    digests = let(
        _normalize_lines(text_or_empty()),
        lambda lines: _passage_digests(lines, prefixes, max_paragraphs or 1),
    )
    passages = docs.select("doc_id", explode(array(digests)).alias("digests")).select(
        "doc_id",
        col("digests")[0].alias("canonical_sha256"),
        posexplode("digests").alias("position", "digest"),
    )
    is_whole_text = col("position") == 0
    is_grant = col("licence") != RIGHTS_RESERVED
    detected = sort_array(collect_set("licence"))
    effective_licences = when(
        F.max(is_grant), array_remove(detected, RIGHTS_RESERVED)
    ).otherwise(detected)
    restrictiveness = array_position(
        lit(list(FAMILIES)), col("family")
    ) * is_grant.cast("int")
    return (
        passages.join(broadcast(known_digests), "digest", "left")
        .filter(is_whole_text | col("licence").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.max(when(is_whole_text, col("licence"))).alias("whole_text_licence"),
            effective_licences.alias("licences"),
            max_by("family", restrictiveness).alias("family"),
            count_if(is_whole_text).alias("copies"),
        )
        .fillna("unknown", "family")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
