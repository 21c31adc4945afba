"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from navmill.llm.language_references import COMMON_WORDS
from tests import builders as b

_WORDS = list(
    map("".join, product("bdfgklmnprstvz", "aeiou", "lmnrst", "aeioué", "kmst"))
)
# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key size set row copy hits score predicted label n_words kept words length piece ids offset "
    "sequence_id slot shard spans digest licence family clauses host paths path page main a.b"
).split()


def prose(words, seed, lang="en"):
    """Generate sentences with the language's common words at roughly realistic frequencies."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang].split()
    weights = [1 / (rank + 1.5) for rank in range(len(common_words))]
    sampled_words = [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.3
            else rng.choice(_WORDS)
        )
        for _ in range(words)
    ]
    sentences = (
        " ".join(sampled_words[i : i + 12]).capitalize() for i in range(0, words, 12)
    )
    return ". ".join(sentences) + "."


LONG_TEXT = prose(120_000, "long")
# Nulls, blank texts, a very long text, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, prose(80, 5)),
    (5, prose(80, 5)),
    (6, prose(80, 6)),
    (6, prose(80, 7)),
    (None, prose(80, 8)),
    (7, "😀\xa0é \x00 one"),
]


def create_documents_df(spark, rows):
    """Create documents from ``(doc_id, text)`` rows, with null ``lang`` and conflicting columns."""
    docs = b.create_df(spark, "doc_id bigint, text string, lang string", rows).coalesce(
        2
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
