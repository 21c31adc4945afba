"""Extract the main text of web pages using per-host consensus on its DOM path.

Single-page extraction is unreliable: an article may be shorter than its comments or legal notice.
Since a host typically uses only a few templates, each page votes for its most likely content
container, votes are aggregated by host, and text is extracted from each page's top-voted path.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from navmill.llm.arrays import map_texts, iter_slices
from navmill.llm.columns import columns_except, text_or_empty
from navmill.llm.page_outline import PageOutline, path_key
from navmill.operators.joins import join_lookup
from navmill.runtime import materialize

MIN_VOTES = 2
# Hosts with more pages than this are salted across multiple partitions for the path join.
PAGES_PER_PARTITION = 5000
# Broadcast partition counts for at most the top N hosts. Any other has at most 1/N of all pages.
MAX_SPLIT_HOSTS = 100_000

_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "text": pa.string(), "keys": pa.list_(pa.binary())}
)
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_chars": pa.int64(),
        "path": pa.string(),
        "by_consensus": pa.bool_(),
    }
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without ``www.``, user info or port, or null if there is none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower(url.cast("string")), pattern, 1), lit(""))


def _page_hash() -> Column:
    return xxhash64("url", text_or_empty("html")).alias("page_hash")


def _extract_candidate(html: str) -> dict:
    outline = PageOutline(html)
    path = outline.best_path()
    return {
        "path": " ".join(path),
        "text": outline.text_at(path),
        "keys": outline.path_keys(),
    }


def _extract_candidates(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_candidate, pages.to_pylist()), pa.struct(_CANDIDATE_SCHEMA)
    )


def _path_keys(paths: pa.Array) -> pa.Array:
    return pa.array([path_key(path.split()) for path in paths.to_pylist()], pa.binary())


def _build_page_votes(pages: DataFrame) -> DataFrame:
    """Return each page's best ``path``, the hashed ``text`` at that path and all path ``keys``."""
    candidate = map_texts(
        text_or_empty("html"),
        _extract_candidates,
        from_arrow_schema(_CANDIDATE_SCHEMA).toDDL(),
    )
    host = extract_host(col("url")).alias("host")
    page_votes = pages.select(host, _page_hash(), inline(array(candidate)))
    return page_votes.where(col("host").isNotNull()).withColumn(
        "text", xxhash64("text")
    )


def _count_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    return (
        page_votes.where(col("path") != "")
        .groupBy("host", "path")
        .agg(count_distinct("text").alias("votes"))
        .where(col("votes") >= min_votes)
    )


def find_consensus_paths(pages: DataFrame, *, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per ``host`` and ``path`` whose ``votes`` count is at least ``min_votes``.

    A path gets one vote per distinct text. Duplicate pages therefore count once, as does a
    boilerplate notice that outscores the article on many pages.
    """
    return _count_votes(_build_page_votes(pages), min_votes)


def _most_voted_path() -> Column:
    return F.min(struct(-col("votes"), "path"))["path"]


def _find_fallback_paths(
    page_votes: DataFrame, paths: DataFrame, top_paths: DataFrame
) -> DataFrame:
    """Return the best matching consensus path as ``other_path`` for pages without the top path."""
    competing_paths = join_lookup(paths, top_paths.where("winners > 1"), ["host"])
    keyed_paths = materialize(
        competing_paths.withColumn("key", map_texts(col("path"), _path_keys, "binary"))
    )
    candidates = page_votes.select("host", "page_hash", explode("keys").alias("key"))
    return (
        join_lookup(candidates, keyed_paths, ["host", "key"])
        .groupBy("host", "page_hash", "favourite")
        .agg(_most_voted_path().alias("other_path"))
        .where("other_path != favourite")
        .drop("favourite")
    )


def _find_skewed_hosts(pages: DataFrame, pages_per_part: int) -> DataFrame:
    """Return ``host_hash`` and ``parts`` for each skewed host, treating null hosts as one group."""
    return (
        pages.groupBy(xxhash64(extract_host(col("url"))).alias("host_hash"))
        .agg(ceil(count("*") / pages_per_part).alias("parts"))
        .where("parts > 1")
        .orderBy(desc("parts"), "host_hash")
        .limit(MAX_SPLIT_HOSTS)
    )


def _with_partition_counts(df: DataFrame, skewed_hosts: DataFrame) -> DataFrame:
    same_host = xxhash64("host") == col("host_hash")
    return df.join(broadcast(skewed_hosts), same_host, "left").fillna(1, "parts")


def _extract_page_text(html: str, path: str | None) -> dict:
    outline = PageOutline(html)
    if path is not None and (text := outline.text_at(path.split())) is not None:
        return {"text": text, "n_chars": len(text), "path": path, "by_consensus": True}
    best_path = outline.best_path()
    text = outline.text_at(best_path)
    return {
        "text": text,
        "n_chars": len(text),
        "path": " ".join(best_path),
        "by_consensus": False,
    }


def _extract_page_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    def extract_batch(batch: slice) -> pa.Array:
        results = map(
            _extract_page_text, pages[batch].to_pylist(), paths[batch].to_pylist()
        )
        return pa.array(results, pa.struct(_RESULT_SCHEMA))

    return pa.concat_arrays([extract_batch(batch) for batch in iter_slices(pages)])


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    pages_per_part: int = PAGES_PER_PARTITION,
) -> DataFrame:
    """Replace each page's ``html`` with its main text, one block per line, whitespace normalized.

    Adds or replaces ``text``, ``n_chars``, ``path`` (the path used) and ``by_consensus``. Text is
    extracted from the top-voted of the host's ``paths`` present in the page, with ties broken by
    path order. If none is present, the page's own best path is used. ``paths`` defaults to
    :func:`find_consensus_paths` on ``pages`` and may contain any number of paths per host.

    Pages are joined only to each host's top path, plus one fallback path per page that uses another
    template. Spark broadcasts these tables if they are small. Otherwise the pages are shuffled,
    with skewed hosts salted into partitions of about ``pages_per_part`` pages.

    Null or empty HTML yields an empty string, and long HTML is never truncated. Pages without a
    ``url`` use their own best path. Duplicate rows are preserved, and empty input returns no rows.
    """
    skewed_hosts = materialize(_find_skewed_hosts(pages, pages_per_part))
    page_votes = materialize(_build_page_votes(pages))
    paths = materialize(_count_votes(page_votes, MIN_VOTES) if paths is None else paths)
    top_paths = paths.groupBy("host").agg(
        _most_voted_path().alias("favourite"), count("*").alias("winners")
    )
    fallback_paths = materialize(_find_fallback_paths(page_votes, paths, top_paths))
    salt_values = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    salted_paths = materialize(
        _with_partition_counts(top_paths, skewed_hosts).select(
            "host", "favourite", salt_values
        )
    )
    passthrough_cols = columns_except(pages, ["html", *_RESULT_SCHEMA.names])
    keyed_pages = pages.select(
        struct(*passthrough_cols).alias("page"),
        extract_host(col("url")).alias("host"),
        text_or_empty("html").alias("html"),
        _page_hash(),
        xxhash64("url", *{"page_id"}.intersection(pages.columns)).alias("salt"),
    )
    keyed_pages = _with_partition_counts(keyed_pages, skewed_hosts).withColumn(
        "part", pmod("salt", "parts")
    )
    path = coalesce("other_path", "favourite")
    main_content = arrow_udf(_extract_page_texts, from_arrow_schema(_RESULT_SCHEMA))(
        "html", path
    ).alias("main")
    joined_df = keyed_pages.join(fallback_paths, ["host", "page_hash"], "left")
    joined_df = joined_df.join(salted_paths, ["host", "part"], "left")
    return joined_df.select("page", main_content).select("page.*", "main.*")
