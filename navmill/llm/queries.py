"""Predefined text queries over a folder with documents, pages, benchmark and labels tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from navmill.llm.decontamination import find_contamination
from navmill.llm.html_extraction import extract_main_text
from navmill.llm.licences import scan_licences
from navmill.llm.near_duplicates import NearDuplicates
from navmill.llm.packing import pack_pieces, pool_count
from navmill.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from navmill.llm.quality_rules import apply_quality_rules
from navmill.llm.sharding import write_shards
from navmill.llm.token_shards import read_token_shards, write_token_shards
from navmill.llm.tokens import document_pieces
from navmill.llm.toxicity import fit_toxicity_model, score_toxicity
from navmill.runtime import create_work_dir
from navmill.sources.raw import read_parquet

SHARDS = 64
# Holdout splits as (divisor, remainder): a row is held out if crc32(doc_id) % divisor == remainder.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at ``<folder>/<table>.parquet``."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{table}.parquet")


def _is_holdout(divisor: int, remainder: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % divisor).eqNullSafe(remainder).alias("held_out")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in a training sequence and its token id checksum."""
    chunks = document_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(chunks, pool_count(docs))


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read(spark, folder, "labels").filter(~_is_holdout(*QUALITY_HOLDOUT))
    return fit_quality_model(read(spark, folder, "documents"), train_labels)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return packing_plan(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near duplicates (Jaccard similarity of five-word shingles >= 0.8)."""
    return NearDuplicates(read(spark, folder, "documents")).groups()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, with its holdout flag."""
    scored = score_quality(
        read(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored.select("doc_id", _is_holdout(*QUALITY_HOLDOUT), "score", "predicted")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from reference prose and quality rule result."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs).drop("text", "lang")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, with its holdout flag."""
    docs = read(spark, folder, "documents")
    is_holdout = _is_holdout(*TOXICITY_HOLDOUT)
    model = fit_toxicity_model(docs, read(spark, folder, "labels").filter(~is_holdout))
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout, "score", "predicted", size("clauses").alias("n_clauses")
    )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Write packed token matrices to the shared work directory and read them back by sequence."""
    output_dir = create_work_dir(spark, "tokens")
    write_token_shards(read(spark, folder, "documents"), output_dir)
    return read_token_shards(spark, output_dir)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read(spark, folder, "pages").select("page_id", "url", "html")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 balanced shards in the shared work directory and read them back."""
    output_dir = f"{create_work_dir(spark, 'shards')}/documents"
    return write_shards(read(spark, folder, "documents"), output_dir, SHARDS)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read(spark, folder, "documents"))
