"""Queries that run each corpus operator on its full table in a data directory, using production settings."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.main_text import extract_main_text
from obslake.llm.mixing import mix_sources, cycle_weights
from obslake.llm.neighbours import nearest_neighbours
from obslake.llm.packing import SEQUENCE_LENGTH, split_into_pieces, pack_pieces
from obslake.llm.quality_ranking import classify_quality
from obslake.llm.quality_rules import assess_quality
from obslake.llm.simhash import find_near_duplicates
from obslake.llm.surrogates import build_replacement_report
from obslake.llm.tables import read_table
from obslake.llm.token_counts import count_tokens
from obslake.llm.warc import build_page_index, read_archives, write_archives
from obslake.session import new_scratch_folder

SOURCE_WEIGHTS = cycle_weights(5, 2, 1)
SURROGATE_KEY_SETTING = "spark.obslake.surrogates.secret"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. Falls back to a public key that is only safe for testing."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    warnings.warn(
        f"Set {SURROGATE_KEY_SETTING}: with the public key, anyone can test guesses at the originals."
    )
    return "public key for trials"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces_df = split_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its language profile distances, and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, read them back, and return the page index."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).ledger()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and a report of the replacements."""
    return build_replacement_report(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the `held_out` third from training."""
    training_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored_df = classify_quality(
        read_table(spark, data_dir, "documents"), training_labels_df
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 50 == 0)
    ).rows


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
