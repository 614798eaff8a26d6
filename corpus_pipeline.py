"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymize, mix and pack.

    spark-submit corpus_pipeline.py DATA OUTPUT

Every stage takes a SparkSession, the previous stage's output, and the data directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.mixing import mix_sources
from obslake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from obslake.llm.quality_rules import keep_passing
from obslake.llm.queries import SOURCE_WEIGHTS, get_surrogate_key
from obslake.llm.simhash import drop_near_duplicates
from obslake.llm.surrogates import replace_personal_data
from obslake.llm.tables import read_table
from obslake.session import build_session, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or do not resemble prose."""
    return keep_passing(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, numbers, secrets and names with surrogate values."""
    return _recompute_n_chars(replace_personal_data(docs, get_surrogate_key(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a sequence."""
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory.

    Each result replaces the previous one to avoid storing a copy of the corpus per stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, one Parquet row each"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
