"""Compaction of the raw observation log to the documents that contain current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.plans.curated import ENTRY_VERSION, READING_KEY
from obslake.plans.unpack import is_entry, unpack_observations
from obslake.session import cached
from obslake.sources.inputs import OBSERVATIONS_RAW
from obslake.sources.warehouse import TableSpec, Warehouse

COMPACTED_LOG = TableSpec("observations_compacted", "raw", by_day=True)
ARCHIVED_LOG = TableSpec("observations", "archive", by_day=True)
COMPACTION_REPORT = TableSpec("observations_compaction", "archive")

_DOCUMENT_KEY = ["ingested_at", "payload_sha256"]


def compact(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Deduplicate a raw log and split it into a compacted log and an archive, leaving the source unchanged.

    A document is kept if any of its entries is the current version of a reading, so curating the
    compacted log gives the same rows. Returns the stored report, one row per distinct document.
    """
    report = warehouse.table(COMPACTION_REPORT)
    with (
        cached(_deduplicate_documents(raw)) as documents,
        cached(_unpack_documents(documents)) as unpacked,
        cached(_find_current_documents(unpacked)) as current_docs,
    ):
        report.replace(_flag_documents_to_keep(unpacked, current_docs))
        unpacked.unpersist()
        # Rows with a null ingestion time or payload appear only in the report.
        complete_docs = documents.dropna(subset=_DOCUMENT_KEY)
        for spec, how in ((COMPACTED_LOG, "left_semi"), (ARCHIVED_LOG, "left_anti")):
            warehouse.table(spec).replace(
                complete_docs.join(current_docs, _DOCUMENT_KEY, how).select(
                    *raw.columns
                )
            )
    return report.read()


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw observation log and return each document's copy count, entry counts and `keep` flag."""
    return compact(Warehouse.scratch(spark), OBSERVATIONS_RAW.read(spark, data_dir))


def _deduplicate_documents(raw: DataFrame) -> DataFrame:
    content = F.struct(*(name for name in raw.columns if name != "ingested_at"))
    return (
        raw.groupBy("ingested_at", F.sha2("payload", 256).alias("payload_sha256"))
        .agg(F.count("*").alias("n_copies"), F.min(content).alias("content"))
        .select(*_DOCUMENT_KEY, "n_copies", "content.*")
    )


def _unpack_documents(documents: DataFrame) -> DataFrame:
    """Unpack each document into at least one row, flagging the readings with `is_entry`."""
    unpacked = unpack_observations(
        documents.select(*_DOCUMENT_KEY, "n_copies", "payload")
    )
    return unpacked.select(
        "payload_sha256",
        "n_copies",
        is_entry().alias("is_entry"),
        *READING_KEY,
        *ENTRY_VERSION,
    )


def _find_current_documents(unpacked: DataFrame) -> DataFrame:
    """Return the keys of documents that contain current readings, with the reading count as `n_current`."""
    # Use rank rather than row_number to keep all documents that tie on every version column.
    newest_first = Window.partitionBy(*READING_KEY).orderBy(
        *map(F.desc_nulls_last, ENTRY_VERSION)
    )
    ranked = unpacked.filter("is_entry").withColumn(
        "place", F.rank().over(newest_first)
    )
    return (
        ranked.filter(F.col("place") == 1)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.count("*").alias("n_current"))
    )


def _flag_documents_to_keep(unpacked: DataFrame, current: DataFrame) -> DataFrame:
    # Spark populates caches in plan order. Putting `current` first stops a second job from parsing the same documents.
    combined = current.unionByName(
        unpacked.select(*_DOCUMENT_KEY, "n_copies", "is_entry"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_copies").alias("n_copies"),
        F.count_if("is_entry").alias("n_entries"),
        F.zeroifnull(F.sum("n_current")).alias("n_current"),
    )
    return totals.withColumn("keep", F.col("n_current") > 0)
