"""Helpers for starting streaming queries and tracking their high watermarks."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obslake.sources.folder import Folder
from obslake.sources.warehouse import Batch, Warehouse


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch's new or updated rows. `handler` must be idempotent."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, Batch(name, batch_id))
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return (
        writer.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .start()
    )


def advance_high_watermark(
    warehouse: Warehouse, batch_df: DataFrame, batch: Batch
) -> tuple[datetime.datetime, datetime.datetime]:
    """Return the stream's high watermark (maximum `ingested_at`) before and after this batch.

    The watermark is persisted in the stream's checkpoint, so a retried batch gets the same result.
    """
    watermark_dir = Folder(
        warehouse.spark, f"{warehouse.checkpoint_path(batch.stream)}/clock"
    )

    def read_watermark(batch_id: int) -> datetime.datetime | None:
        metadata = watermark_dir.read_note(f"{batch_id}.json")
        return metadata and datetime.datetime.fromisoformat(metadata["time"])

    previous = read_watermark(batch.number - 1) or datetime.datetime.min
    current = read_watermark(batch.number)
    if current is None:
        current = max(
            previous, batch_df.agg(F.max("ingested_at")).first()[0] or previous
        )
        watermark_dir.add_note(f"{batch.number}.json", {"time": current.isoformat()})
    return previous, current
