"""Helpers for processing Arrow batches in Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obslake.session import distribute_package

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so workers can import it even if it is not installed."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


@contextmanager
def sending_slices(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `_SLICE_BYTES`, unless the session already sets a byte limit.

    The JVM holds two off-heap copies of each batch and the Python worker a third, even if it is processed in slices.
    """
    is_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def slice_batches(
    batches: Batches, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`. A row over the limit is yielded as its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary `values` and their start offsets, followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within consecutive groups of the given sizes: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
