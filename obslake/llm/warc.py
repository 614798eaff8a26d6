"""Write pages to WARC archives and read archives in parallel by validating record boundaries.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload, so
tasks only report candidate offsets, each with the offset of the next record. Valid records are those reachable from
the start of the file. Pointer jumping finds them in O(log n) joins, where n is the number of splits per file.

Tasks access archives through `pyarrow.fs`, so a folder can be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import math
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.columns import to_valid_utf8
from obslake.llm.tables import MAX_BROADCAST_BYTES
from obslake.llm.warc_format import FileRange, encode_record
from obslake.operators.lookup import left_lookup, salted_lookup
from obslake.session import materialize
from obslake.sources.folder import Folder

SPLIT_BYTES = 4 * 2**20
_TASK_BYTES = 64 * 2**20
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class DamagedArchiveError(ValueError):
    """Raised when an archive's record chain does not reach the end of the file."""


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page and one archive per task, and return each archive's `path` and `records` count.

    The payload is `html` encoded as UTF-8, and `page_id` is stored in the `WARC-Page-ID` field. Payloads of at least
    `min_revisit_bytes` are deduplicated: the first page by ID and `url` is a response and the rest are revisits of it.

    Null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null ID is omitted and sorts last.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Rows that match on all three
    columns produce identical records; other columns are ignored. Empty input produces no archives. `folder` must not
    already contain archives.
    """
    output_folder = Folder(pages_df.sparkSession, folder)
    if output_folder.count("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives.")
    location = output_folder.full_path()
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        path = f"{location}/part-{TaskContext.get().partitionId():06d}{suffix}"
        with _open_atomic_writer(path) as archive:
            count = sum(
                archive.write(_encode_page_record(row, date, compress)) > 0
                for row in chain([first_row], rows)
            )
        yield pa.record_batch({"path": [path], "records": [count]})

    return materialize(
        map_batches(
            _with_revisit_references(pages_df, min_revisit_bytes),
            write_partition,
            "path string, records long",
        )
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files in `folder`, regardless of payload content.

    The columns are `path`, `offset`, `record_type`, `record_id`, `refers_to` (a record ID), `url`, `page_id`, all
    header `fields` and the `payload`. The result is empty if the folder is missing or has no archives. A broken record
    chain raises `DamagedArchiveError`; with `strict=False`, the records before the break are returned instead.
    """
    files_df = spark.createDataFrame([], "path string, length long")
    if Folder(spark, folder).count("*.{warc,warc.gz}"):
        listing_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(folder)
        )
        files_df = listing_df.select("path", "length").where(F.col("length") > 0)
    total_bytes, max_file_bytes = files_df.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.select("path", split_starts.alias("start")).withColumn(
        "end", F.col("start") + split_bytes
    )
    candidates_df = materialize(
        map_batches(
            splits_df.repartition(n_tasks),
            _find_candidates,
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
    )
    entry_points_df = _find_split_entry_points(
        candidates_df, math.ceil(max_file_bytes / split_bytes)
    )

    if strict:
        chain_ends_df = entry_points_df.groupBy("path").agg(F.max("exit").alias("exit"))
        file_ends_df = files_df.join(chain_ends_df, "path", "left").fillna(0, "exit")
        if damaged_file := file_ends_df.where(F.col("exit") != F.col("length")).first():
            raise DamagedArchiveError(
                f"No record begins at byte {damaged_file['exit']} of {damaged_file['path']}"
            )

    split_end = F.col("offset") - F.col("offset") % split_bytes + split_bytes
    ranges_df = entry_points_df.select(
        "path", F.col("offset").alias("start"), F.least("exit", split_end).alias("end")
    )
    fields = F.col("fields")
    return map_batches(
        ranges_df.repartition(n_tasks), _read_records, from_arrow_schema(_RECORD_SCHEMA)
    ).select(
        "path",
        "offset",
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        "fields",
        "payload",
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each response or revisit.

    Size and digest are computed from the payload as read. A revisit takes both from the referenced response, and
    `refers_to` is that response's page ID. All three are null for a revisit whose response is missing from `records`.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": _hex_to_base32(F.sha1("payload")),
    }
    index_df = materialize(
        records.withColumns(payload_stats).drop("payload", "fields", "url", "path")
    )
    responses_df = index_df.where(F.col("record_type") == "response")
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = index_df.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = salted_lookup(
        revisits_df,
        originals_df.distinct(),
        ["refers_to"],
        spread_by=["record_id", "offset"],
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )


def _with_revisit_references(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's digest and record ID, plus the first page's record ID and URL for duplicate payloads."""
    records_df = (
        pages_df.select(
            F.col("page_id").cast("long"),
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
            to_valid_utf8("html").alias("payload"),
        )
        .withColumn("sha1", F.sha1("payload"))
        .withColumn(
            "id",
            F.md5(
                F.concat_ws(" ", "sha1", F.ifnull(F.hex("page_id"), F.lit("-")), "url")
            ),
        )
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url", "id")
    duplicates_df = (
        records_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .select(
            "sha1",
            F.col("first.id").alias("original_id"),
            F.col("first.url").alias("original_url"),
        )
    )
    return left_lookup(
        records_df,
        materialize(duplicates_df),
        "sha1",
        max_broadcast_bytes=MAX_BROADCAST_BYTES,
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['id'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if page["original_id"] in (None, page["id"]):
        return encode_record(fields, http_header + page["payload"], compress)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{uuid.UUID(page['original_id'], version=3).urn}>",
        "WARC-Refers-To-Target-URI": quote(
            page["original_url"], safe=string.punctuation
        ),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, compress)


def _find_candidates(splits: Batches) -> Batches:
    """Yield each candidate offset with its `successor` and `exit`, where its chain leaves the split or breaks."""
    for path, split in _open_ranges(splits):
        successors, exits = dict(split.candidates()), {}
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        columns = [
            [path] * len(exits),
            list(exits),
            [successors[offset] for offset in exits],
            list(exits.values()),
        ]
        yield pa.record_batch(columns, _CANDIDATE_SCHEMA)


def _find_split_entry_points(candidates_df: DataFrame, max_splits: int) -> DataFrame:
    """Return `path`, `offset` and `exit` for each split's first candidate reachable from the start of the file.

    Uses pointer jumping: each iteration marks the targets of the nodes reached so far and doubles the jump distance.
    """
    offsets_df = candidates_df.select(
        "path", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    ).distinct()
    nodes_df = candidates_df.join(offsets_df, ["path", "offset"]).select(
        "path",
        "offset",
        "exit",
        F.col("exit").alias("jump"),
        (F.col("offset") == 0).alias("reached"),
    )
    for _ in range((max_splits - 1).bit_length()):
        nodes_df = materialize(nodes_df)
        marked_df = nodes_df.where("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("marked")
        )
        targets_df = nodes_df.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        nodes_df = (
            nodes_df.join(marked_df, ["path", "offset"], "left")
            .join(targets_df, ["path", "jump"], "left")
            .withColumns(
                {"jump": F.col("further"), "reached": F.coalesce("marked", "reached")}
            )
            .select(*nodes_df.columns)
        )
    return materialize(nodes_df.where("reached").select("path", "offset", "exit"))


def _read_records(ranges: Batches) -> Batches:
    for path, file_range in _open_ranges(ranges):
        rows, batch_bytes = [], 0
        for offset, record in file_range.records():
            rows.append(
                {
                    "path": path,
                    "offset": offset,
                    "fields": record.fields,
                    "payload": record.payload,
                }
            )
            batch_bytes += len(record.payload)
            if batch_bytes > SPLIT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_ranges(ranges: Batches) -> Iterator[tuple[str, FileRange]]:
    for batch in ranges:
        for row in batch.to_pylist():
            file_system, path = _resolve_file_system(row["path"])
            with file_system.open_input_file(path) as file:
                yield row["path"], FileRange(
                    file, row["start"], row["end"], compressed=path.endswith(".gz")
                )


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks leave no partial archive."""
    file_system, path = _resolve_file_system(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    chunks = F.regexp_extract_all(sha1, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )
