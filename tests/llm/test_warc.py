"""Round-trip tests for WARC archives. The fake records and corrupt files are synthetic."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from obslake.llm import warc
from obslake.llm.queries import archived_pages
from obslake.llm.warc import (
    DamagedArchiveError,
    build_page_index,
    read_archives,
    write_archives,
)
from obslake.sql_statements import load_statement
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.rows import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, payload, content_length=None):
    headers = f"warc-type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\nContent-Length: {content_length or len(payload)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def run_page_records_sql(path):
    return run_sql(
        f"WITH pages AS (FROM '{path}') FROM ({load_statement('page_records')})", ""
    )


def test_sample_pages_round_trip_matches_sql(spark, small_data):
    assert_tables_equal(
        archived_pages(spark, small_data),
        run_page_records_sql(f"{small_data}/pages.parquet"),
    )


def test_revisit_records_reference_min_page_id_when_broadcast_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (90 - n, None, [None, "", "é", "hot", "hot", f"page {n}"][n % 6])
        for n in range(120)
    ]
    make_df(spark, PAGES_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_tables_equal(
        archived_pages(spark, str(tmp_path)),
        run_page_records_sql(f"{tmp_path}/pages.parquet/*.parquet"),
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path, compress):
    fake_records = "\r\n\r\n" + (make_warc_record("forged", b"x") * 50).decode()
    rows = [
        (1, "http://a.example/", fake_records),
        (None, None, None),
        (3, "http://é.example/\r\nWARC-Type: x", ""),
    ]
    rows += [(4, "u", "😀\0")] * 2 + [
        (5, "u", generate_text(1, 300_000)),
        (None, "u", fake_records),
        (2, "u", fake_records),
    ]
    output_dir = f"{tmp_path}/with space"
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows).repartition(2)
    )
    archives_df = write_archives(
        pages_df, output_dir, min_revisit_bytes=1, compress=compress
    )
    assert sum(row.records for row in archives_df.collect()) == 8
    records_df = read_archives(spark, output_dir, split_bytes=2**20).select(
        "page_id", "url", "record_type", "payload"
    )
    assert Counter(to_sorted_rows(records_df)) == {
        (1, "http://a.example/", "response", fake_records.encode()): 1,
        (None, "about:blank", "response", b""): 1,
        (3, "http://%C3%A9.example/%0D%0AWARC-Type:%20x", "response", b""): 1,
        (4, "u", "response", "😀\0".encode()): 2,
        (5, "u", "response", rows[5][2].encode()): 1,
        (None, "u", "revisit", b""): 1,
        (2, "u", "revisit", b""): 1,
    }
    for file in Path(output_dir).iterdir():
        assert (
            gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        ).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_ignores_records_nested_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path
):
    rng, expected = random.Random(10), []
    # Compression level 0 stores bytes verbatim, so a gzip member nested in a payload is visible in the file.
    for file_name, encode in (
        ("a.warc", bytes),
        ("b.warc.gz", lambda data: gzip.compress(data, 0)),
    ):
        nested = encode(make_warc_record("inner", b"nested"))
        # Without its last four bytes, an uncompressed nested record ends at the same offset as the enclosing record.
        fragments = [
            b"WARC/1.0\r\n",
            b"\x1f\x8b\x08",
            nested,
            nested * 9,
            nested[:-4],
            make_warc_record("long", b"", 300),
            b"t" * 160,
        ]
        archive = b""
        for record_id in range(12):
            payload = (
                b"".join(rng.choices(fragments, k=record_id % 5))
                + fragments[record_id % 7]
            )
            expected.append((file_name, len(archive), str(record_id), payload))
            archive += encode(make_warc_record(record_id, payload))
        (tmp_path / file_name).write_bytes(archive)
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=311)
    assert (
        to_sorted_rows(
            records_df.select(
                F.substring_index("path", "/", -1), "offset", "record_id", "payload"
            )
        )
        == expected
    )


def test_truncated_archive_raises_if_strict_and_otherwise_returns_valid_prefix(
    spark, tmp_path
):
    first_record = make_warc_record("first", b"1")
    (tmp_path / "cut.warc").write_bytes(
        first_record
        + make_warc_record("second", make_warc_record("inner", b"2") + b"more")[:-6]
    )
    with pytest.raises(DamagedArchiveError, match=f"byte {len(first_record)} "):
        read_archives(spark, str(tmp_path))
    assert to_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False).select("record_id")
    ) == [("first",)]


def test_failed_task_leaves_no_archive_and_retries_write_exactly_one(tmp_path):
    uri = f"file:{tmp_path}/part.warc"
    with pytest.raises(OSError), warc._open_atomic_writer(uri) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert list(tmp_path.glob("*.warc")) == []
    for _ in range(2):
        with warc._open_atomic_writer(uri) as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.warc")] == [b"whole"]


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert (
        write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/none").collect()
        == []
    )
    assert build_page_index(read_archives(spark, f"{tmp_path}/none")).collect() == []
