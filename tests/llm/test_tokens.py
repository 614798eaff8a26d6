"""Tests for token ids and counts, using the `tokenizers` library as the reference."""

import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from obslake.llm import tokenizer
from obslake.llm.queries import document_tokens
from obslake.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from obslake.llm.tokenizer import DEFAULT_FILE, Encoder
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_arrow_table

TEXT_FRAGMENTS = (
    *"   \n\n\t\r\x0b\x1c\0''''aZ1.!",
    *("s", "t", "re", "ve", "m", "ll", "d", "S", "word", "<|endoftext|>", "<|", "|>"),
    *"\x85\xa0  　​﻿é́²½٣漢😀\U00011f04\U000e0001\U0010ffff",
)


def tokenizer_path(name=DEFAULT_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(texts, name=DEFAULT_FILE):
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_counts(rows, name=DEFAULT_FILE):
    texts = [text or "" for _, text in rows]
    counts = [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, get_reference_token_ids(texts, name))
    ]
    return to_sorted_rows(
        make_arrow_table("doc_id bigint, n_bytes bigint, n_tokens bigint", counts)
    )


def test_token_ids_and_pre_token_counts_match_reference_on_random_text():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    encoder = Encoder(Path(tokenizer_path()).read_text())
    binary_texts = pa.array(texts).cast(pa.binary())
    encoded = encoder.encode_texts(binary_texts).to_pylist()
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == get_reference_token_ids(texts)

    pre_tokenize = Tokenizer.from_file(tokenizer_path()).pre_tokenizer.pre_tokenize_str
    expected = [
        1 if "<|endoftext|>" in text else len(pre_tokenize(text)) for text in texts
    ]
    assert np.diff(encoder.split(binary_texts).bounds).tolist() == expected


def test_cached_pre_tokens_are_not_stored_as_python_objects():
    encoder = Encoder(Path(tokenizer_path()).read_text())
    pre_tokens = pa.array([f" {number}".encode() for number in range(50_000)])
    encoder.encode_pre_tokens(pre_tokens[:10])
    blocks_before = sys.getallocatedblocks()
    encoder.encode_pre_tokens(pre_tokens)
    assert sys.getallocatedblocks() - blocks_before < 1000


def test_full_cache_evicts_lru_pre_tokens_without_changing_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 1000)
    encoder = Encoder(Path(tokenizer_path()).read_text())
    cache_misses = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda pre_token: cache_misses.append(pre_token) or original_encode(pre_token),
    )
    for start in (*range(0, 100, 10), 0):
        words = [
            " the",
            " the",
            *(f" {number}" for number in range(start, start + 10)),
            " of",
            "x" * 65,
        ]
        encoded = encoder.encode_pre_tokens(
            pa.array(words).cast(pa.binary())
        ).to_pylist()
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded
        ] == get_reference_token_ids(words)
    assert [
        cache_misses.count(pre_token) for pre_token in (b" of", b" 0", b"x" * 65)
    ] == [1, 2, 11]
    assert len(encoder.encode_pre_tokens(pa.array([], pa.binary()))) == 0


def test_lookup_returns_stored_counts_and_zero_for_missing_keys():
    keys = [f"{number}".encode() for number in range(5000)] + [
        b"\0",
        b"\0\0",
        b"k" * 23,
    ]
    counts = np.arange(len(keys)) % 20 + 1
    missing_keys = [b"5000", b"1\0", b"\0\0\0", b"k" * 24, b"k" * 279]
    assert TokenCountTable(pa.array(keys), counts).look_up(
        pa.array(keys + missing_keys)
    ).tolist() == [*counts, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_edge_case_token_counts_match_reference(spark, name):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert to_sorted_rows(
        count_tokens(docs_df, tokenizer_path(name))
    ) == expected_counts(EDGE_CASE_ROWS, name)


def test_small_lookup_table_keeps_most_frequent_pre_tokens_without_changing_counts(
    spark,
):
    rows = [(doc_id, generate_text(doc_id, 500)) for doc_id in range(9)]
    table = build_token_count_table(documents(spark, rows), entries=2)
    assert len(table) == 2 and table.look_up(
        pa.array([b".", b" the", b" of"])
    ).tolist() == [1, 1, 0]
    assert to_sorted_rows(
        count_tokens(documents(spark, rows), table=table)
    ) == expected_counts(rows)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_flags_only_documents_exceeding_sequence_length(spark, tmp_path):
    documents(spark, [(1, " a" * 1024), (2, " a" * 1025)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_rows(document_tokens(spark, str(tmp_path))) == [
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
    ]
