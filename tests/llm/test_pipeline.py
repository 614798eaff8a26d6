"""Tests for each pipeline stage and for the scalability of the operators' query plans. The corpus is synthetic."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from obslake.llm.main_text import extract_main_text
from obslake.llm.mixing import mix_sources, cycle_weights
from obslake.llm.quality_rules import keep_passing
from obslake.llm.queries import SURROGATE_KEY_SETTING
from obslake.llm.surrogates import replace_personal_data
from obslake.llm.token_counts import count_tokens
from obslake.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import tokenizer_path

EMAIL_ADDRESS = "made.up@mail.example.com"


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    spark.conf.set(SURROGATE_KEY_SETTING, "made-up key")
    yield
    spark.conf.unset(SURROGATE_KEY_SETTING)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (n, f"{generate_text(n)} {EMAIL_ADDRESS}", "en", "ab"[n % 2])
        for n in range(100, 120)
    ]
    bad_rows = [
        (200, generate_text(200).upper(), "en", "a"),
        (201, clean_rows[0][1].replace(" ", "  "), "en", "b"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + bad_rows + EDGE_CASE_ROWS)
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == with_conflicting_columns(documents(spark, [])).dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, deduplicated, pseudonymised, mixed, packed = results

    expected_ids = Counter([*range(100, 120), 8, 10, 12, 12, None, -5])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter(
        [201, 10, 11]
    )
    assert (
        Counter(row.doc_id for row in deduplicated)
        == Counter(row.doc_id for row in pseudonymised)
        == expected_ids
    )
    assert (
        len(
            {row.text.split()[-1] for row in pseudonymised if row.source}
            - {EMAIL_ADDRESS}
        )
        == 1
    )
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in pseudonymised + mixed
    )
    assert Counter(row.doc_id for row in mixed if row.source) == dict.fromkeys(
        range(100, 120), 3
    )
    assert sum(len(row.text.split()) for row in mixed) == sum(
        len(row.text.split()) for row in pseudonymised
    )

    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        [row.text for row in mixed]
    )
    expected_tokens = Counter(
        token for encoding in encodings for token in [*encoding.ids, 2]
    )
    assert (
        Counter(np.frombuffer(b"".join(row.ids for row in packed), "<u4").tolist())
        == expected_tokens
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_deletes_intermediate_results_and_preserves_input(spark, tmp_path, monkeypatch):
    documents(spark, EDGE_CASE_ROWS[:4]).repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    files_read = []

    def record_input_file(spark, docs_df, sf_dir):
        files_read.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noting", record_input_file)] * 3)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 4
    assert [file.exists() for file in files_read] == [True, False, False]


@pytest.mark.parametrize(
    ("table", "operator", "absent"),
    [
        ("documents", keep_passing, "Exchange|Python|Arrow"),
        ("documents", count_tokens, "Exchange"),
        (
            "documents",
            lambda df: replace_personal_data(df, "made-up key"),
            "Python|Arrow|NestedLoop",
        ),
        (
            "documents",
            lambda df: mix_sources(df, cycle_weights(2, 1)).documents(),
            "partitioning|NestedLoop",
        ),
        ("pages", extract_main_text, "Exchange"),
    ],
)
def test_query_plans_avoid_unnecessary_shuffles_and_python_udfs(
    spark, small_data, capsys, table, operator, absent
):
    operator(spark.read.parquet(f"{small_data}/{table}.parquet")).explain()
    assert not re.search(absent, capsys.readouterr().out)
