"""Tests for source mixing: exact word budgets, ordering equal to a global sort, and output that matches the ledger."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from obslake.llm import mixing
from obslake.llm.mixing import compute_capped_targets, mix_sources, cycle_weights
from obslake.llm.queries import source_mix
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_capped_targets_match_iterative_redistribution():
    rng = random.Random(5)
    for _ in range(200):
        sizes = {source: rng.choice([0, 1, 10, 100, 1000]) for source in "abcdef"}
        weights, capped = cycle_weights(5, 2, 1)(list(sizes)), {}
        while True:
            uncapped = [source for source in sizes if source not in capped]
            per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
                weights[source] for source in uncapped
            )
            if not (
                newly_capped := {
                    s: 3 * sizes[s]
                    for s in uncapped
                    if weights[s] * per_weight > 3 * sizes[s]
                }
            ):
                break
            capped |= newly_capped
        expected = {
            source: weights[source] * per_weight for source in uncapped
        } | capped
        assert compute_capped_targets(sizes, weights, 1, 3) == pytest.approx(expected)


def test_samples_each_source_to_exact_budget_in_hash_order(spark):
    rng = random.Random(6)
    sources = ["hot"] * 300 + ["Z"] * 90 + ["é"] * 3 + [None] * 120
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, rng.randint(0, 40)), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    mix = mix_sources(docs_df, cycle_weights(5, 2, 1))
    ledger_df = mix.ledger().join(
        docs_df.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("key")),
        "doc_id",
    )
    sorted_rows = ledger_df.orderBy("key").collect()
    targets = {}
    for source in set(sources):
        source_rows = [row for row in sorted_rows if row.source == source]
        targets[source] = source_rows[0].target
        epochs, remaining = divmod(
            round(source_rows[0].target), sum(row.size for row in source_rows)
        )
        for row in source_rows:
            assert (
                row.taken
                == epochs * row.size + min(remaining, row.size)
                <= 3 * row.size
            )
            remaining -= min(remaining, row.size)
    assert targets["Z"] == targets[None] == pytest.approx(2.5 * targets["hot"])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in sorted_rows))

    original_texts = dict(docs_df.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in mix.documents().collect():
        assert original_texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == Counter({row.doc_id: row.taken for row in sorted_rows})
    assert_tables_equal(
        mix_sources(docs_df.repartition(7), cycle_weights(5, 2, 1)).ledger(),
        mix.ledger(),
    )


def test_single_source_includes_each_edge_case_row_once(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mix = mix_sources(docs_df, {None: 1})
    assert_tables_equal(mix.documents(), docs_df)
    sizes = sorted(len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS)
    assert to_sorted_rows(mix.ledger().select("size", "taken")) == list(
        zip(sizes, sizes)
    )


def test_duplicates_at_cutoff_share_budget_and_unweighted_sources_are_dropped(spark):
    duplicates = [(1, " a  b\nc d ", None, "x")] * 2
    docs_df = documents(
        spark, [*duplicates, (2, "", None, "empty"), (3, "e f", None, "unweighted")]
    )
    mix = mix_sources(docs_df, {"x": 1, "empty": 1}, total_share=0.5)
    assert to_sorted_rows(mix.ledger().select("doc_id", "target", "taken")) == [
        (1, 5, 2),
        (1, 5, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert to_sorted_rows(mix.documents().select("text")) == [(" a  b",)] * 2


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    mix = mix_sources(documents(spark, []), cycle_weights(1))
    assert mix.ledger().collect() == mix.documents().collect() == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        mix_sources(documents(spark, [(1, "a", None, "x"), (2, "b", None, "y")]), {})


def test_sample_corpus_meets_targets_to_nearest_word(spark, small_data):
    source_totals = (
        source_mix(spark, small_data).groupBy("source", "target").sum("taken").collect()
    )
    assert len(source_totals) > 3 and all(
        abs(taken - target) <= 0.5 for _, target, taken in source_totals
    )
