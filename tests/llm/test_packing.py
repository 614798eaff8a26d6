"""Tests for sequence packing: lossless token id round trips, valid placements and near-optimal sequence counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from obslake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from obslake.llm.packing_plan import plan_packing
from obslake.llm.queries import packed_pieces
from tests.compare import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.llm.test_tokens import get_reference_token_ids
from tests.rows import make_df


def count_sequences(placements, capacity):
    """Count the sequences in (sequence_id, offset, length) placements, asserting no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, groups=512, small_share=1 / 16):
    runs = plan_packing(Counter(lengths), capacity, groups, small_share)
    ranked = [
        (run, rank) for run in runs for rank in range(run.first_rank, run.end_rank)
    ]
    expected = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((run.length, rank) for run, rank in ranked) == sorted(expected)
    slots = (
        (run, *divmod(rank - run.first_rank, run.per_sequence)) for run, rank in ranked
    )
    placements = [
        (
            run.first_sequence + seq_index,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run, seq_index, slot in slots
    ]
    return count_sequences(placements, capacity)


def test_random_histograms_yield_valid_plans_and_small_pieces_match_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(sizes, k=rng.randint(0, 90))
        count_planned_sequences(lengths, capacity, rng.randint(1, 20), rng.random() / 2)
        free_space = []
        for length in sorted(lengths, reverse=True):
            free_space += (
                [] if any(space >= length for space in free_space) else [capacity]
            )
            free_space[
                free_space.index(min(space for space in free_space if space >= length))
            ] -= length
        assert count_planned_sequences(lengths, capacity, small_share=1) == len(
            free_space
        )


def test_configuration_packing_is_optimal_on_best_fit_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_planned_sequences(lengths, 100, small_share=1) == 1100
    assert count_planned_sequences(lengths, 100, groups=5) == 900


def test_realistic_histogram_wastes_under_half_a_percent():
    lengths = (
        np.random.default_rng(3).lognormal(6.5, 1, 50_000).astype(int) % 1024 + 1
    ).tolist()
    assert count_planned_sequences(lengths, 1024) <= 1.005 * sum(lengths) / 1024


def test_plan_size_is_bounded_for_a_trillion_pieces():
    runs = plan_packing(dict.fromkeys(range(1, 1024), 10**9), 1024, 512, 1 / 16)
    assert (
        len(runs) < 10_000
        and sum(run.end_rank - run.first_rank for run in runs) == 1023 * 10**9
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), capacity=100
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=100)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 100
    ) == len(sequences)
    assert {(row.key, row.row, row["a.b"]) for row in rows} == {("key", "row", "a.b")}

    expected = Counter()
    for (doc_id, _), ids in zip(
        EDGE_CASE_ROWS,
        get_reference_token_ids([text or "" for _, text in EDGE_CASE_ROWS]),
    ):
        bounds = [0, *range(len(ids) % 100 + 1, len(ids) + 2, 100)]
        expected.update(
            (doc_id, n, bounds[n], *[*ids, 2][bounds[n] : bounds[n + 1]])
            for n in range(len(bounds) - 1)
        )
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in rows
    ]
    assert Counter(actual) == expected


def test_duplicate_rows_get_distinct_placements(spark):
    pieces_df = make_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, 3)] * 3000
    )
    packed_df = pack_pieces(pieces_df.repartition(4), capacity=10)
    assert (
        count_sequences(
            to_sorted_rows(packed_df.select("sequence_id", "offset", "length")), 10
        )
        == 1000
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, n) for n in (None, 0, 5, 1025)],
            )
        )


def test_sample_corpus_packs_efficiently_with_correct_checksums(spark, small_data):
    rows = packed_pieces(spark, small_data).collect()
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(texts, get_reference_token_ids(list(texts.values())))
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == (
        total_tokens := sum(map(len, ids_by_doc.values()))
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert count_sequences(placements, 1024) <= math.ceil(total_tokens / 1024 * 1.03)


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 50), ("1m", 15)])
def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, request, chosen, most_rows
):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["id"][:1], "length": [batch.num_rows]}
            )

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    if chosen:
        spark.conf.set(config_key, chosen)
    texts_df = spark.range(300, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("word "), 20_000)
    )
    rows = pack_pieces(
        texts_df.mapInArrow(get_batch_sizes, "doc_id long, length long"),
        keys=["doc_id"],
    ).collect()
    assert (
        sum(row.length for row in rows) == 300
        and max(row.length for row in rows) <= most_rows
    )
    assert spark.conf.get(config_key, None) == chosen
