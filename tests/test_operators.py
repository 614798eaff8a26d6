"""Test the generic operators against plain Python results, including code paths normally reached only at scale."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from obslake.functions.clock import make_hour_interval
from obslake.operators.checks import (
    DataQualityError,
    NotNull,
    Unique,
    failing_rows,
    require_checks_pass,
    run_checks,
)
from obslake.operators.clipping import sigma_clip
from obslake.operators.components import with_component
from obslake.operators.documents import explode_json
from obslake.operators.latest import latest_per_key
from obslake.operators.lookup import left_lookup, estimate_size_bytes, skew_aware_lookup
from obslake.operators.merge import label_changes, merge_rows
from obslake.operators.ranks import exact_percentiles
from obslake.operators.sequences import (
    find_change_point,
    join_as_of,
    with_adjacent,
    with_previous,
    with_run_start,
)
from tests.compare import to_sorted_rows
from tests.rows import make_ts, make_df, make_date


def test_latest_per_key_keeps_entire_row_and_sorts_nulls_lowest(spark):
    rows = [
        (1, 1, 9),
        (1, 2, None),
        (2, 5, None),
        (2, 5, -1),
        (2, None, 7),
        (None, 1, 1),
        (None, 1, 1),
    ]
    latest_df = latest_per_key(
        make_df(spark, "id int, load int, value int", rows), ["id"], ["load", "value"]
    )
    assert to_sorted_rows(latest_df) == [(None, 1, 1), (1, 2, None), (2, 5, -1)]


def test_explode_json_keeps_rows_without_members(spark):
    json_df = make_df(
        spark,
        "id int, text string",
        enumerate(['{"b": 1, "a": 2}', "[5]", "{}", "3", None]),
    )
    exploded_df = explode_json(json_df, F.parse_json("text"), key="key", value="value")
    assert to_sorted_rows(
        exploded_df.select("id", "key", F.col("value").cast("int"))
    ) == [
        *[(0, "a", 2), (0, "b", 1), (1, None, 5)],
        *[(2, None, None), (3, None, None), (4, None, None)],
    ]


def test_merge_updates_only_from_strictly_newer_rows(spark):
    schema = "id int, load int, value string"
    target_df = make_df(spark, schema, [(key, 5, "old") for key in range(4)])
    source_df = make_df(
        spark, schema, [(1, 4, "new"), (2, 5, "new"), (3, 6, None), (4, 1, "new")]
    )
    merged_df = merge_rows(target_df, source_df, ["id"], ["load"])
    assert to_sorted_rows(label_changes(target_df, merged_df, ["id"], ["load"])) == [
        *[(0, 5, "old", "kept"), (1, 5, "old", "kept"), (2, 5, "old", "kept")],
        *[(3, 6, None, "updated"), (4, 1, "new", "inserted")],
    ]
    assert to_sorted_rows(merge_rows(target_df, source_df, ["id"]))[
        1:
    ] == to_sorted_rows(source_df)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_left_lookup_keeps_each_fact_once_with_or_without_broadcast(
    spark, max_broadcast_bytes
):
    keys = [*range(3000), *[7] * 1500, *[8] * 500, *[None] * 50]
    names = {key: f"name {key}" for key in range(1, 4000, 2)}
    facts_df = make_df(spark, "id int, key bigint", enumerate(keys))
    dimension_df = make_df(spark, "key int, name string", names.items())
    joined_df = left_lookup(facts_df, dimension_df, "key", ["id"], max_broadcast_bytes)
    assert to_sorted_rows(joined_df) == [
        (index, key, names.get(key)) for index, key in enumerate(keys)
    ]


def test_size_estimate_includes_string_bytes(spark):
    assert (
        2000
        < estimate_size_bytes(
            make_df(spark, "key int, name string", [(1, "ç" * 1000), (2, None)])
        )
        < 2100
    )


def test_checks_count_and_list_failing_rows(spark):
    df = make_df(
        spark,
        "id int, name string",
        [(1, "a"), (1, None), (2, "b"), (None, "c"), (None, "d")],
    )
    checks = [NotNull("name"), Unique(("id",)), Unique(("name",))]
    assert run_checks(df, checks) == {"not_null(name)": 1, "unique(id)": 2}
    assert to_sorted_rows(failing_rows(df, checks)) == [
        (1, None, ["not_null(name)", "unique(id)"]),
        (1, "a", ["unique(id)"]),
    ]
    with pytest.raises(
        DataQualityError, match=r"people failed not_null\(id\) on 2 rows"
    ):
        require_checks_pass(df, [NotNull("id")], "people")


def test_conditional_unique_check_requires_exactly_one_matching_row_per_key(spark):
    df = make_df(
        spark,
        "id int, marked boolean",
        [(1, True), (1, False), (2, False), (3, True), (3, True)],
    )
    assert to_sorted_rows(Unique(("id",), where="marked").offending_keys(df)) == [
        (2, 1),
        (3, 2),
    ]


def make_time_series_df(spark, timestamps):
    return make_df(
        spark,
        "id int, ts timestamp_ntz, place int",
        [(1, ts, index) for index, ts in enumerate(timestamps)],
    )


def test_with_previous_links_rows_across_hourly_buckets_of_any_size(spark):
    timestamps = [
        make_ts(1, 23),
        *(make_ts(2, 0, second) for second in range(4)),
        make_ts(9, 1),
        make_ts(10, 1),
        make_ts(10, 1.5),
    ]
    lagged_df = with_previous(
        make_time_series_df(spark, timestamps), ["id"], "ts", ["place"]
    )
    assert to_sorted_rows(lagged_df.select("ts", "previous.place")) == list(
        zip(timestamps, [None, *range(7)], strict=True)
    )


def test_with_adjacent_links_rows_across_midnight_within_max_gap(spark):
    timestamps = [
        make_ts(1, 23),
        make_ts(2, 0),
        make_ts(2, 5),
        make_ts(2, 6),
        make_ts(2, 7),
        make_ts(9, 1),
        make_ts(10, 1),
        make_ts(10, 2, 0.5),
    ]
    adjacent_df = with_adjacent(
        make_time_series_df(spark, timestamps),
        ["id"],
        "ts",
        "place",
        make_hour_interval(1),
    )
    expected_neighbours = [(None, 1), (0, None), (None, 3), (2, 4), (3, None)]
    assert [row[3:] for row in to_sorted_rows(adjacent_df)] == expected_neighbours + [
        (None, None)
    ] * 3


def test_run_ends_at_gap_or_value_change(spark):
    df = make_df(
        spark,
        "id int, step int, value int",
        [(1, 1, 5), (1, 2, 5), (1, 3, 6), (1, 5, 6), (2, 6, 6)],
    )
    assert [
        row[-1]
        for row in to_sorted_rows(with_run_start(df, ["id"], "step", same=["value"]))
    ] == [1, 1, 3, 5, 6]


def test_as_of_join_never_uses_future_version(spark):
    df = make_df(
        spark,
        "id int, dt date",
        [
            (1, make_date(1)),
            (1, make_date(2)),
            (1, make_date(4)),
            (1, make_date(4)),
            (1, make_date(9)),
            (2, make_date(9)),
        ],
    )
    versions_df = make_df(
        spark,
        "id int, since date, name string",
        [(1, make_date(2), "first"), (1, make_date(5), None)],
    )
    matched_versions = [
        row[2:]
        for row in to_sorted_rows(join_as_of(df, versions_df, "id", "dt", "since"))
    ]
    assert matched_versions == [
        (None, None),
        *[(make_date(2), "first")] * 3,
        (make_date(5), None),
        (None, None),
    ]


def test_change_point_ties_resolve_to_earliest_split(spark):
    series = {1: [0, 0, 0, 0, 2, 2], 2: [0.1] * 6, 3: [1, 2, 3]}
    rows = [
        (key, step, float(value))
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    change_points_df = find_change_point(
        make_df(spark, "id int, step int, value double", rows),
        ["id"],
        "step",
        "value",
        min_side=2,
    )
    assert to_sorted_rows(
        change_points_df.select("id", "step", F.round("shift", 9))
    ) == [(1, 4, 2.0), (2, 2, 0.0)]


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    rows = [
        (key, value, rng.randint(1, 9))
        for key, size in enumerate([1, 2, 20, 500])
        for value in rng.sample(range(-50_000, 50_000), size)
    ]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    result_df = exact_percentiles(
        make_df(spark, "id int, value bigint, n bigint", rows),
        "id",
        "value",
        "n",
        percentiles,
    )
    sorted_groups = [
        sorted(value for row_key, value, n in rows if row_key == key for _ in range(n))
        for key in range(4)
    ]
    assert to_sorted_rows(result_df) == [
        (
            key,
            *(
                values[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in enumerate(sorted_groups)
    ]


@pytest.mark.parametrize("max_packed", [1, 10_000])
def test_sigma_clip_iterates_until_convergence(spark, max_packed):
    rng = random.Random(2)
    groups = [
        [4.0],
        [0.1] * 7,
        [1.0] * 30 + [2.0],
        [round(rng.random(), 2) for _ in range(90)] + [9.0, 1e3, -1e6],
    ]
    df = make_df(
        spark,
        "id int, value double",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    for row, values in zip(
        to_sorted_rows(sigma_clip(df, ["id"], "value", max_packed=max_packed)),
        groups,
        strict=True,
    ):
        inliers, previous_inliers = values, None
        while len(inliers) > 1 and inliers != previous_inliers:
            previous_inliers, mean, threshold = (
                inliers,
                statistics.mean(inliers),
                3 * statistics.stdev(inliers),
            )
            inliers = [
                value for value in previous_inliers if abs(value - mean) <= threshold
            ]
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        assert row[1:] == pytest.approx(
            (
                len(values),
                len(inliers),
                statistics.mean(inliers),
                stddev,
                min(inliers),
                max(inliers),
            )
        )


@pytest.mark.parametrize("chunk_edges", [7, 100_000])
def test_connected_components_span_long_chains_and_hubs(spark, chunk_edges):
    nodes = random.Random(3).sample(range(-5000, 5000), 500)
    chain = nodes[:300]
    star = nodes[300:480]
    ring = nodes[480:490]
    isolated = nodes[490:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [*zip(ring, ring[1:] + ring[:1], strict=True)] * 2
    nodes_df = make_df(spark, "node bigint", [[node] for node in nodes])
    labelled_df = with_component(
        nodes_df, "node", make_df(spark, "a bigint, b bigint", edges), chunk_edges
    )
    components = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == sorted(
        [*map(sorted, (chain, star, ring)), *([node] for node in isolated)]
    )


def test_skew_aware_lookup_matches_left_join_and_spreads_hot_key_across_partitions(
    spark,
):
    row_id = F.col("id")
    facts_df = spark.range(90_000).withColumn(
        "key", F.when(row_id % 3 == 0, -1).when(row_id > 1, row_id % 50)
    )
    dimension_df = spark.range(-1, 40).select(
        row_id.alias("key"), (row_id * 2).alias("value")
    )
    joined_df = skew_aware_lookup(
        facts_df, dimension_df, "key", ["id"], rows_per_part=5000
    )
    assert to_sorted_rows(joined_df.select("id", "key", "value")) == to_sorted_rows(
        facts_df.join(dimension_df, "key", "left").select("id", "key", "value")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
        assert (
            partition_ids_df.filter("key = -1 and value = -2")
            .select("task")
            .distinct()
            .count()
            > 1
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
