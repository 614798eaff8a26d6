"""Test retention and cleanup of intermediate results materialized in the shared folder."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from obslake.session import materialize, release
from tests.compare import to_sorted_rows


def get_source_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_in_loop_keeps_only_latest_state(spark):
    state_df, folders = spark.range(2), []
    for _ in range(3):
        state_df = materialize(
            state_df.withColumn("id", F.col("id") + 1), replacing=state_df
        )
        folders.append(get_source_folder(state_df))
    assert to_sorted_rows(state_df) == [(3,), (4,)]
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_failed_materialize_preserves_previous_state(spark):
    state_df = materialize(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        materialize(
            state_df.select(F.raise_error("stopped").cast("long").alias("id")),
            replacing=state_df,
        )
    assert to_sorted_rows(state_df) == [(0,), (1,)]


def test_release_deletes_files_only_for_dataframe_returned_by_materialize(
    spark, tmp_path
):
    spark.range(2).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    materialized_df = materialize(input_df, replacing=input_df)
    folder = get_source_folder(materialized_df)
    release(input_df, materialized_df.select("id"), spark.read.parquet(str(folder)))
    assert to_sorted_rows(input_df) == to_sorted_rows(materialized_df) == [(0,), (1,)]
    release(materialized_df, materialized_df)
    assert not folder.exists() and folder.parent.exists()
