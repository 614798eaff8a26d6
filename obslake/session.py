"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Defaults that help the jobs scale. Each applies only if neither the cluster nor the caller sets it.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the station network, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# In local mode the data is small, and Spark's default partition sizes would leave most cores idle.
_LOCAL_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
_STARTUP_SETTINGS = {
    # A cycle has more distinct stages than the default codegen cache holds, and would recompile them every hour.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Output directory of each DataFrame returned by `materialize`. Only these paths are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings` and the recommended defaults.

    The jobs produce the same results on any other session.
    """
    spark = (
        SparkSession.builder.appName("obslake")
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    defaults = dict(SQL_DEFAULTS)
    if _is_local(spark):
        defaults |= _LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obslake-"))
    return checkpoint_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's checkpoint subdirectory, safe to delete once the application ends."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/obslake-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back, to truncate lineage and survive executor loss.

    Writing Parquet lets Spark plan later joins from the actual data size. A checkpoint would retain
    Spark's size estimate, which every join multiplies until query planning stalls in iterative jobs.

    After the write succeeds, the previous result `replacing` is released, so a loop keeps one copy of its state.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, making them and any derived DataFrames unreadable.

    Other DataFrames are ignored, even if they read the same files.
    """
    for df in dfs:
        if directory := _MATERIALIZED_PATHS.pop(df, None):
            spark = df.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def distribute_package(spark: SparkSession) -> None:
    """Add obslake to the Python workers' PYTHONPATH so they can import it from a checkout without installing it."""
    env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path]
    if package_root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
