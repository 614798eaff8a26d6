"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast threshold for tables that grow with the corpus. Operators measure the table before broadcasting it.
MAX_BROADCAST_BYTES = 32 * 2**20
_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory `<table_name>.parquet`.

    A small table with few files may be a single row group, which would be processed by one core. Such tables are
    repartitioned to the default parallelism. All others keep their scan partitioning.
    """
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    files = df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if 0 < len(files) < n_cores:
        size_bytes = (
            spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
        )
        if size_bytes <= n_cores * _SMALL_BYTES_PER_CORE:
            return df.repartition(n_cores)
    return df
