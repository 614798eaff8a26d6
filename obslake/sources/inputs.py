"""The five input tables, with explicit schemas. All timestamps are UTC wall-clock times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.clock import to_utc_wall_clock

# Pass `catalog:weather.` as the data directory to read the tables `weather.<name>`, or `catalog:` to read `<name>`.
CATALOG_PREFIX = "catalog:"
_STREAM_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Input:
    """A file or directory `<name>.parquet` in the data directory, or a catalog table `<name>`; see `CATALOG_PREFIX`."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        if data_dir.startswith(CATALOG_PREFIX):
            return self._declared(
                spark.read.table(data_dir.removeprefix(CATALOG_PREFIX) + self.name)
            )
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream. A file backlog is processed in micro-batches sized to the cluster."""
        if data_dir.startswith(CATALOG_PREFIX):
            return self._declared(
                spark.readStream.table(
                    data_dir.removeprefix(CATALOG_PREFIX) + self.name
                )
            )
        batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                F.col(name).cast(dtype)
                for name, dtype in map(str.split, self.schema.split(","))
            )
        )


FEED_RESPONSES = Input(
    "feed_responses",
    "fetch_id bigint, feed string, fetched_at timestamp_ntz, http_status int, body string",
)
OBSERVATIONS_RAW = Input(
    "observations_raw",
    "ingested_at timestamp_ntz, dt date, hour string, payload string",
)
STATIONS_RAW = Input(
    "stations_raw", "ingested_at timestamp_ntz, dt date, payload string"
)
READING_LOG = Input(
    "reading_log",
    "station_id bigint, observation_ts timestamp_ntz, intensidade_vento_km double, temperatura double, "
    "radiacao double, id_direcc_vento int, prec_acumulada double, intensidade_vento double, "
    "humidade double, pressao double, ingested_at timestamp_ntz",
)
STATION_LOG = Input(
    "station_log",
    "station_id bigint, station_name string, longitude double, latitude double, dt date, ingested_at timestamp_ntz",
)
INPUTS = (FEED_RESPONSES, OBSERVATIONS_RAW, STATIONS_RAW, READING_LOG, STATION_LOG)


def read_landed_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's documents, one per file, into the `FEED_RESPONSES` schema.

    The file's modification time is used as the fetch time. The fetch ID is a hash of the path and
    modification time, so IDs are stable across reads.
    """
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return spark.read.text(
        landing_dir, wholetext=True, recursiveFileLookup=True
    ).select(
        F.xxhash64(path, modified_at).alias("fetch_id"),
        F.lit(feed).alias("feed"),
        to_utc_wall_clock(modified_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
