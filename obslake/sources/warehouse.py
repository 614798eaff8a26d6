"""Published tables, stored as Parquet directories under `<root>/<layer>/<table>`.

Overwriting Parquet in place deletes the old rows before the new ones are committed, and is not possible
while the job is reading the same table. Instead, each write goes to its own directory, and a manifest
listing the table's active directories is committed once Spark has finished:

    delivery/fact_station_daily/write=1-5f0c.../dt=2024-03-01/part-....parquet
    delivery/fact_station_daily/write=2-91ab.../dt=2024-03-02/part-....parquet
    delivery/fact_station_daily/_published/2.json

A job that fails mid-write leaves the table unchanged. This module never deletes data;
`Table.unused_folders` lists what a retention job can delete. Each table supports one writer at a time.
"""

from __future__ import annotations

import datetime
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obslake.session import new_scratch_folder
from obslake.sources.catalog import register_view
from obslake.sources.folder import Folder

DEFAULT_LAYER = "analytics"

_LAYOUT_METADATA_FILE = "_layout.json"
# By default, a new warehouse gets one station bucket per `_CORES_PER_BUCKET` cores, up to the maximum.
_CORES_PER_BUCKET, _MAX_DEFAULT_BUCKETS = 16, 64


def resolve_layer_name(layer: str | None) -> str:
    """Return `layer` with surrounding whitespace stripped, or the default layer if it is blank or None."""
    return (layer or "").strip() or DEFAULT_LAYER


def days_of(rows: DataFrame) -> list[datetime.date]:
    """Collect the distinct `dt` values of `rows`. The result is bounded by the date range, not the data volume."""
    return [row.dt for row in rows.select("dt").distinct().collect()]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, layer and storage layout. With `by_day`, the table is partitioned by `dt`.

    A date that needs several files is range-partitioned on the `clustered_by` columns. Aggregations on those
    columns then benefit from partial aggregation before the shuffle, and filters on them skip files.
    With `by_station`, each date is subpartitioned by the warehouse's station buckets.
    """

    name: str
    layer: str | None = None
    by_day: bool = False
    clustered_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    by_station: bool = False


class DayBucket(NamedTuple):
    """One station bucket within a date partition. Accepted wherever a table takes a date."""

    dt: datetime.date
    bucket: int


DayPartitions = Collection[datetime.date | DayBucket]


def get_partition_dates(partitions: DayPartitions) -> list[datetime.date]:
    """Return the distinct dates of `partitions`, which may be dates or `DayBucket`s."""
    return list(
        dict.fromkeys(p.dt if isinstance(p, DayBucket) else p for p in partitions)
    )


class Batch(NamedTuple):
    """A streaming micro-batch identifier. Spark replays the batch if the query stops while processing it."""

    stream: str
    number: int


class Table:
    """A published table, versioned by manifest files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        in_catalog: bool = False,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._buckets = buckets
        self._partitioned_by = (
            ["dt", "bucket"] if buckets > 1 else ["dt"] if spec.by_day else []
        )
        self._in_catalog = in_catalog and spec.file_format == "parquet"
        self._notes = Folder(spark, f"{path}/_published")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._notes.count("*.json")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def folders(self) -> list[str]:
        """Return the paths of the current version's data directories."""
        return [f"{self.path}/{name}" for name in self._note(self.version())["folders"]]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, safe to delete once no job is using the table."""
        stored_dirs = [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("write=*")
        ]
        active_dirs = set(self.folders())
        for write_dir in {
            path.rpartition("/dt=")[0] for path in active_dirs if self.spec.by_day
        }:
            stored_dirs.remove(write_dir)
            stored_dirs += [
                f"{write_dir}/{partition}"
                for partition in self._partitions_in(write_dir)
            ]
        return sorted(set(stored_dirs) - active_dirs)

    def parts_of(self, rows: DataFrame) -> DayPartitions:
        """Return the partitions that `rows` belong to: dates, or `DayBucket`s if the table is bucketed."""
        if self._buckets == 1:
            return days_of(rows)
        return [
            DayBucket(*row)
            for row in self._with_bucket(rows)
            .select("dt", "bucket")
            .distinct()
            .collect()
        ]

    def parts_with(self, stations: DataFrame) -> DayPartitions:
        """Return the partitions containing rows for any of `stations`. Only those stations' buckets are scanned."""
        stored_df = self._scan()
        if self._buckets > 1 and "bucket" in stored_df.columns:
            buckets = [
                row.bucket
                for row in self._with_bucket(stations)
                .select("bucket")
                .distinct()
                .collect()
            ]
            stored_df = stored_df.filter(F.col("bucket").isin(buckets))
        return self.parts_of(stored_df.join(stations, "station_id", "left_semi"))

    def missing_days(
        self, partitions: DayPartitions, version: int
    ) -> list[datetime.date]:
        """Return the dates of `partitions` that have no rows at `version`. Only the manifest is read."""
        stored_partitions = {
            directory.split("/")[1] for directory in self._note(version)["folders"]
        }
        return [
            day
            for day in get_partition_dates(partitions)
            if f"dt={day}" not in stored_partitions
        ]

    def read(
        self, partitions: DayPartitions | None = None, written_after: int = 0
    ) -> DataFrame:
        """Read the current rows, optionally limited to `partitions` or to rows written after version `written_after`.

        The result is a snapshot and is unaffected by later writes.
        """
        return self._scan(partitions, written_after).drop(*self._partitioned_by[1:])

    def _scan(
        self, partitions: DayPartitions | None = None, written_after: int = 0
    ) -> DataFrame:
        manifest = self._note(self.version())
        if manifest["schema"] is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        older_dirs = set(self._note(written_after)["folders"])
        data_dirs = [name for name in manifest["folders"] if name not in older_dirs]
        if partitions is not None:
            data_dirs = list(filter(self._holds_any(partitions), data_dirs))
        if not data_dirs:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = (
            self.spark.read.format(self.spec.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        stored_df = reader.load([f"{self.path}/{name}" for name in data_dirs])
        return stored_df.select(*schema.names, *self._partitioned_by[1:])

    def replace(self, rows: DataFrame, *, grouped_by_day: bool = False) -> None:
        """Overwrite the entire table with `rows`.

        Set `grouped_by_day` to skip the shuffle when rows come directly from a log or a date-partitioned table.
        """
        self._publish(
            rows if grouped_by_day else self.grouped(rows), keep=lambda directory: False
        )

    def replace_days(
        self,
        rows: DataFrame,
        partitions: DayPartitions,
        *,
        grouped_by_day: bool = False,
    ) -> None:
        """Overwrite `partitions` with `rows`, which must all belong to them. Other partitions are not rewritten."""
        is_replaced = self._holds_any(partitions)
        partitioned_df = rows if grouped_by_day else self.grouped(rows)
        self._publish(
            partitioned_df,
            keep=lambda directory: not is_replaced(directory),
            expect=is_replaced,
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows` to the table. An already committed `batch` is skipped, so replays are idempotent."""
        if (
            batch is None
            or self._note(self.version())["batches"].get(batch.stream, -1)
            < batch.number
        ):
            self._publish(self.grouped(rows), keep=lambda directory: True, batch=batch)

    def consolidate(self, max_dirs: int = 1) -> None:
        """Compact small files by rewriting dates where appends split a partition over more than `max_dirs` writes."""
        dir_counts = Counter(
            directory.rpartition("/dt=")[2] for directory in self.folders()
        )
        fragmented_days = {
            partition.partition("/")[0]
            for partition, count in dir_counts.items()
            if count > max_dirs
        }
        if days := [datetime.date.fromisoformat(day) for day in fragmented_days]:
            self.replace_days(self.read(days), days)

    def grouped(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to reduce the number of output files."""
        if self.spec.clustered_by:
            partitioned_df = self._with_bucket(rows).repartitionByRange(
                *self._partitioned_by, *self.spec.clustered_by
            )
        elif self.spec.by_day:
            # Rebalancing produces few files per date and, unlike repartitioning, splits skewed partitions.
            partitioned_df = self._with_bucket(rows).hint(
                "rebalance", *self._partitioned_by
            )
        else:
            return rows
        return partitioned_df.select(*rows.columns)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if self._buckets == 1:
            return rows
        station_id = F.col("station_id").cast("bigint")
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64(station_id), self._buckets).cast("int")
        )

    def _holds_any(self, partitions: DayPartitions) -> Callable[[str], bool]:
        if not self.spec.by_day:
            raise ValueError(f"{self.spec.name} is not stored by day")
        names = {
            f"dt={p.dt}/bucket={p.bucket}" if isinstance(p, DayBucket) else f"dt={p}"
            for p in partitions
        }
        return lambda directory: not names.isdisjoint(
            {directory.partition("/")[2], directory.split("/")[1]}
        )

    def _partitions_in(self, path: str) -> list[str]:
        return Folder(self.spark, path).names(
            "/".join(f"{column}=*" for column in self._partitioned_by)
        )

    def _note(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"schema": None, "folders": [], "batches": {}}
        manifest = self._notes.read_note(f"{version}.json")
        if manifest is None:
            raise FileNotFoundError(f"Notes are missing from {self.path}/_published")
        return manifest

    def _write(self, rows: DataFrame, write_dir: str) -> list[str]:
        path = f"{self.path}/{write_dir}"
        writer = self._with_bucket(rows).write.format(self.spec.file_format)
        if not self.spec.by_day:
            writer.save(path)
            return [write_dir]
        writer.partitionBy(*self._partitioned_by).save(path)
        return [f"{write_dir}/{partition}" for partition in self._partitions_in(path)]

    def _publish(
        self,
        rows: DataFrame,
        keep: Callable[[str], bool],
        expect: Callable[[str], bool] = lambda directory: True,
        batch: Batch | None = None,
    ) -> None:
        version = self.version()
        previous_manifest = self._note(version)
        written_dirs = self._write(rows, f"write={version + 1}-{uuid.uuid4().hex}")
        if unexpected_dirs := [
            directory for directory in written_dirs if not expect(directory)
        ]:
            raise ValueError(f"Rows outside the days to replace: {unexpected_dirs}")
        manifest = {
            "schema": rows.schema.jsonValue(),
            "folders": [*filter(keep, previous_manifest["folders"]), *written_dirs],
            "batches": previous_manifest["batches"]
            | ({batch.stream: batch.number} if batch else {}),
        }
        self._notes.add_note(f"{version + 1}.json", manifest)
        if self._in_catalog:
            database = resolve_layer_name(self.spec.layer)
            path = Folder(self.spark, self.path).full_path()
            layout = (rows.schema, self._partitioned_by, manifest["folders"])
            register_view(self.spark, database, self.spec.name, path, *layout)


@dataclass(frozen=True)
class Warehouse:
    """The root directory for all layers, streaming checkpoints and rebuild run metadata.

    With `in_catalog`, each published table is also registered as the SQL view `<layer>.<table>`.
    """

    spark: SparkSession
    root: str
    in_catalog: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's checkpoint directory."""
        warehouse = cls(spark, new_scratch_folder(spark, "warehouse"))
        warehouse.lay_out()
        return warehouse

    def lay_out(self, station_buckets: int | None = None) -> None:
        """Set a new warehouse's station bucket count per date, so updates rewrite only the affected buckets.

        The default scales with cluster size. An existing warehouse keeps its bucket count.
        """
        root = Folder(self.spark, self.root)
        if not root.count("*"):
            default = min(
                self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET,
                _MAX_DEFAULT_BUCKETS,
            )
            root.add_note(
                _LAYOUT_METADATA_FILE,
                {"station_buckets": max(station_buckets or default, 1)},
            )
        elif station_buckets not in (None, self.station_buckets()):
            raise ValueError(
                f"{self.root} already has {self.station_buckets()} station buckets"
            )

    def station_buckets(self) -> int:
        """Return the bucket count set by `lay_out`, or 1 if none was set."""
        return (
            Folder(self.spark, self.root).read_note(_LAYOUT_METADATA_FILE) or {}
        ).get("station_buckets", 1)

    def path(self, spec: TableSpec) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{resolve_layer_name(spec.layer)}/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been published."""
        buckets = self.station_buckets() if spec.by_station else 1
        return Table(self.spark, self.path(spec), spec, self.in_catalog, buckets)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/_streams/{stream_name}"

    def run_folder(self, run_id: str) -> Folder:
        """Return the directory where a rebuild records its completed steps."""
        return Folder(self.spark, f"{self.root}/_runs/{run_id}")
