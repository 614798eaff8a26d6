"""Fixed-radius neighbour operations that avoid shuffling station pairs.

Space is partitioned into cubes several radii wide, and dense cubes are split further by station. Each resulting
*tile* receives the rows of the stations it owns and of the surrounding halo, in time buckets that are shorter in
denser areas. Pairwise computation happens within each task, so shuffle size scales with the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions import geo
from obslake.operators.lookup import salted_lookup
from obslake.session import materialize, distribute_package

# Stations within this distance are assumed to have the same weather.
NEARBY_KM = 30.0

_CUBE_RADII = 4
# Row and slot limits used to size each tile's time buckets.
_PATCH_ROWS, _PATCH_SLOTS = 2**19, 512
# Number of pairwise distances computed per batch.
_MAX_PAIRS_PER_BATCH = 2**21
_MARGIN_KM = 1e-6
_CLIQUE_BITS = 21

NeighbourAggregator = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]
"""A function that computes aggregates for the stations a tile owns.

Takes the owned stations' values (station by slot), all values, and a neighbour mask (owned station by station).
"""


class _TileMatrix:
    """A station-by-slot matrix of one tile's rows in one time bucket, with NaN for missing rows."""

    def __init__(self, rows: pa.Table, chord_km: float) -> None:
        self.rows, self._reach = rows, chord_km
        self.station_ids, first_row_idx, station_idx = np.unique(
            rows["station_id"], return_index=True, return_inverse=True
        )
        self.slots, slot_idx = np.unique(rows["_slot"], return_inverse=True)
        self.row_numbers = np.full((len(first_row_idx), len(self.slots)), -1)
        self.row_numbers[station_idx, slot_idx] = np.arange(rows.num_rows)
        self.values = np.where(
            self.row_numbers >= 0, rows["_value"].to_numpy()[self.row_numbers], np.nan
        )
        self.cliques = rows["_clique"].to_numpy()[first_row_idx]
        self._own = np.flatnonzero(rows["_is_own"].to_numpy()[first_row_idx])
        points = np.column_stack(
            [rows[f"_{axis}"].to_numpy()[first_row_idx] for axis in geo.AXES]
        )
        self._points = points - points[0]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of owned station indices, each with a mask of the other stations within the radius."""
        squared_norms = (self._points**2).sum(axis=1)
        for owned_idx in np.array_split(
            self._own, len(self._own) * len(squared_norms) // _MAX_PAIRS_PER_BATCH + 1
        ):
            is_neighbour = (
                squared_norms - 2 * self._points[owned_idx] @ self._points.T
                <= (self._reach**2 - squared_norms[owned_idx])[:, None]
            )
            is_neighbour[np.arange(len(owned_idx)), owned_idx] = False
            yield owned_idx, is_neighbour


@dataclass(frozen=True)
class Neighbourhoods:
    """A spatial index of each station's neighbours within a fixed radius.

    stations: each `station_id` and its `clique`, a group of stations that are all mutual neighbours.
    placements: one row per station and tile that needs its data.

    Input DataFrames must have at most one row per `station_id` and integer time `slot`. Rows for
    stations without a position are dropped.
    """

    stations: DataFrame
    placements: DataFrame
    reach: float

    def summarise(
        self,
        df: DataFrame,
        slot: Column,
        value: Column,
        aggregator: NeighbourAggregator,
        agg_schema: str,
    ) -> DataFrame:
        """Add the columns in `agg_schema` by applying `aggregator` to the neighbours' `value` in the same slot.

        Rows whose last aggregate is NaN are dropped.
        """
        input_columns = df.columns
        agg_columns = [field.split()[0] for field in agg_schema.split(",")]

        def aggregate_tile(tile: _TileMatrix) -> Iterator[pa.Table]:
            for owned_idx, is_neighbour in tile.neighbours():
                aggregates = aggregator(
                    tile.values[owned_idx], tile.values, is_neighbour
                )
                is_valid = (tile.row_numbers[owned_idx] >= 0) & ~np.isnan(
                    aggregates[-1]
                )
                input_rows = tile.rows.select(input_columns).take(
                    tile.row_numbers[owned_idx][is_valid]
                )
                yield pa.table(
                    [*input_rows.columns, *(agg[is_valid] for agg in aggregates)],
                    [*input_columns, *agg_columns],
                )

        return self._per_patch(
            df,
            slot,
            value,
            aggregate_tile,
            f"{df.schema.toNullable().toDDL()}, {agg_schema}",
        )

    def links(self, df: DataFrame, slot: Column) -> DataFrame:
        """Return edges between cliques `a` and `b` whose neighbouring stations have rows in the same `slot`.

        Individual station pairs are not emitted.
        """

        def find_clique_edges(tile: _TileMatrix) -> Iterator[pa.Table]:
            has_row = tile.row_numbers >= 0
            edge_batches = [np.empty((0, 3), np.int64)]
            for owned_idx, is_neighbour in tile.neighbours():
                for clique in np.unique(tile.cliques[is_neighbour.any(axis=0)]):
                    in_clique = tile.cliques == clique
                    in_lower_clique = tile.cliques[owned_idx] < clique
                    has_neighbour = (
                        is_neighbour[np.ix_(in_lower_clique, in_clique)]
                        @ has_row[in_clique].astype(np.float32)
                        > 0
                    )
                    station_idx, slot_idx = np.nonzero(
                        has_neighbour & has_row[owned_idx[in_lower_clique]]
                    )
                    edges = [
                        tile.slots[slot_idx],
                        tile.cliques[owned_idx[in_lower_clique][station_idx]],
                        np.full(len(slot_idx), clique),
                    ]
                    edge_batches.append(np.unique(np.column_stack(edges), axis=0))
            yield pa.table(
                list(np.unique(np.vstack(edge_batches), axis=0).T), ["slot", "a", "b"]
            )

        station_slots = df.select("station_id", slot.alias("slot"))
        return self._per_patch(
            station_slots,
            F.col("slot"),
            F.lit(0),
            find_clique_edges,
            "slot long, a long, b long",
        )

    def pairs(self) -> DataFrame:
        """Return each pair of neighbours once, with the lower id as `station_a` and the higher as `station_b`."""

        def find_pairs(tile: _TileMatrix) -> Iterator[pa.Table]:
            ids = tile.station_ids
            for owned_idx, is_neighbour in tile.neighbours():
                a_idx, b_idx = np.nonzero(is_neighbour & (ids[owned_idx, None] < ids))
                yield pa.table(
                    {"station_a": ids[owned_idx[a_idx]], "station_b": ids[b_idx]}
                )

        return self._per_patch(
            self.stations,
            F.lit(0),
            F.lit(0),
            find_pairs,
            "station_a long, station_b long",
        )

    def _per_patch(
        self,
        df: DataFrame,
        slot: Column,
        value: Column,
        tile_fn: Callable[[_TileMatrix], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        distribute_package(df.sparkSession)
        chord_km = self.reach

        def process_group(table: pa.Table) -> pa.Table:
            return pa.concat_tables(tile_fn(_TileMatrix(table, chord_km)))

        return (
            df.withColumns({"_slot": slot.cast("long"), "_value": value.cast("double")})
            .join(self.placements, "station_id")
            .withColumn("_stretch", F.floor(F.col("_slot") / F.col("_slots")))
            .groupBy("_cube", "_part", "_stretch")
            .applyInArrow(process_group, schema)
        )


def count_and_sum_neighbours(
    values: np.ndarray, is_neighbour: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of non-NaN neighbour values for each station and slot."""
    weights = is_neighbour.astype(float)
    has_value = ~np.isnan(values)
    return (weights @ has_value).astype(np.int64), weights @ np.nan_to_num(values)


def to_points(positions: DataFrame) -> DataFrame:
    """Convert positions to a materialized DataFrame of `station_id` and Cartesian `point`."""
    point = geo.make_point(F.col("longitude"), F.col("latitude"))
    return materialize(positions.select("station_id", point.alias("point")))


def find_neighbourhoods(
    points: DataFrame, radius_km: float, crowd: int = 4096
) -> Neighbourhoods:
    """Build exact neighbourhoods from the output of `to_points`, with one tile per `crowd` stations in each cube."""
    point = F.col("point")
    chord_km = geo.arc_to_chord_km(radius_km)
    # A cube with this edge length has a diagonal shorter than the radius, so its stations form a clique.
    clique_edge_km = (chord_km - _MARGIN_KM) / math.sqrt(3)
    if clique_edge_km * 2**_CLIQUE_BITS <= 2 * geo.EARTH_RADIUS_KM:
        raise ValueError(f"A radius of {radius_km} km is too small.")
    cell = geo.get_grid_cell(point, clique_edge_km)
    clique = sum(
        F.shiftleft(cell[axis], _CLIQUE_BITS * axis_idx)
        for axis_idx, axis in enumerate(geo.AXES)
    )

    edge_km = _CUBE_RADII * chord_km
    station_cubes = points.withColumn(
        "_cube",
        F.explode(geo.get_nearby_grid_cells(point, chord_km + _MARGIN_KM, edge_km)),
    ).withColumn("inside", F.col("_cube") == geo.get_grid_cell(point, edge_km))
    cube_sizes = station_cubes.groupBy("_cube").agg(
        F.ceil(F.count_if("inside") / crowd).alias("parts"),
        F.least(F.ceil(_PATCH_ROWS / F.count("*")), F.lit(_PATCH_SLOTS)).alias(
            "_slots"
        ),
    )
    placements = (
        salted_lookup(station_cubes, cube_sizes, ["_cube"], ["station_id"])
        .filter(F.col("parts") > 0)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "station_id",
            "_cube",
            "_part",
            "_slots",
            (
                F.col("inside")
                & (F.pmod(F.xxhash64("station_id"), "parts") == F.col("_part"))
            ).alias("_is_own"),
            clique.alias("_clique"),
            *(point[axis].alias(f"_{axis}") for axis in geo.AXES),
        )
    )
    return Neighbourhoods(
        points.select("station_id", clique.alias("clique")),
        materialize(placements),
        chord_km,
    )
