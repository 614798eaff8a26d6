"""Station network layout: k-nearest-neighbour search and connected groups of stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions import geo
from obslake.operators.components import with_component
from obslake.operators.latest import top_per_key
from obslake.operators.lookup import salted_lookup
from obslake.plans.typed_logs import read_station_positions
from obslake.session import materialize
from obslake.spatial.neighbourhoods import to_points, find_neighbourhoods

# Cubes at grid level n have an edge length of 2**n km, ranging from 4 mm to more than the Earth's diameter.
_LEVELS = range(-18, 15)
_MILLIMETRE_DIGITS = 6
_TIE_MARGIN_KM = 3e-6


def nearest_neighbours(positions: DataFrame, k: int = 5) -> DataFrame:
    """Return each station's exact `k` nearest neighbours, with no distance limit.

    Distances are compared to the millimetre, and ties are broken by the lowest station id.

    The smallest enclosing cube with enough stations gives an upper bound on a location's search radius.
    Only nearby cubes of that size are searched: small ones where the network is dense and large ones
    where it is sparse. Co-located stations share one search.
    """
    points = to_points(positions)
    point = F.col("point")
    edge_km = F.pow(F.lit(2.0), "level")
    # Among co-located stations, only the k + 1 lowest ids can be nearest neighbours of any station.
    spatial_index = (
        top_per_key(points, ["point"], [F.asc("station_id")], k + 1, "on_spot")
        .withColumn("level", F.explode(F.lit(list(_LEVELS))))
        .withColumn("cube", geo.get_grid_cell(point, edge_km))
    )
    search_cubes = materialize(
        _compute_search_radii(spatial_index, k)
        .withColumn(
            "level", F.least(F.ceil(F.log2("reach")).cast("int"), F.lit(_LEVELS[-1]))
        )
        .withColumn(
            "cube", F.explode(geo.get_nearby_grid_cells(point, F.col("reach"), edge_km))
        )
    )
    neighbour_points = spatial_index.select(
        "level", "cube", F.col("station_id").alias("neighbour_id"), point.alias("other")
    )
    candidates = (
        salted_lookup(
            neighbour_points, search_cubes, ["level", "cube"], ["neighbour_id"]
        )
        .filter(geo.euclidean_km(point, F.col("other")) <= F.col("reach"))
        .select(
            "point",
            "neighbour_id",
            geo.great_circle_km(point, F.col("other")).alias("distance_km"),
        )
    )
    order_by = [F.round("distance_km", _MILLIMETRE_DIGITS), F.col("neighbour_id")]
    nearest_per_point = top_per_key(candidates, ["point"], order_by, k + 1, "place")
    station_pairs = salted_lookup(
        points, nearest_per_point, ["point"], ["station_id"]
    ).filter("station_id != neighbour_id")
    nearest = top_per_key(station_pairs, ["station_id"], order_by, k, "place")
    return nearest.select("station_id", "place", "neighbour_id", "distance_km")


def _compute_search_radii(spatial_index: DataFrame, k: int) -> DataFrame:
    """Return each `point` with a search radius (`reach`) that covers more than `k` stations, or all of them.

    Only stations in cubes with at most `k` stations are joined to their parent cube. This limits the join
    to `k` rows from each of a cube's eight children, regardless of how many stations it contains.
    """
    point, level = F.col("point"), F.col("level")
    dense_cubes = (
        spatial_index.groupBy("level", "cube")
        .agg(F.count("*").alias("size"), geo.bounding_box(point).alias("box"))
        .filter((F.col("size") > k) | (level == _LEVELS[-1]))
    )
    radii = (
        top_per_key(
            spatial_index, ["level", "cube"], [F.asc("station_id")], k + 1, "in_cube"
        )
        .withColumn("known", F.count("*").over(Window.partitionBy("level", "cube")))
        .filter((F.col("known") <= k) & (F.col("on_spot") == 1))
        .select(
            point,
            (level + 1).alias("level"),
            geo.get_grid_cell(F.col("cube"), 2).alias("cube"),
        )
        .join(dense_cubes.hint("merge"), ["level", "cube"])
        .select(point, geo.max_distance_to_box(point, F.col("box")).alias("reach"))
    )
    # A point with no match in `radii` already has enough stations in its finest-level cube.
    finest_diagonal = F.lit(math.sqrt(3) * 2.0 ** _LEVELS[0])
    distinct_points = spatial_index.filter(
        (level == _LEVELS[0]) & (F.col("on_spot") == 1)
    ).select(point)
    search_radius = F.coalesce("reach", finest_diagonal) + _TIE_MARGIN_KM
    return distinct_points.join(radii, "point", "left").withColumn(
        "reach", search_radius
    )


def linked_groups(positions: DataFrame, link_km: float = 10.0) -> DataFrame:
    """Group stations into connected components, linking those at most `link_km` apart.

    Each group is identified by its lowest station id.
    """
    neighbourhoods = find_neighbourhoods(to_points(positions), link_km)
    stations = neighbourhoods.stations
    labelled = materialize(
        with_component(
            stations, "clique", neighbourhoods.links(stations, slot=F.lit(0))
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_lookup(labelled, groups, ["component"], ["station_id"]).select(
        "station_id", "group_id", "group_size"
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours, for use as fallbacks and in cross-checks."""
    return nearest_neighbours(read_station_positions(spark, data_dir))


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by links of at most 10 km to identify dense clusters and isolated stations."""
    return linked_groups(read_station_positions(spark, data_dir))
