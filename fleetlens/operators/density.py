"""Exact density-based clustering (DBSCAN) of geographic coordinates.

Space is partitioned into a grid of cubes small enough that all points in a cube are neighbours (Gan
and Tao, "DBSCAN revisited", 2015). A cube with enough points is *dense*: its points are core points
of the same cluster and are never compared with each other, regardless of their number. The remaining
*sparse* cubes hold only a few points each, which bounds the number of comparisons per point.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.geo import EARTH_RADIUS_KM, to_cartesian_metres
from fleetlens.operators.graph import with_component
from fleetlens.operators.joins import join_lookup

_AXES = ("x", "y", "z")
# Just over the square root of 3, so that a cube's diagonal is shorter than the radius.
_CUBES_PER_RADIUS = 1.75
# Number of points per cube that are compared directly before the cube is subdivided.
REPRESENTATIVES_PER_CUBE = 32
_SUBDIVISION_FACTOR = 4
# Smallest distance, in metres, that double-precision coordinates can resolve.
_RESOLUTION = 1e-9


def cluster_by_density(
    locations: DataFrame,
    radius_metres: float,
    min_neighbours: int,
    sample_size: int = REPRESENTATIVES_PER_CUBE,
) -> DataFrame:
    """Cluster (``id``, ``latitude``, ``longitude``) rows with DBSCAN; ids must be unique.

    Returns ``id``, ``role`` ('core', 'border' or 'noise') and ``cluster``, the minimum id among the
    cluster's core points. A border point is assigned to the neighbouring cluster with the lowest id.
    """
    diameter = 2000 * EARTH_RADIUS_KM
    chord_radius = diameter * math.sin(radius_metres / diameter)
    cube_size = chord_radius / _CUBES_PER_RADIUS
    points = materialize(_assign_cubes(locations, cube_size, min_neighbours))
    dense_points = points.filter("dense")

    neighbours = materialize(_find_sparse_point_neighbours(points, chord_radius))
    is_core = F.sum("points") >= min_neighbours
    sparse_cores = (
        neighbours.groupBy("id", "node")
        .agg(is_core.alias("core"))
        .filter("core")
        .select("id", "node")
    )
    neighbours = _with_core_node(neighbours, sparse_cores)

    sparse_edges = neighbours.join(sparse_cores, "id", "left_semi").select(
        "node", "core_node"
    )
    edges = sparse_edges.union(
        _find_connected_cube_pairs(dense_points, cube_size, chord_radius, sample_size)
    )
    clusters = materialize(
        _cluster_cubes(dense_points.select("id", "node").union(sparse_cores), edges)
    )

    role = (
        F.when(is_core, "core")
        .when(F.count("cluster") > 0, "border")
        .otherwise("noise")
    )
    sparse_roles = (
        join_lookup(
            neighbours,
            clusters.withColumnRenamed("node", "core_node"),
            ["core_node"],
            "left",
        )
        .groupBy("id")
        .agg(role.alias("role"), F.min("cluster").alias("cluster"))
    )
    return materialize(
        sparse_roles.union(
            join_lookup(dense_points, clusters, ["node"]).select(
                "id", F.lit("core"), "cluster"
            )
        )
    )


def _assign_cubes(
    locations: DataFrame, cube_size: float, min_neighbours: int
) -> DataFrame:
    """Return each point with its position ``at``, its ``cube``, and the cube's ``node`` (minimum id) and ``dense`` flag."""
    position = _build_axis_struct(to_cartesian_metres("latitude", "longitude").get)
    points = locations.select("id", position.alias("at")).withColumn(
        "cube", _cube_index(cube_size)
    )
    cubes = points.groupBy("cube").agg(
        F.min("id").alias("node"), (F.count("*") >= min_neighbours).alias("dense")
    )
    return join_lookup(points, cubes, ["cube"])


def _with_core_node(neighbours: DataFrame, sparse_cores: DataFrame) -> DataFrame:
    """Add ``core_node``: the neighbour's cube if the neighbour is a core point, else null."""
    core_flags = sparse_cores.select(
        F.col("id").alias("other_id"), F.lit(True).alias("other_core")
    )
    core_node = F.when(
        F.col("other_id").isNull() | F.col("other_core"), F.col("other_node")
    )
    return join_lookup(neighbours, core_flags, ["other_id"], "left").withColumn(
        "core_node", core_node
    )


def _cluster_cubes(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``cluster`` of every ``node`` that contains a core point."""
    cubes = with_component(
        core_points.groupBy("node").agg(F.min("id").alias("least_core")), "node", edges
    )
    cluster_ids = cubes.groupBy("component").agg(F.min("least_core").alias("cluster"))
    return join_lookup(cubes, cluster_ids, ["component"]).select("node", "cluster")


def _build_axis_struct(axis_expr: Callable[[str], Column]) -> Column:
    return F.struct(*(axis_expr(axis).alias(axis) for axis in _AXES))


def _cube_index(cube_size: float) -> Column:
    return _build_axis_struct(lambda axis: F.floor(F.col("at")[axis] / cube_size))


def _parent_cube(cube: Column) -> Column:
    """Return the index of the cube that contains ``cube`` and has four times its side length."""
    return _build_axis_struct(lambda axis: F.shiftright(cube[axis], 2))


def _neighbouring_parent_cubes(cube: Column) -> Column:
    """Explode into the eight parent cubes that cover everything up to two cubes away, and thus the search radius."""
    corners = [
        dict(zip(_AXES, (x, y, z))) for x in (-2, 2) for y in (-2, 2) for z in (-2, 2)
    ]
    return F.explode(
        F.array(
            *(
                _build_axis_struct(
                    lambda axis, offset=corner: F.shiftright(
                        cube[axis] + offset[axis], 2
                    )
                )
                for corner in corners
            )
        )
    )


def _is_within_radius(axis_distance: Callable[[str], Column], radius: float) -> Column:
    """Check whether the Euclidean distance with components ``axis_distance(axis)`` is at most ``radius``."""
    return (
        sum(axis_distance(axis) * axis_distance(axis) for axis in _AXES)
        <= radius * radius
    )


def _are_neighbours(left: Column, right: Column, radius: float) -> Column:
    return _is_within_radius(lambda axis: left[axis] - right[axis], radius)


def _find_sparse_point_neighbours(points: DataFrame, radius: float) -> DataFrame:
    """Find each sparse point's neighbours: one row per sparse neighbour (``other_id``) and one per dense cube."""
    query_points = points.filter(~F.col("dense")).select(
        "id", "node", "at", _neighbouring_parent_cubes(F.col("cube")).alias("area")
    )
    candidates = points.select(
        _parent_cube(F.col("cube")).alias("area"),
        F.when(~F.col("dense"), F.col("id")).alias("other_id"),
        F.col("node").alias("other_node"),
        F.col("at").alias("other_at"),
    )
    return (
        query_points.join(candidates, "area")
        .filter(_are_neighbours(F.col("at"), F.col("other_at"), radius))
        .groupBy("id", "node", "other_id", "other_node")
        .agg(F.count("*").alias("points"))
    )


def _find_connected_cube_pairs(
    dense_points: DataFrame, cube_size: float, radius: float, sample_size: int
) -> DataFrame:
    """Find pairs of dense cubes (by ``node``) that have points within ``radius`` of each other.

    A pair is connected if any of its sampled points are neighbours across the two cubes. Otherwise it is
    ruled out if its bounding boxes are more than ``radius`` apart or every point was sampled. Only
    unresolved pairs are subdivided into smaller cubes and checked again.
    """
    left, right = F.col("one"), F.col("other")
    boxes = _compute_bounding_boxes(dense_points, sample_size)
    pairs = (
        boxes.select(
            F.col("box").alias("one"),
            _neighbouring_parent_cubes(F.col("box.cube")).alias("area"),
        )
        .join(
            boxes.select(
                F.col("box").alias("other"),
                _parent_cube(F.col("box.cube")).alias("area"),
            ),
            "area",
        )
        .filter(left["node"] < right["node"])
    )

    def box_gap(axis: str) -> Column:
        return F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )

    is_connected = F.exists(
        left["witnesses"],
        lambda a: F.exists(right["witnesses"], lambda b: _are_neighbours(a, b, radius)),
    )
    node_columns = ["one_node", "other_node"]
    edge_batches = []
    while True:
        checked_pairs = materialize(
            pairs.filter(_is_within_radius(box_gap, radius)).select(
                left["node"].alias("one_node"),
                right["node"].alias("other_node"),
                left["cube"].alias("one_cube"),
                right["cube"].alias("other_cube"),
                is_connected.alias("touches"),
                (F.greatest(left["points"], right["points"]) > sample_size).alias(
                    "has_more"
                ),
            )
        )
        edge_batches.append(checked_pairs.filter("touches").select(node_columns))
        unresolved_pairs = (
            checked_pairs.filter("has_more")
            .join(edge_batches[-1], node_columns, "left_anti")
            .select("one_cube", "other_cube")
        )
        if cube_size < _RESOLUTION or unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_batches)

        cube_size /= _SUBDIVISION_FACTOR
        unresolved_cubes = unresolved_pairs.select(
            F.explode(F.array("one_cube", "other_cube")).alias("cube")
        ).distinct()
        dense_points = materialize(
            join_lookup(
                dense_points, unresolved_cubes, ["cube"], "left_semi"
            ).withColumn("cube", _cube_index(cube_size))
        )
        child_boxes = _compute_bounding_boxes(dense_points, sample_size).select(
            _parent_cube(F.col("box.cube")), "box"
        )
        pairs = unresolved_pairs.join(
            child_boxes.toDF("one_cube", "one"), "one_cube"
        ).join(child_boxes.toDF("other_cube", "other"), "other_cube")


def _compute_bounding_boxes(points: DataFrame, sample_size: int) -> DataFrame:
    """Return one ``box`` per cube: its ``node``, point count, ``low`` and ``high`` corners and sample (``witnesses``)."""
    extents = points.groupBy("cube").agg(
        F.min("node").alias("node"),
        F.count("*").alias("points"),
        _build_axis_struct(lambda axis: F.min(F.col("at")[axis])).alias("low"),
        _build_axis_struct(lambda axis: F.max(F.col("at")[axis])).alias("high"),
    )
    # Spark applies this limit before the shuffle, so a heavily populated cube is never sent to one task in full.
    ranked_points = points.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("cube").orderBy(F.xxhash64("id"))),
    )
    samples = (
        ranked_points.filter(F.col("place") <= sample_size)
        .groupBy("cube")
        .agg(F.collect_list("at").alias("witnesses"))
    )
    return extents.join(samples, "cube").select(F.struct("*").alias("box"))
