"""Brute-force reference implementations of the graph and clustering operators."""

from collections import defaultdict

import numpy as np


def components(edges) -> dict[int, int]:
    """Map each node that has an edge to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def find_density_clusters(
    points: list[tuple], radius_metres: float, min_neighbours: int
) -> list[tuple]:
    """Run all-pairs DBSCAN on (id, latitude, longitude) rows and return sorted (id, role, cluster) tuples."""
    ids = np.array([point[0] for point in points])
    lats, lons = np.radians([point[1:] for point in points]).T
    neighbours_by_id = {}
    for point_id, lat, lon in zip(ids.tolist(), lats, lons):
        haversine = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
        )
        neighbours_by_id[point_id] = ids[
            2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
            <= radius_metres
        ].tolist()
    core_ids = {
        point_id
        for point_id, neighbours in neighbours_by_id.items()
        if len(neighbours) >= min_neighbours
    }
    cluster_by_id = components(
        (point_id, neighbour)
        for point_id in core_ids
        for neighbour in neighbours_by_id[point_id]
        if neighbour in core_ids
    )
    assignments = []
    for point_id, neighbours in sorted(neighbours_by_id.items()):
        adjacent_clusters = [
            cluster_by_id[neighbour]
            for neighbour in neighbours
            if neighbour in core_ids
        ]
        assignments.append(
            (
                point_id,
                (
                    "core"
                    if point_id in core_ids
                    else "border" if adjacent_clusters else "noise"
                ),
                min(adjacent_clusters, default=None),
            )
        )
    return assignments
