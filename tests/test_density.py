import math
import random

import pytest

from fleetlens.analytics.driving import harsh_driving_black_spots
from fleetlens.operators.density import cluster_by_density
from tests import brute_force
from tests.helpers import collect_sorted

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def make_edge_case_points() -> list[tuple]:
    rng = random.Random(11)

    def sample_points(
        lat: float, lon: float, width_metres: float, count: int
    ) -> list[tuple]:
        width = width_metres * DEGREES_PER_METRE
        return [
            (lat + rng.random() * width, lon + rng.random() * width)
            for _ in range(count)
        ]

    scattered_points = sample_points(-0.005, -0.005, 1500, 300)
    antimeridian_points = [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in sample_points(20, 179.998, 450, 40)
    ]
    polar_points = [
        (90 - rng.random() * 250 * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(40)
    ] + [(90.0, 0.0)]
    duplicate_points = (
        [(5.0, 5.0)] * 60
        + [(5 + 99.99 * DEGREES_PER_METRE, 5.0)] * 60
        + [(5 + 200 * DEGREES_PER_METRE, 5.0)] * 60
        + [(7.0, 7.0)] * 4
    )
    # Pairs of dense clusters just inside or outside each other's neighbourhood radius.
    near_threshold_points = [
        point
        for pair in range(16)
        for offset in (0, (98 + pair) * DEGREES_PER_METRE)
        for point in sample_points(1 + offset, 30 + pair + offset, 40, 40)
    ]
    points = (
        scattered_points
        + antimeridian_points
        + polar_points
        + duplicate_points
        + near_threshold_points
    )
    return [
        (point_id, *point)
        for point_id, point in zip(rng.sample(range(-5000, 5000), len(points)), points)
    ]


@pytest.mark.parametrize("witnesses", [1, 32])
def test_clusters_match_brute_force(spark, witnesses):
    points = make_edge_case_points()
    expected = brute_force.find_density_clusters(points, 100, 5)
    points_df = spark.createDataFrame(
        points, "id long, latitude double, longitude double"
    )
    clusters_df = cluster_by_density(points_df, 100, 5, witnesses)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert collect_sorted(clusters_df) == expected


def test_no_black_spots_without_alarms(spark, empty_dir):
    assert harsh_driving_black_spots(spark, empty_dir).collect() == []
