"""Tests for the learnt regions, evaluated against the clustering objective."""

import random

import numpy as np

from rosterflow.plans.geography.regions import coordinate_clusters
from tests.comparing import query
from tests.feeds import START, record


def degrees_to_vectors(degrees):
    lat, lon = np.radians(np.array(degrees, dtype=float)).T
    cos_lat = np.cos(lat)
    return np.column_stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def served_at(dataset_of, coords):
    rows = [
        record(email=f"{i}@mail.example", latitude=lat, longitude=lon, updated_at=START)
        for i, (lat, lon) in enumerate(coords)
    ]
    return dataset_of(served_profiles=rows).folder


def assert_good_regions(spark, data_dir):
    geolocated = query(
        """SELECT email, latitude, longitude FROM served_profiles
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)
           ORDER BY email""",
        data_dir,
    )
    assignments = sorted(coordinate_clusters(spark, data_dir).collect())
    assert [row.email for row in assignments] == [row["email"] for row in geolocated]
    regions = sorted({row[1:] for row in assignments})
    assert [region[0] for region in regions] == list(range(20))

    points = degrees_to_vectors(
        [(row["latitude"], row["longitude"]) for row in geolocated]
    )
    centroids = degrees_to_vectors([region[1:] for region in regions])
    labels = np.array([row.region_no for row in assignments])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()

    def min_cluster_cost(members):
        vector_sum = members.sum(axis=0)
        return ((members - vector_sum / np.linalg.norm(vector_sum)) ** 2).sum()

    cost = (assigned_distances**2).sum()
    assert (
        sum(min_cluster_cost(points[labels == label]) for label in range(20))
        >= 0.99 * cost
    )
    assert cost <= min_cluster_cost(points) / 10


def test_clusters_realistic_feed(spark, sample_dir):
    assert_good_regions(spark, sample_dir)


def test_clusters_small_area_spanning_antimeridian(spark, dataset_of):
    rng = random.Random(1)
    coords = [
        (rng.uniform(10, 10.1), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(300)
    ]
    assert_good_regions(spark, served_at(dataset_of, coords))


def test_few_distinct_points_get_one_region_each(spark, dataset_of):
    coords = [
        (5, 180),
        (5, -180),
        (90, 1),
        (90, 2),
        (1, 1),
        (1, 1),
        (1, 1.0001),
        (0, 0),
        (None, 1),
    ]
    assignments = sorted(
        coordinate_clusters(spark, served_at(dataset_of, coords)).collect()
    )
    labels = [row.region_no for row in assignments]
    assert labels[0:6:2] == labels[1:6:2] and sorted(labels[::2]) == [0, 1, 2, 3]
