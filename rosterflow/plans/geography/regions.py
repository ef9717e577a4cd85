"""Cluster profiles into geographic regions with spherical k-means.

Working on unit vectors keeps the date line and the poles from splitting a region. The centres are
initialised on a coarse density grid, whose size is bounded regardless of data volume.
From that starting point, few passes over all profiles are needed to converge.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.geo import at_origin, has_valid_coordinates, unit_vector
from rosterflow.operators.columns import with_column_once
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, create_small_table

DEFAULT_NUM_REGIONS = 20
CENTRES_SCHEMA = "region_no int, centre_latitude double, centre_longitude double"

# At this resolution, the 3D grid divides the unit sphere into fewer than 20,000 cells.
GRID_CELLS_PER_UNIT = 32
GRID_RESTARTS = 4
GRID_ITERATIONS = 30
MAX_ITERATIONS = 200
# The fit has converged when an update would lower the cost by less than this fraction.
TOLERANCE = 0.001
# Squared distances below this are floating-point noise.
SAME_POINT_EPSILON = 1e-24


def to_unit_vectors(profiles: DataFrame) -> DataFrame:
    """Keep profiles with usable coordinates and add their unit vector as ``x``, ``y`` and ``z``."""
    return profiles.filter(has_valid_coordinates() & ~at_origin()).withColumns(
        unit_vector()
    )


def fit_centres(
    profiles: DataFrame, num_regions: int = DEFAULT_NUM_REGIONS
) -> DataFrame:
    """Fit ``num_regions`` centres, or one per distinct point if fewer. No cluster is empty."""
    points = to_unit_vectors(profiles).select(*"xyz")
    centres = _init_centres_from_grid(points, num_regions)
    for _ in range(MAX_ITERATIONS):
        updated = (
            _update_centres(points, centres, num_regions) if len(centres) else None
        )
        if updated is None:
            x, y, z = centres.T
            degrees = np.degrees(
                [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
            ).T.tolist()
            rows = [
                (region_no, *centre) for region_no, centre in enumerate(sorted(degrees))
            ]
            return create_small_table(profiles.sparkSession, rows, CENTRES_SCHEMA)
        centres = updated
    raise RuntimeError(f"The regions did not settle within {MAX_ITERATIONS} passes")


def assign_regions(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign profiles with usable coordinates to the nearest centre from :func:`fit_centres`."""
    vectors = centres.toDF("region_no", "latitude", "longitude").withColumns(
        unit_vector()
    )
    centre_rows = sorted(vectors.select("region_no", *"xyz").collect())
    nearest = _with_nearest_centre(
        to_unit_vectors(profiles), np.array([row[1:] for row in centre_rows])
    )
    return nearest.join(centres, "region_no").select("email", *centres.columns)


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``region_no`` of the nearest centre and the squared distance to it, ``cost``."""
    costs = ", ".join(
        f"(x - {x:.17e}) * (x - {x:.17e}) + (y - {y:.17e}) * (y - {y:.17e}) "
        f"+ (z - {z:.17e}) * (z - {z:.17e})"
        for x, y, z in centres
    )
    # Making the axes non-nullable keeps the generated code small enough to compile.
    non_null = points.withColumns({axis: F.zeroifnull(axis) for axis in "xyz"})
    with_costs = with_column_once(
        non_null, "costs", F.expr(f"CAST(array({costs}) AS array<double>)")
    )
    return with_costs.selectExpr(
        *points.columns,
        "int(array_position(costs, array_min(costs))) - 1 AS region_no",
        "array_min(costs) AS cost",
    )


def _update_centres(
    points: DataFrame, centres: np.ndarray, num_regions: int
) -> np.ndarray | None:
    """Run one k-means iteration and return the updated centres, or ``None`` on convergence.

    Empty clusters are dropped, and missing centres are seeded from the worst-fitting points.
    """
    clusters = sorted(
        _with_nearest_centre(points, centres)
        .groupBy("region_no")
        .agg(
            F.array(*map(F.sum, "xyz")).alias("total"),
            F.sum("cost").alias("cost"),
            F.max(F.struct("cost", *"xyz")).alias("worst"),
            F.expr("min(x) < max(x) OR min(y) < max(y) OR min(z) < max(z)").alias(
                "is_mixed"
            ),
        )
        .collect()
    )
    vector_sums = np.array([cluster["total"] for cluster in clusters])
    current = centres[[cluster["region_no"] for cluster in clusters]]
    updated = _normalise_vectors(vector_sums, current)

    outliers = [cluster["worst"] for cluster in clusters if cluster["is_mixed"]]
    outliers = [
        point[1:]
        for point in sorted(outliers, reverse=True)
        if point["cost"] > SAME_POINT_EPSILON
    ]
    new_centres = outliers[: num_regions - len(clusters)]
    if new_centres or len(clusters) < len(centres):
        return np.array([*updated, *new_centres])

    weights = np.linalg.norm(vector_sums, axis=1)
    gain = weights @ ((updated - current) ** 2).sum(axis=1)
    cost = sum(cluster["cost"] for cluster in clusters)
    return (
        updated
        if gain > TOLERANCE * cost + SAME_POINT_EPSILON * weights.sum()
        else None
    )


def _init_centres_from_grid(points: DataFrame, num_regions: int) -> np.ndarray:
    """Return the best of several k-means runs on the grid cells, weighted by their profiles."""
    cell_key = [F.floor(F.col(axis) * GRID_CELLS_PER_UNIT) for axis in "xyz"]
    cells = points.groupBy(*cell_key).sum(*"xyz")
    vector_sums = np.array([cell[3:] for cell in sorted(cells.collect())]).reshape(
        -1, 3
    )
    if len(vector_sums) <= num_regions:
        return _normalise_vectors(vector_sums, vector_sums)
    rng = np.random.default_rng(0)
    runs = (
        _run_grid_kmeans(vector_sums, num_regions, rng) for _ in range(GRID_RESTARTS)
    )
    return max(runs, key=lambda centres: (vector_sums @ centres.T).max(axis=1).sum())


def _run_grid_kmeans(
    vector_sums: np.ndarray, num_regions: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ on grid cells, each represented by the sum of its points' vectors."""
    weights = np.linalg.norm(vector_sums, axis=1)
    cells = vector_sums / weights[:, None]
    centres = np.empty((num_regions, 3))
    costs = np.full(len(cells), 4.0)
    for region_no in range(num_regions):
        centres[region_no] = rng.choice(cells, p=weights * costs / (weights @ costs))
        costs = np.minimum(costs, ((cells - centres[region_no]) ** 2).sum(axis=1))
    for _ in range(GRID_ITERATIONS):
        nearest = (cells @ centres.T).argmax(axis=1)
        sums = np.column_stack(
            [np.bincount(nearest, axis, num_regions) for axis in vector_sums.T]
        )
        centres = _normalise_vectors(sums, centres)
    return centres


def _normalise_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, using the matching row of ``fallback`` for zero vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def coordinate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save twenty regions, and assign profiles with usable coordinates to the nearest."""
    served = Dataset(spark, data_dir).served()
    centres = save_table(fit_centres(served), job_folder(spark, "coordinate_clusters"))
    return assign_regions(served, centres)
