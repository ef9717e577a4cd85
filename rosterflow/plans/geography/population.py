"""Profile counts by city, country and grid cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.geo import grid_cell, has_valid_coordinates
from rosterflow.functions.records import gender_counts
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

ZOOM_LEVELS = (1, 8, 64)


def rollup_by_place(profiles: DataFrame) -> DataFrame:
    """Count profiles by gender per city, per country and in total, with share and rank.

    Ranks are derived from a histogram of sizes per parent. A parent with n profiles has fewer than
    sqrt(2n) distinct sizes, so no task has to sort all cities of a country.
    """
    cities = profiles.groupBy("country", "city").agg(
        F.count("*").alias("profiles"), *gender_counts()
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("profiles", "female", "male")
    ]
    is_city = F.grouping("city") == 0
    places = stage(
        cities.groupingSets([["country", "city"], ["country"]], "country", "city")
        .agg(F.when(is_city, "city").otherwise("country").alias("grain"), *sums)
        .withColumn(
            "parent",
            F.expr("struct(grain, IF(grain = 'city', country, NULL) AS country)"),
        )
    )

    parent_window = Window.partitionBy("parent")
    rank_window = parent_window.orderBy(F.desc("profiles")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    parent_size = F.sum(F.col("profiles") * F.col("count")).over(parent_window)
    ranks_by_size = (
        places.groupBy("parent", "profiles")
        .count()
        .withColumn("parent_share", F.col("profiles") / parent_size)
        .withColumn("parent_rank", F.zeroifnull(F.sum("count").over(rank_window)) + 1)
    )
    total = places.filter(F.col("grain") == "country").agg(
        F.lit("total").alias("grain"),
        F.lit(1.0).alias("parent_share"),
        F.lit(1).alias("parent_rank"),
        *sums,
    )
    ranked = places.join(ranks_by_size, ["parent", "profiles"])
    return ranked.unionByName(total, allowMissingColumns=True).selectExpr(
        "grain",
        "country",
        "city",
        "profiles",
        "female",
        "male",
        "profiles - female - male AS other_gender",
        "parent_share",
        "parent_rank",
    )


def count_by_grid_cell(
    profiles: DataFrame, zoom_levels: tuple[int, ...] = ZOOM_LEVELS
) -> DataFrame:
    """Count profiles with valid coordinates per grid cell at each zoom level (cells per degree)."""
    level = F.col("cells_per_degree")
    country_sort_key = F.when(
        F.isnotnull("country"), F.struct(-F.col("count"), "country")
    )
    return (
        profiles.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            level,
            grid_cell("latitude", level).alias("cell_y"),
            grid_cell("longitude", level).alias("cell_x"),
            "country",
        )
        .count()
        .groupBy(level, "cell_y", "cell_x")
        .agg(
            F.sum("count").alias("profiles"),
            F.count("country").alias("countries"),
            F.min(country_sort_key)["country"].alias("top_country"),
        )
    )


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the served profiles by gender for each city, each country and in total."""
    return rollup_by_place(Dataset(spark, data_dir).served())


def coordinate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the served profiles into grid cells at three zoom levels."""
    return count_by_grid_cell(Dataset(spark, data_dir).served())
