"""Neighbour search and clustering by coordinates alone, ignoring city, state and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.geo import POSITION_COLUMNS, valid_coordinates
from lauter.operators.density import density_clusters
from lauter.operators.kmeans import assign_hubs
from lauter.operators.neighbours import nearest_neighbours
from lauter.plans.daily import drop_null_ids
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize


def listing_points(listings: DataFrame) -> DataFrame:
    """Materialize one point per id, using its minimum valid (latitude, longitude)."""
    geocoded = drop_null_ids(listings).filter(valid_coordinates())
    min_positions = geocoded.groupBy("id").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("position")
    )
    return materialize(min_positions.select("id", "position.*"))


def nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's three nearest neighbours within five kilometres."""
    points = listing_points(read_input(spark, data_dir, "raw_listings"))
    return nearest_neighbours(points, count=3, max_distance_m=5_000)


def geo_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into districts by density; core points have 3 neighbours within 500 m."""
    points = listing_points(read_input(spark, data_dir, "raw_listings"))
    clusters = density_clusters(points, radius_m=500, min_neighbours=3)
    return clusters.withColumnRenamed("cluster", "district_id")


def geo_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings around 20 k-means hubs, as an alternative to unevenly sized states."""
    points = listing_points(read_input(spark, data_dir, "raw_listings"))
    return assign_hubs(points, count=20).drop(*POSITION_COLUMNS)
