"""Detailed reports that supplement the three gold views. Each takes cleaned listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.contacts import web_host
from lauter.functions.geo import POSITION_COLUMNS, valid_coordinates
from lauter.functions.text import is_filled
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode, top_n_per_group
from lauter.plans.daily import drop_null_ids
from lauter.plans.gold.views import FINEST_VIEW, count_view, roll_up
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY, CITY_KEY, TYPE_LOCATION_KEY
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import store

# The width of a map cell in degrees, by zoom level.
CELL_DEGREES = (8.0, 1.0, 0.125)

# Fixed-point scale. Coordinates are summed as integers so that means do not depend on row order.
_UNITS_PER_DEGREE = 1e12


def location_rollup(silver: DataFrame) -> DataFrame:
    """Roll up record counts, distinct listings and contact coverage from city to grand total."""
    depth = len(CITY_KEY) - F.bit_count(F.grouping_id())
    return (
        silver.select(
            *CITY_KEY,
            "id",
            is_filled("phone").alias("phone"),
            is_filled("website_url").alias("website"),
        )
        .rollup(*CITY_KEY)
        .agg(
            F.lit(["total", *CITY_KEY])[depth].alias("level"),
            F.count("*").alias("count"),
            F.count_distinct("id").alias("n_ids"),
            F.count_if("phone").alias("n_with_phone"),
            F.count_if("website").alias("n_with_website"),
        )
        .select("level", *CITY_KEY, "count", "n_ids", "n_with_phone", "n_with_website")
    )


def type_mix(silver: DataFrame) -> DataFrame:
    """Compute each type's ``share`` of a location, ``lift`` over its overall share, and rank."""
    counts = materialize(count_view(silver, FINEST_VIEW))
    per_location = roll_up(counts, "by_location").withColumnRenamed(
        "count", "in_location"
    )
    per_type = roll_up(counts, "by_type").withColumnRenamed("count", "of_type")
    total = counts.agg(F.sum("count")).scalar()
    share = F.col("count") / F.col("in_location")
    return null_safe_join(
        null_safe_join(counts, per_type, ["brewery_type"]), per_location, LOCATION_KEY
    ).select(
        *TYPE_LOCATION_KEY,
        "count",
        share.alias("share"),
        (share / (F.col("of_type") / total)).alias("lift"),
        F.rank()
        .over(Window.partitionBy(*LOCATION_KEY).orderBy(F.desc("count")))
        .alias("type_rank"),
    )


def top_cities(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cities by distinct listing count in each location."""
    cities = (
        drop_null_ids(silver)
        .groupBy(*CITY_KEY)
        .agg(F.count_distinct("id").alias("n_ids"))
    )
    ranked = top_n_per_group(
        cities.filter(is_filled("city")),
        LOCATION_KEY,
        [F.desc("n_ids"), "city"],
        top_n,
        "city_rank",
    )
    return ranked.select(*LOCATION_KEY, "city_rank", "city", "n_ids")


def shared_hosts(silver: DataFrame) -> DataFrame:
    """Return web hosts shared by multiple listings, with distinct location and country counts."""
    listing_hosts = drop_null_ids(silver).select(
        web_host("website_url").alias("host"), "id", *LOCATION_KEY
    )
    has_location = F.col("country").isNotNull() & F.col("state").isNotNull()
    location = F.when(has_location, F.struct(*LOCATION_KEY))
    return (
        listing_hosts.filter(F.col("host").contains("."))
        .groupBy("host")
        .agg(
            F.count_distinct("id").alias("n_ids"),
            F.count_distinct(location).alias("n_locations"),
            F.count_distinct("country").alias("n_countries"),
        )
        .filter(F.col("n_ids") > 1)
    )


def map_tiles(silver: DataFrame) -> DataFrame:
    """Count listings per map cell and zoom level, with their mean position and most common type.

    Rows are aggregated once at the finest zoom level, then rolled up to the coarser levels.
    """
    finest_degrees = CELL_DEGREES[-1]
    scaled_coords = {
        axis: F.floor(F.col(axis) * _UNITS_PER_DEGREE + 0.5)
        for axis in POSITION_COLUMNS
    }
    sums = [
        F.sum(scaled_coords[axis].cast("decimal(38,0)")).alias(axis)
        for axis in POSITION_COLUMNS
    ]
    fine_cells = (
        silver.filter(valid_coordinates())
        .groupBy(
            F.floor(F.col("longitude") / finest_degrees).alias("x"),
            F.floor(F.col("latitude") / finest_degrees).alias("y"),
            "brewery_type",
        )
        .agg(F.count("*").alias("count"), *sums)
    )
    cell_cols = [
        F.floor(F.col(axis) * finest_degrees / F.col("degrees"))
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in ("x", "y")
    ]
    per_type = (
        fine_cells.select(
            "*", F.posexplode(F.lit(list(CELL_DEGREES))).alias("zoom", "degrees")
        )
        .groupBy("zoom", *cell_cols, "brewery_type")
        .agg(*(F.sum(name).alias(name) for name in ("count", *POSITION_COLUMNS)))
    )
    means = [
        (F.sum(axis).cast("double") / F.sum("count") / _UNITS_PER_DEGREE).alias(
            f"mean_{axis}"
        )
        for axis in POSITION_COLUMNS
    ]
    return per_type.groupBy("zoom", "cell_x", "cell_y").agg(
        F.sum("count").alias("count"),
        *means,
        weighted_mode("brewery_type").alias("top_type"),
    )


def gold_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location rollup, from grand total down to city."""
    return store(
        location_rollup(clean_listings(spark, data_dir)),
        create_scratch_dir(spark, "rollup"),
    )


def gold_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's type distribution with the overall distribution."""
    return type_mix(clean_listings(spark, data_dir))


def gold_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most listings in each state."""
    return top_cities(clean_listings(spark, data_dir))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chains and shared platforms by their web host."""
    return shared_hosts(clean_listings(spark, data_dir))


def gold_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the map grid at three zoom levels."""
    return store(
        map_tiles(clean_listings(spark, data_dir)), create_scratch_dir(spark, "tiles")
    )
