"""Validate and impute coordinates using the median position of listings in the same area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.geo import (
    POSITION_COLUMNS,
    Position,
    distance_m,
    valid_coordinates,
)
from lauter.functions.text import is_filled
from lauter.operators.joins import null_safe_join
from lauter.operators.quantiles import exact_quantiles
from lauter.plans.daily import drop_null_ids
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY, CITY_KEY
from lauter.sources.scratch import materialize

# Bucket width in degrees (about 11 metres) for splitting groups with very many positions.
_STRIP_DEGREES = 1e-4


def median_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``centre`` as its exact lower median latitude and longitude."""
    values = df.unpivot(list(keys), list(POSITION_COLUMNS), "axis", "degrees")
    histogram = materialize(values.groupBy(values.columns).count())
    group_keys = [*keys, "axis"]
    percentiles = {"median": 50}
    medians = exact_quantiles(
        histogram, group_keys, "degrees", "count", percentiles, _STRIP_DEGREES
    )
    axis_medians = [
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
        for axis in POSITION_COLUMNS
    ]
    return medians.groupBy(*keys).agg(F.struct(axis_medians).alias("centre"))


def find_misplaced_listings(
    silver: DataFrame, max_distance_m: int = 50_000, min_entries: int = 5
) -> DataFrame:
    """Return listings far from their city's centre, with the likely ``cause``.

    Cities with fewer than ``min_entries`` distinct entries are skipped: their centre is unreliable.
    """
    geocoded = (
        drop_null_ids(silver)
        .filter(valid_coordinates())
        .select("id", *CITY_KEY, *POSITION_COLUMNS)
    )
    entries = materialize(geocoded.distinct()).dropna().filter(is_filled("city"))
    eligible_cities = (
        entries.groupBy(*CITY_KEY).count().filter(F.col("count") >= min_entries)
    )
    centres = median_positions(entries, CITY_KEY).join(
        eligible_cities, list(CITY_KEY), "semi"
    )

    centre = ("centre.latitude", "centre.longitude")

    def is_near_centre(position: Position) -> Column:
        return valid_coordinates(position) & (
            distance_m(position, centre) <= max_distance_m
        )

    cause = (
        F.when(is_near_centre(("longitude", "latitude")), "swapped")
        .when(is_near_centre(("latitude", -F.col("longitude"))), "longitude_sign")
        .otherwise("unknown")
    )
    return (
        null_safe_join(entries, centres, CITY_KEY)
        .withColumns(
            {"distance_m": distance_m(POSITION_COLUMNS, centre), "cause": cause}
        )
        .filter(F.col("distance_m") > max_distance_m)
        .drop("centre")
    )


def impute_coordinates(silver: DataFrame) -> DataFrame:
    """Return rows lacking valid coordinates, imputed from the city centre or else the state's."""
    listings = materialize(silver.select("id", *CITY_KEY, *POSITION_COLUMNS))
    # Each valid position also contributes to its state's median, represented by a null city.
    levels = F.when(is_filled("city"), F.array("city", F.lit(None))).otherwise(
        F.array(F.lit(None))
    )
    valid_positions = (
        listings.filter(valid_coordinates())
        .dropna(subset=LOCATION_KEY)
        .withColumn("city", F.explode(levels))
    )
    centres = materialize(median_positions(valid_positions, CITY_KEY))
    city_centres = centres.filter(F.col("city").isNotNull()).toDF(*CITY_KEY, "of_city")
    state_centres = (
        centres.filter(F.col("city").isNull())
        .drop("city")
        .toDF(*LOCATION_KEY, "of_state")
    )

    missing = listings.filter(~valid_coordinates()).drop(*POSITION_COLUMNS)
    fill_level = F.when(F.isnotnull("of_city"), "city").when(
        F.isnotnull("of_state"), "state"
    )
    return (
        null_safe_join(
            null_safe_join(missing, city_centres, CITY_KEY, "left"),
            state_centres,
            LOCATION_KEY,
            "left",
        )
        .withColumn("centre", F.coalesce("of_city", "of_state"))
        .select(
            *missing.columns,
            fill_level.otherwise("none").alias("filled_from"),
            "centre.*",
        )
    )


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings over 50 km from their city, flagging swapped axes and longitude sign errors."""
    return find_misplaced_listings(clean_listings(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a position for each listing with missing or invalid coordinates."""
    return impute_coordinates(clean_listings(spark, data_dir))
