"""Approximate gold metrics from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date
from lauter.functions.geo import valid_coordinates
from lauter.plans.daily import drop_null_ids
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY
from lauter.sources.inputs import read_input
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import Table

# HyperLogLog with 2**14 registers: at most 16 KB, and a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def store_id_sketches(daily: DataFrame, sketch_dir: str) -> Table:
    """Write an HLL sketch of ids per country and fetch date, preserving other date partitions."""
    sketches = (
        clean(drop_null_ids(daily)).groupBy(
            "country", utc_date("fetched_at").alias("fetch_date")
        )
        # Hash the ids first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("id"), SKETCH_LOG_SIZE).alias("ids"))
    )
    table = Table(daily.sparkSession, sketch_dir, sketches.schema, ["fetch_date"])
    return table.put_partitions(sketches)


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct ids per country, using only the sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy("country", F.date_add("fetch_date", "days_later").alias("fetch_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("ids"))).alias("ids_day"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids_week"),
        )
        .filter(F.col("ids_day").isNotNull())
    )


def location_bounds(silver: DataFrame) -> DataFrame:
    """Estimate each location's median position and its 5th to 95th percentile bounding box."""
    quantile_names = {
        "latitude": ("south", "mid_latitude", "north"),
        "longitude": ("west", "mid_longitude", "east"),
    }
    quantiles = (
        F.percentile_approx(axis, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(axis)
        for axis in quantile_names
    )
    summary = (
        silver.filter(valid_coordinates())
        .groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("n_rows"), *quantiles)
    )
    quantile_cols = (
        F.col(axis)[index].alias(name)
        for axis, names in quantile_names.items()
        for index, name in enumerate(names)
    )
    return summary.select(*LOCATION_KEY, "n_rows", *quantile_cols)


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per country for each day and trailing week."""
    daily = read_input(spark, data_dir, "daily_listings")
    return estimate_distinct_listings(
        store_id_sketches(daily, create_scratch_dir(spark, "sketches")).read()
    )


def approx_location_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's map centre and a bounding box that excludes outliers."""
    return location_bounds(clean_listings(spark, data_dir))
