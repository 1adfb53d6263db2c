"""Predict a listing's country and state from its coordinates, postal code and city.

Each listing yields features at several granularities. A feature votes for the most frequent location
among the training listings that have it, weighted by how reliably it predicts that location. The
model has one row per feature and grows with the directory, so it is applied with distributed joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.geo import POSITION_COLUMNS, valid_coordinates
from lauter.functions.text import empty_to_null, fold
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.plans.daily import drop_null_ids
from lauter.plans.models.holdout import is_held_out
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY
from lauter.sources.scratch import materialize

CELL_DEGREES = (0.05, 0.25, 1.0, 5.0)

# Postal codes are hierarchical: prefixes of these lengths identify progressively smaller areas.
POSTAL_AREA_LENGTHS = (2, 3, 5)


def location_features(city: Column, postal_code: Column) -> Column:
    """Build a record's hashed features from its city, postal code prefixes and grid cells."""

    def hash_feature(kind: str, is_present: Column, *values: Column) -> Column:
        return F.when(is_present, F.xxhash64(F.lit(kind), *values))

    prefixes = [F.left(postal_code, F.lit(length)) for length in POSTAL_AREA_LENGTHS]
    cells = {
        size: [F.floor(F.col(axis) / size) for axis in POSITION_COLUMNS]
        for size in CELL_DEGREES
    }
    features = F.array(
        hash_feature("city", city.isNotNull(), city),
        hash_feature(
            "city and area",
            city.isNotNull() & postal_code.isNotNull(),
            city,
            prefixes[0],
        ),
        *(hash_feature("area", postal_code.isNotNull(), prefix) for prefix in prefixes),
        *(
            hash_feature(f"cell {size}", valid_coordinates(), *cell)
            for size, cell in cells.items()
        ),
    )
    return F.array_except(features, F.array(F.lit(None)))


def predict_locations(silver: DataFrame) -> DataFrame:
    """Return one row per id with its actual location, ``held_out`` flag and predicted location."""
    listings = materialize(
        _location_labels(silver).withColumn("held_out", is_held_out("id"))
    )
    training = listings.filter(F.col("location").isNotNull() & ~F.col("held_out"))
    features = materialize(_features_by_id(silver))
    predictions = (
        null_safe_join(
            features,
            materialize(
                _fit_feature_weights(null_safe_join(features, training, ["id"]))
            ),
            ["clue"],
        )
        .groupBy("id", "location")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id")
        .agg(weighted_mode("location", "weight").alias("elected"))
    )
    fallback = (
        training.groupBy("location").count().agg(weighted_mode("location")).scalar()
    )
    predicted_cols = [
        F.col("predicted")[key].alias(f"predicted_{key}") for key in LOCATION_KEY
    ]
    return (
        listings.join(predictions, "id", "left")
        .withColumn("predicted", F.coalesce("elected", fallback))
        .select("id", "location.*", "held_out", *predicted_cols)
    )


def _location_labels(silver: DataFrame) -> DataFrame:
    """Return the minimum complete ``location`` for each id."""
    is_complete = F.col("country").isNotNull() & F.col("state").isNotNull()
    location = F.when(is_complete, F.struct("country", F.lower("state").alias("state")))
    return drop_null_ids(silver).groupBy("id").agg(F.min(location).alias("location"))


def _features_by_id(silver: DataFrame) -> DataFrame:
    """Return the distinct features (``clue``) across all records of each id."""
    features = location_features(F.col("city"), F.col("postal_code"))
    return (
        drop_null_ids(silver)
        .withColumns(
            {name: empty_to_null(fold(name)) for name in ("city", "postal_code")}
        )
        .select("id", F.explode(features).alias("clue"))
        .distinct()
    )


def _fit_feature_weights(training: DataFrame) -> DataFrame:
    """Fit each feature's most frequent ``location`` and ``weight``, a scaled -log(error rate).

    Weights are integers, so their sums do not depend on row order.
    """
    error_rate = 1 - F.max("count") / (F.sum("count") + 1)
    weight = F.ceil(-1000 * F.log(error_rate))
    return (
        training.groupBy("clue", "location")
        .count()
        .groupBy("clue")
        .agg(weighted_mode("location").alias("location"), weight.alias("weight"))
    )


def predict_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's location, to impute it for rows in silver's null partitions."""
    return predict_locations(clean_listings(spark, data_dir))
