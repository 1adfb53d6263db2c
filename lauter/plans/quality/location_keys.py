"""Merge silver partitions whose location keys differ in case, spacing or accents."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.text import keep_only
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.plans.silver.build import rows_per_location
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import open_silver_table


def base_letters(text: str) -> Column:
    """Return lowercase letters without accents. Uses a Python UDF, so apply to distinct values."""

    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFD", value)
            for value in values.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return keep_only(normalize_nfd(F.lower(text)), r"\p{L}")


def canonical_locations(silver: DataFrame) -> DataFrame:
    """Map each location with non-null keys to its most frequent spelling variant."""
    counts = rows_per_location(silver, "n_rows").dropna()
    locations = materialize(
        counts.withColumn("letters", F.array(*map(base_letters, LOCATION_KEY)))
    )
    most_frequent = weighted_mode(F.struct(*LOCATION_KEY), "n_rows")
    canonical_keys = locations.groupBy("letters").agg(
        *(most_frequent[key].alias(f"canonical_{key}") for key in LOCATION_KEY),
        F.count("*").alias("n_variants"),
    )
    return null_safe_join(locations, canonical_keys, ["letters"]).drop("letters")


def store_by_canonical_location(silver: DataFrame, silver_dir: str) -> DataFrame:
    """Write silver with canonical keys and return the mapping. Null-key rows are unchanged."""
    mapping = canonical_locations(silver)
    keys = {key: F.coalesce(f"canonical_{key}", key) for key in LOCATION_KEY}
    rekeyed = null_safe_join(silver, mapping, LOCATION_KEY, "left").withColumns(keys)
    open_silver_table(silver.sparkSession, silver_dir).replace(rekeyed)
    return mapping


def location_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by canonical location and return the location mapping."""
    return store_by_canonical_location(
        clean_listings(spark, data_dir), create_scratch_dir(spark, "silver")
    )
