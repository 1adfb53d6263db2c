"""Sample listings for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import top_n_per_group
from lauter.plans.daily import drop_null_ids
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY


def sample_per_location(silver: DataFrame, sample_size: int = 10) -> DataFrame:
    """Sample up to ``sample_size`` ids per location, each weighted by the listings it represents.

    Selecting the ids with the smallest SHA-256 digests keeps the sample as stable as possible
    across refreshes.
    """
    population = drop_null_ids(silver).select(*LOCATION_KEY, "id").distinct()
    sample = top_n_per_group(
        population.withColumn("digest", F.sha2("id", 256)),
        LOCATION_KEY,
        ["digest"],
        sample_size,
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    with_counts = null_safe_join(
        sample, population.groupBy(*LOCATION_KEY).count(), LOCATION_KEY
    )
    return with_counts.select(*LOCATION_KEY, "id", weight.alias("weight"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to ten listings per location, with sampling weights."""
    return sample_per_location(clean_listings(spark, data_dir))
