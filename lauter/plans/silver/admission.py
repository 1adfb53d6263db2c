"""Load valid records into silver and quarantine invalid ones with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean, cleaned
from lauter.functions.geo import valid_coordinates
from lauter.functions.text import is_filled, join_labels
from lauter.operators.joins import null_safe_join
from lauter.plans.silver.build import replace_silver
from lauter.plans.stages import StageFailed
from lauter.schema import LOCATION_KEY
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import store


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is empty for valid records."""
    id_counts = (
        raw.filter(is_filled("id")).groupBy("id").agg(F.count("*").alias("_copies"))
    )
    duplicate_ids = materialize(id_counts.filter(F.col("_copies") > 1))
    has_coordinates = F.col("latitude").isNotNull() | F.col("longitude").isNotNull()
    rejection_rules = {
        "missing_id": ~is_filled("id"),
        "repeated_id": F.col("_copies").isNotNull(),
        "missing_name": ~is_filled("name"),
        "missing_type": ~is_filled("brewery_type"),
        "missing_location": cleaned("country").isNull() | cleaned("state").isNull(),
        "bad_coordinates": has_coordinates & ~valid_coordinates(),
    }
    return null_safe_join(raw, duplicate_ids, ["id"], "left").select(
        *raw.columns, join_labels(rejection_rules).alias("reasons")
    )


def publish_validated(
    raw: DataFrame, silver_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write cleaned valid records to silver and raw invalid records to a quarantine table.

    Returns each stored record's id, location and rejection reasons. Raises ``StageFailed`` if the
    combined row count of the two tables differs from the input row count.
    """
    validated = with_rejection_reasons(raw)
    is_valid = F.col("reasons") == ""
    accepted = replace_silver(validated.filter(is_valid), silver_dir).read()
    rejected = store(validated.filter(~is_valid).hint("rebalance"), quarantine_dir)
    stored = accepted.withColumn("reasons", F.lit("")).unionByName(clean(rejected))
    if (n_stored := stored.count()) != (n_input := raw.count()):
        raise StageFailed(
            f"Silver and the quarantine hold {n_stored} rows, but the input has {n_input}"
        )
    return stored.select("id", *LOCATION_KEY, "reasons", is_valid.alias("accepted"))


def silver_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw record was accepted into silver, with any rejection reasons."""
    raw = read_input(spark, data_dir, "raw_listings")
    return publish_validated(
        raw,
        create_scratch_dir(spark, "silver"),
        create_scratch_dir(spark, "quarantine"),
    )
