"""Entity resolution: group listings that are transitively linked by a shared phone or address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.contacts import is_real_phone
from lauter.functions.text import empty_to_null, is_filled
from lauter.operators.components import connected_components
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.plans.daily import drop_null_ids
from lauter.plans.silver.rules import clean_listings
from lauter.schema import LOCATION_KEY, SILVER_COLUMNS
from lauter.sources.scratch import materialize

PREMISES_KEY = (*LOCATION_KEY, "city", "address_1")
VOTED_COLUMNS = ("name", "brewery_type", "phone", "website_url")


def link_keys() -> Column:
    """Build the match keys of a cleaned row: its valid phone number and its complete address."""
    # Cleaned values contain no slashes, so the slash-delimited key is unambiguous.
    parts = [
        F.concat(F.lit("/"), F.lower(empty_to_null(name))) for name in PREMISES_KEY
    ]
    return F.array(F.when(is_real_phone("phone"), F.col("phone")), F.concat(*parts))


def resolve_entities(silver: DataFrame) -> DataFrame:
    """Assign each id an ``entity_id`` (the smallest id in its component) and an ``entity_size``.

    Listings that share a match key are linked to the smallest id among them rather than pairwise,
    so a key shared by n listings produces only n edges.
    """
    listings = materialize(
        drop_null_ids(silver).select("id", link_keys().alias("keys")).distinct()
    )
    match_keys = listings.select("id", F.explode("keys").alias("key")).dropna()
    id_ranges = match_keys.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_keys = id_ranges.filter(F.col("first") < F.col("last"))
    components = connected_components(
        null_safe_join(match_keys, shared_keys, ["key"]).select("id", "first")
    )
    ids = listings.select("id").distinct()
    return ids.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("entity_id"),
        F.coalesce("size", F.lit(1)).alias("entity_size"),
    )


def build_master_records(silver: DataFrame) -> DataFrame:
    """Build one record per entity from each column's most frequent value in its distinct rows."""
    versions = materialize(drop_null_ids(silver).select(*SILVER_COLUMNS).distinct())
    entity_records = null_safe_join(
        versions.select("id", *VOTED_COLUMNS), resolve_entities(versions), ["id"]
    )
    field_values = entity_records.unpivot(
        ["entity_id", "entity_size"], list(VOTED_COLUMNS), "field", "value"
    )
    value_counts = field_values.groupBy(field_values.columns).count()

    def most_frequent_value(field: str) -> Column:
        is_candidate = (F.col("field") == field) & is_filled("value")
        return weighted_mode(F.when(is_candidate, F.col("value"))).alias(field)

    entities = value_counts.groupBy("entity_id", F.col("entity_size").alias("n_ids"))
    return entities.agg(*map(most_frequent_value, VOTED_COLUMNS))


def duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity that each listing belongs to."""
    return resolve_entities(clean_listings(spark, data_dir))


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record for each group of connected listings."""
    return build_master_records(clean_listings(spark, data_dir))
