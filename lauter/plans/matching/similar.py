"""Find pairs of near-duplicate listings by fuzzy matching.

Identical texts are deduplicated before comparison and expanded to id pairs only in the last step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.text import fold
from lauter.operators.edit_distance import edit_distance_join
from lauter.operators.jaccard import find_similar_texts
from lauter.operators.pairs import expand_to_id_pairs
from lauter.plans.daily import drop_null_ids
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize


def find_similar_names(raw: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all id pairs in the same city whose names are within edit distance ``max_edits``.

    Names and locations are normalized to lowercase alphanumeric characters before comparison.
    """
    state = F.coalesce("state", "state_province")
    blocking_key = F.concat_ws("/", fold("country"), fold(state), fold("city")).alias(
        "block"
    )
    normalized = materialize(
        drop_null_ids(raw)
        .select("id", blocking_key, fold("name").alias("text"))
        .distinct()
    )
    has_complete_location = F.col("block").like("_%/_%/_%")
    names = normalized.filter(has_complete_location & (F.col("text") != ""))
    pairs = expand_to_id_pairs(
        edit_distance_join(names, max_edits), names, {"edits": 0}
    )
    return pairs.groupBy("id_a", "id_b").agg(F.min("edits").alias("edits"))


def find_similar_listings(raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find id pairs across all locations by trigram Jaccard similarity of name, street and city."""
    text = fold(F.concat_ws("", "name", F.coalesce("street", "address_1"), "city"))
    texts = (
        drop_null_ids(raw)
        .select("id", text.alias("text"))
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    texts = materialize(texts.filter(F.length("text") >= 3))
    return expand_to_id_pairs(
        find_similar_texts(texts, threshold), texts, {"similarity": 1.0}
    )


def duplicate_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: different ids with near-identical names in the same city."""
    return find_similar_names(read_input(spark, data_dir, "raw_listings"))


def approx_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate listings across the directory, even if their location keys differ."""
    return find_similar_listings(read_input(spark, data_dir, "raw_listings"))
