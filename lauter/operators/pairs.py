"""Expand pairs of matching texts into pairs of record ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join
from lauter.sources.scratch import materialize

IDS_PER_SALT = 200


def expand_to_id_pairs(
    matches: DataFrame,
    records: DataFrame,
    exact_match_scores: Mapping[str, float],
    ids_per_salt: int = IDS_PER_SALT,
) -> DataFrame:
    """Return (id_a, id_b) and a score, with id_a < id_b, for records with matching or equal texts.

    ``records`` has ``id``, ``text`` and optional blocking keys. ``matches`` has those keys,
    ``text_a``, ``text_b`` and the score column. ``exact_match_scores`` maps that column to its value
    for equal texts.

    A text shared by many ids is small on input but produces a very large number of pairs, which AQE
    cannot predict. Such hot keys are salted to spread the output across tasks.
    """
    keys = records.drop("id").columns
    duplicate_texts = materialize(
        records.groupBy(keys).count().filter(F.col("count") > 1)
    )
    self_pair_columns = {"text_a": F.col("text"), "text_b": F.col("text")}
    scores = {name: F.lit(score) for name, score in exact_match_scores.items()}
    pairs = matches.union(
        duplicate_texts.withColumns(self_pair_columns | scores).select(matches.columns)
    )

    hot_keys = duplicate_texts.filter(F.col("count") > ids_per_salt)
    n_salts = F.coalesce(F.ceil(F.col("count") / ids_per_salt), F.lit(1))
    salt = F.pmod(F.xxhash64("id"), n_salts).alias("salt")
    salted = null_safe_join(records, hot_keys, keys, "left").select(*keys, "id", salt)
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs.withColumn("text", F.col(f"text_{side}")), hot_keys, keys, "left"
        )
        pairs = pairs.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        ).drop("count")
        pairs = null_safe_join(
            pairs, salted.withColumnRenamed("id", side), [*keys, "salt"]
        )

    a, b = F.col("a"), F.col("b")
    is_unique_pair = F.when(F.col("text_a") == F.col("text_b"), a < b).otherwise(a != b)
    ordered_ids = [F.least(a, b).alias("id_a"), F.greatest(a, b).alias("id_b")]
    return pairs.filter(is_unique_pair).select(*ordered_ids, *scores)
