"""Train a classifier on labeled pairs to predict whether two listings are the same business."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import cleaned
from lauter.functions.contacts import is_real_phone, web_host
from lauter.functions.geo import POSITION_COLUMNS, distance_m, valid_coordinates
from lauter.functions.text import empty_to_null, fold, jaccard, trigrams
from lauter.operators.joins import null_safe_join
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize


def prepare_comparison_fields(raw: DataFrame) -> DataFrame:
    """Return one row per id, with its normalized comparison fields in the ``listing`` struct."""
    phone_digits = cleaned("phone")
    text_fields = {
        "name": fold("name"),
        "street": fold(F.coalesce("street", "address_1")),
        "phone": F.when(is_real_phone(phone_digits), phone_digits),
        "host": web_host("website_url"),
        "city": fold("city"),
        "postal_code": fold("postal_code"),
        "type": fold("brewery_type"),
    }
    listing = F.struct(
        *(empty_to_null(text).alias(name) for name, text in text_fields.items()),
        *(
            F.when(valid_coordinates(), F.col(axis)).alias(axis)
            for axis in POSITION_COLUMNS
        ),
    )
    return (
        raw.select("id", listing.alias("listing"))
        .groupBy("id")
        .agg(F.max("listing").alias("listing"))
    )


def pair_features(a: Column, b: Column) -> Column:
    """Compute per-field similarities from -0.5 to 0.5, or 0 where either listing lacks the field.

    Every feature is symmetric, so the order of a pair cannot change its score.
    """
    max_name_length = F.greatest(F.length(a["name"]), F.length(b["name"]))
    pair_distance_m = distance_m(
        (a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])
    )
    similarities = [
        1 - F.levenshtein(a["name"], b["name"]) / max_name_length,
        *(
            jaccard(trigrams(a[field]), trigrams(b[field]))
            for field in ("name", "street")
        ),
        # Match on the suffix, since either number may include a country code.
        a["phone"].endswith(b["phone"]) | b["phone"].endswith(a["phone"]),
        *(a[field] == b[field] for field in ("host", "city", "postal_code", "type")),
        F.exp(-pair_distance_m / 200),
    ]
    return F.array(
        [
            F.coalesce(similarity.cast("double") - 0.5, F.lit(0.0))
            for similarity in similarities
        ]
    )


def score_pairs(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Predict the match probability of each pair. Every fourth pair is held out from training."""
    referenced_ids = pairs.select(
        F.explode(F.array("id_a", "id_b")).alias("id")
    ).distinct()
    listings = materialize(
        prepare_comparison_fields(null_safe_join(raw, referenced_ids, ["id"], "semi"))
    )
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, listings.toDF(f"id_{side}", side), [f"id_{side}"], "left"
        )
    held_out = (F.col("pair_id") % 4 == 0).alias("held_out")
    similarities = pair_features(F.col("a"), F.col("b")).alias("agreements")
    examples = (
        materialize(pairs.select("pair_id", "is_match", held_out, similarities))
        .withColumn("features", array_to_vector(F.col("agreements")))
        .withColumn("label", F.col("is_match").cast("double"))
    )

    training = examples.filter(F.col("is_match").isNotNull() & ~F.col("held_out"))
    n_labeled, n_matches = training.agg(F.count("*"), F.count_if("is_match")).first()
    if 0 < n_matches < n_labeled:
        model = LogisticRegression(regParam=0.003).fit(training)
        scored = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes in the training set, fall back to the smoothed match rate.
        scored = examples.withColumn("score", F.lit((n_matches + 1) / (n_labeled + 3)))
    return scored.select(
        "pair_id",
        "is_match",
        "held_out",
        "score",
        (F.col("score") >= 0.5).alias("predicted_match"),
    )


def predict_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate duplicate pair, including those not yet reviewed."""
    pairs = read_input(spark, data_dir, "review_pairs")
    return score_pairs(pairs, read_input(spark, data_dir, "raw_listings"))
