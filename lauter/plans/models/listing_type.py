"""Predict a listing's type from the words in its name and from which fields are populated.

The model is naive Bayes: it trains in one pass and is count-based, so it does not depend on row
order. It is a table with one row per token and label that grows with the directory, so it is
applied with distributed joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.geo import valid_coordinates
from lauter.functions.text import empty_to_null, is_filled, join_labels
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.plans.daily import drop_null_ids
from lauter.plans.models.holdout import is_held_out
from lauter.session import ROWS_PER_TASK, scale_parallelism, estimate_task_count
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize

SMOOTHING = 0.1

# Maximum number of model rows to broadcast. The remaining rows use a shuffle join.
BROADCAST_WEIGHTS = 100_000

_TYPICAL_TOKENS_PER_RECORD = 5

# Fixed-point scale for storing logarithms as integers, so that sums do not depend on row order.
_PARTS = 10_000


def listing_tokens() -> Column:
    """Tokenize a raw record into its name's word bigrams and one token for its populated fields."""
    populated_fields = join_labels(
        {
            "street": is_filled(F.coalesce("street", "address_1")),
            "position": valid_coordinates(),
            "phone": is_filled("phone"),
            "website": is_filled("website_url"),
        }
    )
    words = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]+", " ")
    # Append an end marker so the last word, the most predictive of the type, gets its own bigram.
    padded_words = F.concat_ws(" ", F.trim(words), F.lit("$"))
    bigrams = F.regexp_extract_all(padded_words, F.lit(r"(?=(\S+ \S+))\S+"), 1)
    return F.array_union(bigrams, F.array(F.concat(F.lit("filled:"), populated_fields)))


def predict_types(raw: DataFrame) -> DataFrame:
    """Return one row per id with its ``label``, ``held_out`` flag, prediction and confidence."""
    label = empty_to_null(F.trim(F.lower("brewery_type")))
    records = drop_null_ids(raw).select(
        "id", label.alias("label"), listing_tokens().alias("tokens")
    )
    labels = records.groupBy("id").agg(F.min("label").alias("label"))
    with scale_parallelism(raw.sparkSession, raw.count() * _TYPICAL_TOKENS_PER_RECORD):
        listings = materialize(labels.withColumn("held_out", is_held_out("id")))
        tokens = records.select("id", F.explode_outer("tokens").alias("token"))
        tokens = materialize(tokens.distinct())
        training = listings.filter(F.col("label").isNotNull() & ~F.col("held_out"))

        label_counts = training.groupBy("label").count()
        majority_prediction = label_counts.agg(
            _prediction_struct(weighted_mode("label"), F.max("count") / F.sum("count"))
        ).scalar()
        token_weights = _join_token_weights(
            tokens, _fit_weights(tokens, training, label_counts), label_counts.count()
        )
        predictions = listings.join(_predict_labels(token_weights), "id", "left")
        predictions = predictions.withColumn(
            "answer", F.coalesce("answer", majority_prediction)
        )
        return materialize(predictions.select("id", "label", "held_out", "answer.*"))


def _prediction_struct(predicted_type: Column, confidence: Column) -> Column:
    return F.struct(
        predicted_type.alias("predicted_type"), confidence.alias("confidence")
    )


def _fit_weights(
    tokens: DataFrame, training: DataFrame, label_counts: DataFrame
) -> DataFrame:
    """Fit the model, returning one row per token and label that co-occur in the training set."""

    def scaled_log(value: Column) -> Column:
        return F.round(_PARTS * F.log(value)).cast("bigint")

    # Each known token adds a label's ``unseen`` log-likelihood, plus a ``bonus`` if they co-occur.
    # ``leads`` flags one row per token, so that tokens can still be counted after a join.
    weights = {
        "bonus": scaled_log(1 + F.col("count") / SMOOTHING),
        "leads": F.row_number().over(Window.partitionBy("token").orderBy("label")) == 1,
    }
    counts = null_safe_join(tokens, training, ["id"]).groupBy("token", "label").count()
    counts = materialize(counts.withColumns(weights))
    unseen_probability = SMOOTHING / (
        F.sum("count") + SMOOTHING * counts.filter("leads").count()
    )
    labels = (
        counts.groupBy("label")
        .agg(scaled_log(unseen_probability).alias("unseen"))
        .join(label_counts, "label")
    )
    labels = labels.select("label", "unseen", scaled_log(F.col("count")).alias("prior"))
    return materialize(null_safe_join(counts, materialize(labels), ["label"]))


def _join_token_weights(
    tokens: DataFrame, weights: DataFrame, n_labels: int
) -> DataFrame:
    """Join tokens to their weights, partitioned by id with a partition count sized to the output.

    Common tokens occur with nearly every label, so they are broadcast-joined after the shuffle.
    """
    token_counts = weights.groupBy("token").agg(F.sum("count").alias("uses"))
    top_tokens = token_counts.orderBy(F.desc("uses"), "token").limit(
        BROADCAST_WEIGHTS // max(n_labels, 1)
    )
    common_tokens = F.broadcast(materialize(top_tokens.select("token")))
    weight = F.struct("label", "prior", "unseen", "bonus", "leads")
    weights = weights.select("token", weight.alias("weight"))
    common_weights = null_safe_join(weights, common_tokens, ["token"], "semi").toDF(
        "token", "common_weight"
    )

    common_rows = null_safe_join(tokens, common_tokens, ["token"], "semi")
    weighted_rare_rows = null_safe_join(
        null_safe_join(tokens, common_tokens, ["token"], "anti"), weights, ["token"]
    ).drop("token")
    weight_counts = F.broadcast(common_weights.groupBy("token").count())
    rows_per_token = F.coalesce("count", F.lit(1))
    (n_rows,) = (
        null_safe_join(tokens, weight_counts, ["token"], "left")
        .agg(F.sum(rows_per_token))
        .first()
    )
    n_tasks = estimate_task_count(tokens.sparkSession, n_rows or 0, ROWS_PER_TASK)
    repartitioned = common_rows.unionByName(
        weighted_rare_rows, allowMissingColumns=True
    ).repartition(n_tasks, "id")
    repartitioned = null_safe_join(
        repartitioned, F.broadcast(common_weights), ["token"], "left"
    )
    merged_weight = F.coalesce("weight", "common_weight")
    return repartitioned.withColumn("weight", merged_weight).select("id", "weight.*")


def _predict_labels(token_weights: DataFrame) -> DataFrame:
    """Predict each id's label as ``answer``, among those seen in training with any of its tokens."""
    by_id_and_label = token_weights.groupBy("id", "label", "prior", "unseen")
    bonuses = by_id_and_label.agg(
        F.sum("bonus").alias("bonus"), F.count_if("leads").alias("n_tokens")
    )
    id_window = Window.partitionBy("id")
    score = (
        F.col("prior")
        + F.sum("n_tokens").over(id_window) * F.col("unseen")
        + F.col("bonus")
    )
    scores = bonuses.select("id", "label", score.alias("score"))
    log_odds_vs_best = (F.col("score") - F.max("score").over(id_window)) / _PARTS
    odds = scores.withColumn(
        "odds", F.rint(1e9 * F.exp(log_odds_vs_best)).cast("bigint")
    )
    prediction = _prediction_struct(
        weighted_mode("label", "odds"), F.max("odds") / F.sum("odds")
    )
    return odds.filter("odds > 0").groupBy("id").agg(prediction.alias("answer"))


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's type, for imputing missing types and flagging suspect ones."""
    return predict_types(read_input(spark, data_dir, "raw_listings"))
