"""Rank raw records by anomaly score within each country.

Each record is reduced to categorical features that describe its field formats, such as the phone
number pattern. The model is the frequency of each feature value per country, and a record's score
is its total surprisal in bits (as in Goldstein and Dengel, "Histogram-based outlier score", 2012).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.cleaning import cleaned
from lauter.functions.contacts import is_real_phone
from lauter.functions.geo import POSITION_COLUMNS, valid_coordinates
from lauter.functions.text import character_pattern, join_labels
from lauter.operators.joins import null_safe_join
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize

# Pseudo-count for smoothing a country's frequencies towards the global ones, so that anomalies in
# a small or misspelt country do not score as normal.
PRIOR_RECORDS = 500

# A feature is reported as a reason if its value's frequency is below RARE_SHARE. The top
# contributor to a score is reported if its value's frequency is below COMMON_SHARE.
RARE_SHARE = 0.01
COMMON_SHARE = 0.5

# Patterns that flag malformed free text.
TEXT_FLAG_PATTERNS = {
    "no_letters": r"\A\P{L}*\z",
    "upper_case": r"\A(?=.*\p{Lu})\P{Ll}*\z",
    "odd_spacing": r"\A | \z|  |[\p{Z}\p{Cc}&&[^ ]]",
    "symbols": r'[\p{S}\p{Cf}\p{Co}"“”\\?*]',
    "misdecoded": r"[ÂÃÐÑâ][\x{80}-\x{BF}€‚„…‹›œž]|\x{FFFD}",
}


def record_features() -> dict[str, Column]:
    """Return a raw record's categorical features as short strings, null where the field is null."""
    has_position = F.col("latitude").isNotNull() | F.col("longitude").isNotNull()
    region = F.concat_ws(",", *(F.floor(F.col(axis) / 30) for axis in POSITION_COLUMNS))
    url = F.col("website_url")
    url_format = (
        F.when(url.rlike(r"\Ahttps?://[^\s/]+\.\S+\z"), "url")
        .when(url.contains("."), "loose")
        .when(url.isNotNull(), "junk")
    )
    is_invalid_phone = ~is_real_phone(cleaned("phone"))
    return {
        "name": _text_flags(F.col("name")),
        "street": _text_flags(F.coalesce("street", "address_1")),
        "city": _text_flags(F.col("city")),
        "state": _text_flags(F.coalesce("state", "state_province")),
        "brewery_type": cleaned("brewery_type"),
        "postal_code": character_pattern("postal_code"),
        "phone": F.when(is_invalid_phone, "junk").otherwise(character_pattern("phone")),
        "website_url": url_format,
        "coordinates": F.when(valid_coordinates(), region).when(
            has_position, "invalid"
        ),
    }


def _text_flags(text: Column) -> Column:
    flags = {flag: text.rlike(pattern) for flag, pattern in TEXT_FLAG_PATTERNS.items()}
    return F.when(
        text.isNotNull(), join_labels(flags | {"overlong": F.length(text) > 100})
    )


def anomaly_scores(raw: DataFrame) -> DataFrame:
    """Compute each raw record's ``score``, ``country_rank`` (most anomalous first) and ``reasons``.

    Records with the same country and features share a profile, which is scored only once.
    """
    features = record_features()
    feature_values = F.array(*features.values()).alias("traits")
    records = materialize(raw.select("id", "name", cleaned("country"), feature_values))
    profile_key = ["country", "traits"]
    profile_counts = materialize(records.groupBy(profile_key).count())
    feature_rows = profile_counts.select(
        "*", F.posexplode("traits").alias("trait", "value")
    )

    feature_name = F.lit(list(features))[F.col("trait")].alias("name")
    reasons = F.filter(
        F.sort_array(F.collect_list(F.struct("share", feature_name))),
        lambda feature, index: feature["share"]
        < F.when(index == 0, COMMON_SHARE).otherwise(RARE_SHARE),
    )
    profiles = materialize(
        null_safe_join(
            feature_rows, _smoothed_shares(feature_rows), ["country", "trait", "value"]
        )
        .groupBy(*profile_key, "count")
        .agg(
            (F.sum(F.ceil(-100 * F.log2("share"))) / 100).alias("score"),
            F.array_join(reasons["name"], ",").alias("reasons"),
        )
    )
    # Scores have two decimal places, so each window partition has at most a few thousand rows.
    rank_window = Window.partitionBy("country").orderBy(F.desc("score"))
    score_counts = profiles.groupBy("country", "score").agg(F.sum("count").alias("n"))
    rank = F.sum("n").over(rank_window) - F.col("n") + 1
    ranks = score_counts.select("country", "score", rank.alias("country_rank"))
    scored = null_safe_join(
        records, null_safe_join(profiles, ranks, ["country", "score"]), profile_key
    )
    return scored.select("id", "name", "country", "score", "country_rank", "reasons")


def _smoothed_shares(feature_rows: DataFrame) -> DataFrame:
    """Compute the smoothed relative frequency (``share``) of each feature value per country."""

    def sum_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("count").alias(output_col))

    value_counts = materialize(
        sum_counts(feature_rows, "count", "country", "trait", "value")
    )
    record_counts = value_counts.filter(F.col("trait") == 0)
    overall_share = F.col("overall") / sum_counts(record_counts, "total").scalar()
    share = (F.col("count") + PRIOR_RECORDS * overall_share) / (
        F.col("in_country") + PRIOR_RECORDS
    )
    with_totals = null_safe_join(
        value_counts,
        sum_counts(value_counts, "overall", "trait", "value"),
        ["trait", "value"],
    )
    with_totals = null_safe_join(
        with_totals, sum_counts(record_counts, "in_country", "country"), ["country"]
    )
    return with_totals.select("country", "trait", "value", share.alias("share"))


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record for anomalies within its country, like garbled text or invalid contacts."""
    return anomaly_scores(read_input(spark, data_dir, "raw_listings"))
