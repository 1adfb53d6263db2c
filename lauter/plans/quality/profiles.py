"""Profile the raw columns before cleaning."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.text import character_pattern
from lauter.operators.frequent import find_frequent_values
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.plans.silver.rules import clean_listings
from lauter.schema import TEXT_COLUMNS
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize

# Columns that jobs group or join on, where a placeholder value would become a hot key.
KEY_LIKE_COLUMNS = ("country", "state", "city", "postal_code", "phone", "street")


def fill_missing_column_stats(
    summary: DataFrame, columns: tuple[str, ...], count_columns: list[str]
) -> DataFrame:
    """Ensure ``summary`` has a row per ``column_name``, with zero counts if the table is empty."""
    all_columns = summary.sparkSession.createDataFrame(
        pa.table({"column_name": columns})
    )
    return all_columns.join(summary, "column_name", "left").fillna(0, count_columns)


def profile_columns(
    df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS
) -> DataFrame:
    """Compute null, empty, non-ASCII and distinct counts, max length and mode per text column.

    All metrics are derived from value counts computed in a single scan of all columns.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    conditions = {
        "n_null": value.isNull(),
        "n_empty": value == "",
        "n_non_ascii": F.octet_length(value) > F.length(value),
    }
    profile = value_counts.groupBy("column_name").agg(
        *(
            F.sum(F.when(condition, count)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        weighted_mode(value).alias("top_value"),
        F.max(F.when(value.isNotNull(), count)).alias("top_count"),
    )
    return fill_missing_column_stats(
        profile, columns, [*conditions, "n_distinct", "top_count"]
    )


def postal_patterns(silver: DataFrame) -> DataFrame:
    """Compute the share of each postal code format per country, flagging those under 1% as rare."""
    patterns = (
        silver.filter(F.col("postal_code").isNotNull())
        .groupBy("country", character_pattern("postal_code").alias("pattern"))
        .agg(F.count("*").alias("n_rows"), F.min("postal_code").alias("example"))
    )
    patterns = materialize(patterns)
    totals = patterns.groupBy("country").agg(F.sum("n_rows").alias("total"))
    return null_safe_join(patterns, totals, ["country"]).select(
        "country",
        "pattern",
        "n_rows",
        (F.col("n_rows") / F.col("total")).alias("share"),
        (F.col("n_rows") * 100 < F.col("total")).alias("is_rare"),
        "example",
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column."""
    return profile_columns(read_input(spark, data_dir, "raw_listings"))


def postal_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report common and rare postal code formats, since cleaning does not validate that column."""
    return postal_patterns(clean_listings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and placeholders: raw values that occur in at least 0.2% of rows."""
    raw = read_input(spark, data_dir, "raw_listings")
    return find_frequent_values(raw, KEY_LIKE_COLUMNS, support=0.002, error=0.0002)
