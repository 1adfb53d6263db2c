"""Check the assumptions behind the cleaning rules against real records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean, cleaned
from lauter.functions.text import fold, is_filled
from lauter.operators.joins import null_safe_join
from lauter.plans.daily import drop_null_ids
from lauter.plans.quality.profiles import fill_missing_column_stats
from lauter.schema import ADDRESS_LINES, LOCATION_KEY, RAW_COLUMNS, SILVER_COLUMNS
from lauter.sources.inputs import read_input

CLEANED_COLUMNS = ("brewery_type", *ADDRESS_LINES, "city", *LOCATION_KEY, "phone")

# The (preferred, fallback) column pairs that cleaning treats as equivalent.
MERGED_PAIRS = {
    "state": ("state", "state_province"),
    "address": ("street", "address_1"),
}


def audit_cleaning_impact(raw: DataFrame) -> DataFrame:
    """Count changed, filled, emptied and before/after distinct values for each cleaned column."""
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("before"),
            cleaned(name).alias("after"),
        )
        for name in CLEANED_COLUMNS
    ]
    before, after = F.col("before"), F.col("after")
    conditions = {
        "n_changed": ~before.eqNullSafe(after),
        "n_filled": before.isNull() & after.isNotNull(),
        "n_wiped": is_filled(before) & ~is_filled(after),
    }
    impact = (
        raw.select(F.inline(F.array(comparisons)))
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.count_distinct(before).alias("distinct_before"),
            F.count_distinct(after).alias("distinct_after"),
        )
    )
    return fill_missing_column_stats(impact, CLEANED_COLUMNS, impact.columns[1:])


def audit_merge_conflicts(raw: DataFrame) -> DataFrame:
    """Count rows per country by how the preferred and fallback columns compare before merging."""
    pairs = [
        F.struct(
            F.lit(name).alias("pair_name"),
            _classify_column_pair(*map(F.col, columns)).alias("relation"),
        )
        for name, columns in MERGED_PAIRS.items()
    ]
    classified = raw.select(cleaned("country"), F.array(pairs).alias("pairs"))
    return (
        classified.select("country", F.inline("pairs"))
        .groupBy("country", "pair_name", "relation")
        .agg(F.count("*").alias("n_rows"))
    )


def _classify_column_pair(preferred: Column, fallback: Column) -> Column:
    return (
        F.when(preferred.isNull() & fallback.isNull(), "both_null")
        .when(fallback.isNull(), "only_preferred")
        .when(preferred.isNull(), "only_fallback")
        .when(preferred == fallback, "equal")
        .when(fold(preferred) == fold(fallback), "same_fold")
        .when(fold(preferred) == "", "blank_wins")
        .otherwise("conflict")
    )


def audit_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Count the rows, raw versions, cleaned versions and locations of each duplicate id.

    Each aggregation level rolls up the previous one, so it counts the previous level's groups.
    """
    raw = drop_null_ids(raw)
    duplicate_ids = raw.groupBy("id").count().filter(F.col("count") > 1).select("id")
    raw_versions = (
        null_safe_join(raw, duplicate_ids, ["id"], "semi")
        .groupBy(*RAW_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    levels = {
        "n_raw_versions": SILVER_COLUMNS,
        "n_clean_versions": ("id", *LOCATION_KEY),
        "n_locations": ("id",),
    }
    aggregated = clean(raw_versions)
    count_columns = ["n_rows"]
    for name, keys in levels.items():
        aggregated = aggregated.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in count_columns), F.count("*").alias(name)
        )
        count_columns.append(name)
    return aggregated


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of the cleaning rules on each column."""
    return audit_cleaning_impact(read_input(spark, data_dir, "raw_listings"))


def merged_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether state matches state_province and street matches address_1."""
    return audit_merge_conflicts(read_input(spark, data_dir, "raw_listings"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids overcounted in gold, distinguishing exact duplicates from conflicting versions."""
    return audit_duplicate_ids(read_input(spark, data_dir, "raw_listings"))
