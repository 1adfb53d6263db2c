"""Listing change history across fetches, which a daily overwrite would lose."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date
from lauter.functions.text import join_labels
from lauter.operators.ranking import latest_per_group
from lauter.operators.running import HOT_GROUP_ROWS, OrderedGroups, RunningAggregate
from lauter.plans.daily import (
    RECENCY_ORDER,
    drop_null_ids,
    collect_utc_dates,
    with_next_date,
)
from lauter.schema import SILVER_COLUMNS
from lauter.sources.inputs import read_input
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import store

VALUE_COLUMNS = [name for name in SILVER_COLUMNS if name != "id"]


def build_timelines(
    daily_df: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> OrderedGroups:
    """Group records by id, ordered by fetch time.

    Hot ids are bucketed by second, so each bucket has at most a million distinct timestamps.
    """
    return OrderedGroups(
        drop_null_ids(daily_df),
        ["id"],
        "fetched_at",
        F.unix_seconds("fetched_at"),
        hot_rows,
    )


def with_previous_values(
    daily_df: DataFrame, groups: OrderedGroups, columns: list[str]
) -> DataFrame:
    """Return one row per id and timestamp, with current and previous cleaned ``columns``.

    The values are in the structs ``now`` and ``before``. ``before`` is null for an id's first row.
    """
    cleaned_df = clean(drop_null_ids(daily_df)).select(
        "id", *RECENCY_ORDER, F.struct(columns).alias("now")
    )
    deduped_df = latest_per_group(cleaned_df, ["id", "fetched_at"], ["record_id"])
    scanned_df = groups.scan(
        deduped_df, previous=RunningAggregate(F.max, F.struct("fetched_at", "now"))
    )
    return scanned_df.select(
        "id", "fetched_at", "now", F.col("previous.now").alias("before")
    )


def listing_versions(daily_df: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Build the SCD Type 2 history: listing versions, numbered from 1, with validity intervals."""
    groups = build_timelines(daily_df, hot_rows)
    changes_df = with_previous_values(daily_df, groups, VALUE_COLUMNS).filter(
        ~F.col("now").eqNullSafe(F.col("before"))
    )
    versions_df = groups.scan(
        changes_df.drop("before"),
        earlier=RunningAggregate(F.sum, F.lit(1)),
        valid_to=RunningAggregate(F.min, "fetched_at", "after"),
    )
    return versions_df.select(
        "id",
        "now.*",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def change_feed(daily_df: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes between consecutive daily snapshots, with new values.

    A snapshot has one row per id, so each window partition has at most one row per date.
    """
    dated_df = drop_null_ids(daily_df).withColumn("fetch_date", utc_date("fetched_at"))
    snapshots_df = clean(
        latest_per_group(dated_df, ["id", "fetch_date"], RECENCY_ORDER)
    )
    snapshots_df = snapshots_df.select(
        "id", "fetch_date", F.struct(VALUE_COLUMNS).alias("now")
    )
    id_window = Window.partitionBy("id").orderBy("fetch_date")
    in_previous_snapshot = F.lag("next_date").over(id_window) == F.col("fetch_date")
    transitions_df = with_next_date(
        snapshots_df, "fetch_date", collect_utc_dates(daily_df)
    ).withColumns(
        {
            "before": F.when(in_previous_snapshot, F.lag("now").over(id_window)),
            "leaves": ~F.lead("fetch_date")
            .over(id_window)
            .eqNullSafe(F.col("next_date")),
        }
    )
    current = F.col("now")
    previous = F.col("before")
    is_delete = F.col("is_delete")
    change_type = (
        F.when(is_delete, "delete")
        .when(previous.isNull(), "insert")
        .otherwise("update")
    )
    changed_columns = join_labels(
        {
            name: ~current[name].eqNullSafe(previous[name])
            for name in sorted(VALUE_COLUMNS)
        }
    )
    return (
        transitions_df.withColumn("is_delete", F.explode(F.lit([False, True])))
        .filter(
            F.when(is_delete, F.col("leaves")).otherwise(~current.eqNullSafe(previous))
        )
        .select(
            F.when(is_delete, F.col("next_date"))
            .otherwise(F.col("fetch_date"))
            .alias("fetch_date"),
            "id",
            change_type.alias("change"),
            F.when(change_type == "update", changed_columns).alias("changed_columns"),
            F.when(~is_delete, current).alias("new_values"),
        )
    )


def transition_counts(daily_df: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Count transitions and distinct listings per day for each (from_type, to_type) pair."""
    transitions_df = with_previous_values(
        daily_df, build_timelines(daily_df, hot_rows), ["brewery_type"]
    )
    return (
        transitions_df.filter(F.col("now") != F.col("before"))
        .groupBy(
            utc_date("fetched_at").alias("fetch_date"),
            F.col("before.brewery_type").alias("from_type"),
            F.col("now.brewery_type").alias("to_type"),
        )
        .agg(F.count("*").alias("n_transitions"), F.count_distinct("id").alias("n_ids"))
    )


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of listing versions and their validity intervals."""
    versions_df = listing_versions(read_input(spark, data_dir, "daily_listings"))
    return store(versions_df, create_scratch_dir(spark, "history"))


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily change feed, partitioned by date, and return it without ``new_values``."""
    changes_df = change_feed(read_input(spark, data_dir, "daily_listings"))
    return store(changes_df, create_scratch_dir(spark, "changes"), ["fetch_date"]).drop(
        "new_values"
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brewery type transitions across refreshes, such as openings and closures."""
    return transition_counts(read_input(spark, data_dir, "daily_listings"))
