"""The three gold views: listing counts by type, by location and by both.

Records are not deduplicated, and null keys form their own groups.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from lauter.plans.silver.build import store_raw_as_silver
from lauter.plans.silver.rules import clean_listings
from lauter.plans.stages import run_stage
from lauter.schema import LOCATION_KEY, TYPE_LOCATION_KEY, schema_of
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import CommitMetadata, Table, open_silver_table

# Each view's table name and grouping keys.
VIEWS = {
    "by_type": ("brewery_type",),
    "by_location": LOCATION_KEY,
    "by_type_location": TYPE_LOCATION_KEY,
}
FINEST_VIEW = "by_type_location"


def count_view(silver: DataFrame, view: str) -> DataFrame:
    return silver.groupBy(*VIEWS[view]).count()


def roll_up(counts: DataFrame, view: str, *extra_keys: str) -> DataFrame:
    """Roll up the finest-grained counts to ``view``, so that silver is read only once."""
    return counts.groupBy(*extra_keys, *VIEWS[view]).agg(F.sum("count").alias("count"))


def view_table(
    spark: SparkSession, gold_dir: str, view: str, **partition_keys: DataType
) -> Table:
    schema = schema_of(*VIEWS[view], count=LongType(), **partition_keys)
    return Table(spark, f"{gold_dir}/{view}", schema, list(partition_keys))


def prepare_views(spark: SparkSession, gold_dir: str) -> None:
    """Create an empty table for each view that does not exist yet."""
    for view in VIEWS:
        view_table(spark, gold_dir, view).prepare()


def store_views(
    counts: DataFrame,
    gold_dir: str,
    views: Collection[str] = VIEWS,
    mark: CommitMetadata = None,
) -> None:
    """Overwrite the tables for ``views`` using the counts by type and location."""
    spark = counts.sparkSession
    if FINEST_VIEW in views:
        counts = view_table(spark, gold_dir, FINEST_VIEW).replace(counts, mark).read()
    for view in views:
        if view != FINEST_VIEW:
            view_table(spark, gold_dir, view).replace(roll_up(counts, view), mark)


def publish_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    views: Collection[str] = VIEWS,
    attempts: int = 1,
) -> None:
    """Rebuild the gold views from the silver table, recording its version as commit metadata."""
    silver = open_silver_table(spark, silver_dir)

    def publish() -> None:
        store_views(
            count_view(silver.read(), FINEST_VIEW), gold_dir, views, silver.version
        )

    run_stage("gold", publish, attempts)


def union_views(views: Mapping[str, DataFrame], *extra_keys: str) -> DataFrame:
    """Union the views, labelling rows with ``view_name``. Keys missing from a view are null."""
    labelled = (df.withColumn("view_name", F.lit(view)) for view, df in views.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    return combined.select(*extra_keys, "view_name", *TYPE_LOCATION_KEY, "count")


def read_views(spark: SparkSession, gold_dir: str) -> DataFrame:
    return union_views(
        {view: view_table(spark, gold_dir, view).read() for view in VIEWS}
    )


def gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views from a stored silver table and return their rows."""
    gold_dir = create_scratch_dir(spark, "gold")
    publish_gold(spark, store_raw_as_silver(spark, data_dir).path, gold_dir)
    return read_views(spark, gold_dir)


def gold_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the three views from raw records, with no intermediate silver table."""
    gold_dir = create_scratch_dir(spark, "gold")
    store_views(count_by_type_location(spark, data_dir), gold_dir)
    return read_views(spark, gold_dir)


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per type."""
    return count_view(clean_listings(spark, data_dir), "by_type")


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country and state."""
    return count_view(clean_listings(spark, data_dir), "by_location")


def count_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per type, country and state."""
    return count_view(clean_listings(spark, data_dir), "by_type_location")
