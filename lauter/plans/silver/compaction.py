"""Compact a partitioned table to keep its files near the target size."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.operators.joins import null_safe_join
from lauter.plans.daily import deduplicate_and_clean
from lauter.plans.silver.build import store_raw_as_silver
from lauter.plans.stages import StageFailed
from lauter.schema import LOCATION_KEY, SILVER_COLUMNS
from lauter.session import estimate_task_count
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import Table, open_silver_table

# Approximate number of silver rows in a file of the target size.
ROWS_PER_TASK = 1_500_000


def partition_file_stats(table: Table) -> DataFrame:
    """Return ``n_rows``, ``n_files``, ``n_bytes`` and ``largest_file`` for each partition."""
    file_stats = (
        table.read()
        .groupBy(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(*table.partition_by).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.max("file_size").alias("largest_file"),
    )


def compact(table: Table) -> DataFrame:
    """Rewrite the partitions that have too many files or an oversized one.

    Each partition is split evenly into as many files as its size requires, each written by a
    separate task. Row counts are validated before any existing file is replaced. Returns the
    partition statistics from before compaction.
    """
    keys = table.prepare().partition_by
    target_file_count = F.ceil(F.col("n_bytes") / table.file_bytes)
    stats = materialize(
        partition_file_stats(table).withColumn("wanted", target_file_count)
    )
    is_oversized = F.col("largest_file") > 2 * table.file_bytes
    to_compact = stats.filter((F.col("n_files") > F.col("wanted")) | is_oversized)
    partitions = table.partitions_of(to_compact)
    if not partitions:
        return stats.drop("wanted")
    n_tasks = estimate_task_count(
        table.spark, to_compact.agg(F.sum("n_bytes")).first()[0], table.file_bytes
    )

    def validate_row_counts(staged: DataFrame) -> None:
        if (
            not to_compact.select(*keys, "n_rows")
            .subtract(staged.groupBy(*keys).count())
            .isEmpty()
        ):
            raise StageFailed(f"Compaction would change the row counts of {table.path}")

    def repartition_for_write(staged: DataFrame) -> DataFrame:
        # The staged file name and row index are unique even for duplicate rows and stable on retry.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        salted = null_safe_join(
            staged.withColumn("_place", position_hash),
            to_compact.select(*keys, "wanted"),
            keys,
        )
        task_id = F.pmod(
            F.hash(*keys) + F.pmod("_place", "wanted"), F.lit(n_tasks)
        ).cast("int")
        return salted.repartitionById(n_tasks, task_id)

    df = table.read().filter(table.in_partitions(partitions))
    table.rewrite_partitions(
        partitions, df, table.mark, validate_row_counts, repartition_for_write
    )
    return stats.drop("wanted")


def append_days(
    daily: DataFrame, silver_dir: str, rows_per_task: int = ROWS_PER_TASK
) -> Table:
    """Append fetched records to silver in one job, writing separate files for each fetch date."""
    silver = open_silver_table(daily.sparkSession, silver_dir).prepare()
    daily_counts = daily.groupBy(utc_date("fetched_at")).count().collect()
    if not daily_counts:
        return silver
    # Assign each date a dedicated range of task ids, sized by its row count.
    task_counts = [math.ceil(n_rows / rows_per_task) for _, n_rows in daily_counts]
    date_index = F.array_position(
        F.lit([day for day, _ in daily_counts]), F.col("fetch_date")
    ).cast("int")
    task_offset = F.element_at(F.lit([0, *accumulate(task_counts)]), date_index)
    task_id = task_offset + F.pmod(
        F.hash("record_id"), F.element_at(F.lit(task_counts), date_index)
    )
    records = deduplicate_and_clean(daily, *SILVER_COLUMNS)
    return silver.append(
        records, lambda df: df.repartitionById(sum(task_counts), task_id)
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily appends and report row counts and before/after file counts per location."""
    daily = read_input(spark, data_dir, "daily_listings")
    silver = append_days(daily, create_scratch_dir(spark, "silver"))
    before = compact(silver).select(
        *LOCATION_KEY, F.col("n_files").alias("files_before")
    )
    after = (
        silver.read()
        .groupBy(*LOCATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    return null_safe_join(after, before, LOCATION_KEY).select(
        *LOCATION_KEY, "n_rows", "n_ids", "files_before", "files_after"
    )


def sized_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table and return the row, file and byte counts of each partition."""
    return partition_file_stats(store_raw_as_silver(spark, data_dir))
