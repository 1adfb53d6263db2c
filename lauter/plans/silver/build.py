"""Rebuild the silver table with a full overwrite, and read selected partitions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lauter.functions.cleaning import clean
from lauter.plans.bronze.scan import restore_bronze
from lauter.plans.daily import (
    deduplicate_and_clean,
    filter_by_fetch_date,
    drop_null_ids,
    collect_utc_dates,
)
from lauter.plans.stages import run_stage
from lauter.schema import LOCATION_KEY, RAW_COLUMNS, SILVER_COLUMNS
from lauter.sources.bronze import (
    FILE_KEY,
    Sources,
    read_chunks,
    parse_records,
    parse_chunk_records,
)
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import CommitMetadata, Table, Transform, open_silver_table

LocationRequest = Mapping[str, str | None]

# Filters for the standard extract: one state, one whole country, and listings with no country.
EXTRACT_LOCATIONS = (
    {"country": "united tarvane", "state": "vengoral-zalmo"},
    {"country": "brünhavia"},
    {"country": None},
)


def build_silver(
    spark: SparkSession,
    sources: Sources,
    silver_dir: str,
    attempts: int = 1,
    **path_columns: Column
) -> Table:
    """Build a new silver table from the cleaned records of bronze directories or glob patterns.

    Files may be pages or JSON Lines, plain or gzip-compressed. ``path_columns`` defines extra
    columns derived from each file's ``path``. Raises ``StageFailed`` if reading or writing fails.
    """

    def build() -> Table:
        cleaned = clean(
            parse_chunk_records(read_chunks(spark, sources)).withColumns(path_columns)
        )
        extra_fields = {name: cleaned.schema[name].dataType for name in path_columns}
        return open_silver_table(spark, silver_dir, **extra_fields).replace(cleaned)

    return run_stage("silver", build, attempts)


def replace_silver(
    raw: DataFrame,
    silver_dir: str,
    mark: CommitMetadata = None,
    clean_fn: Transform = clean,
) -> Table:
    """Apply ``clean_fn`` to the ``raw`` records and overwrite the silver table with the result."""
    return open_silver_table(raw.sparkSession, silver_dir).replace(clean_fn(raw), mark)


def already_clean(records: DataFrame) -> DataFrame:
    """Return ``records`` unchanged, as a no-op transform for data that is already cleaned."""
    return records


def replace_with_latest(files: DataFrame, silver_dir: str) -> Table:
    """Overwrite silver with each id's record from the latest file, plus its ``n_copies`` count."""
    order_columns = ["modified_at", *FILE_KEY, "position"]
    latest = (
        drop_null_ids(parse_records(files))
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*RAW_COLUMNS), F.struct(order_columns)).alias("record"),
            F.count("*").alias("n_copies"),
        )
        .select("record.*", "n_copies")
    )
    return open_silver_table(
        files.sparkSession, silver_dir, n_copies=LongType()
    ).replace(clean(latest))


def read_locations(
    spark: SparkSession, silver_dir: str, requests: Iterable[LocationRequest]
) -> DataFrame:
    """Read the silver rows that match any request, using partition pruning to skip other files.

    A request specifies a cleaned ``country``, ``state`` or both. None matches a null key, and an
    omitted key matches any value.
    """

    def build_predicate(request: LocationRequest) -> Column:
        conditions = (F.col(key).eqNullSafe(value) for key, value in request.items())
        return reduce(operator.and_, conditions, F.lit(True))

    return (
        open_silver_table(spark, silver_dir)
        .read()
        .filter(reduce(operator.or_, map(build_predicate, requests), F.lit(False)))
    )


def rows_per_location(silver: DataFrame, count_column: str) -> DataFrame:
    return silver.groupBy(*LOCATION_KEY).agg(F.count("*").alias(count_column))


def store_raw_as_silver(spark: SparkSession, data_dir: str) -> Table:
    """Build a new silver table from the ``raw_listings`` input in ``data_dir``."""
    return replace_silver(
        read_input(spark, data_dir, "raw_listings"), create_scratch_dir(spark, "silver")
    )


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the bronze files and read it back."""
    return build_silver(
        spark, restore_bronze(spark, data_dir), create_scratch_dir(spark, "silver")
    ).read()


def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver deduplicated by listing, since leftover and shifted pages repeat records."""
    files = read_input(spark, data_dir, "bronze_files")
    return replace_with_latest(files, create_scratch_dir(spark, "silver")).read()


def silver_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per location before and after the last daily fetch overwrites the first."""
    daily = read_input(spark, data_dir, "daily_listings")
    dates = collect_utc_dates(daily) or [None]
    silver = open_silver_table(spark, create_scratch_dir(spark, "silver"))
    silver.replace(
        deduplicate_and_clean(filter_by_fetch_date(daily, dates[0]), *SILVER_COLUMNS)
    )
    before = materialize(rows_per_location(silver.read(), "rows_before"))
    silver.replace(
        deduplicate_and_clean(filter_by_fetch_date(daily, dates[-1]), *SILVER_COLUMNS)
    )
    combined = before.unionByName(
        rows_per_location(silver.read(), "rows_after"), allowMissingColumns=True
    )
    totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return combined.groupBy(*LOCATION_KEY).agg(*totals).fillna(0)


def silver_location_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table and read back the rows that match ``EXTRACT_LOCATIONS``."""
    return read_locations(
        spark, store_raw_as_silver(spark, data_dir).path, EXTRACT_LOCATIONS
    )


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table and return the row count of each partition."""
    return rows_per_location(store_raw_as_silver(spark, data_dir).read(), "n_rows")


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table and read it back, restoring country and state from partition paths."""
    return store_raw_as_silver(spark, data_dir).read()
