"""Incrementally update listing tables from a stream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import first_per_group
from lauter.plans.daily import RECENCY_ORDER, drop_null_ids
from lauter.schema import LOCATION_KEY, schema_of
from lauter.sources.bronze import FILE_KEY, parse_records
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialized, create_scratch_dir
from lauter.sources.tables import Table, open_silver_table
from lauter.streaming.running import replay


def appended_silver_table(spark: SparkSession, path: str) -> Table:
    return open_silver_table(spark, path, feed_id=LongType(), file_name=StringType())


def append_to_silver(files: DataFrame, silver_dir: str) -> DataStreamWriter:
    """Clean streamed bronze files and append to silver, exactly once via the file sink's log."""
    silver = appended_silver_table(files.sparkSession, silver_dir)
    records = (
        clean(parse_records(files))
        .select(silver.schema.names)
        .hint("rebalance", *LOCATION_KEY)
    )
    return (
        records.writeStream.format("parquet")
        .partitionBy(*LOCATION_KEY)
        .option("path", silver.path)
    )


def current_silver_table(spark: SparkSession, path: str) -> Table:
    return open_silver_table(
        spark, path, fetched_at=TimestampType(), record_id=LongType()
    )


def keep_current(listings: DataFrame, silver_dir: str) -> DataStreamWriter:
    """Upsert each listing's latest record into silver, ignoring older records that arrive late."""
    spark = listings.sparkSession
    silver = current_silver_table(spark, silver_dir).prepare()
    newest_first = [F.desc(name) for name in RECENCY_ORDER]

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        with materialized(
            clean(first_per_group(batch, ["id"], newest_first)), spark
        ) as candidates:
            _upsert_first(silver, candidates, newest_first)

    return drop_null_ids(listings).writeStream.foreachBatch(merge_batch)


def new_listings_table(spark: SparkSession, path: str) -> Table:
    """Open the table partitioned by first fetch date, so only late records touch old partitions."""
    recency_columns = {
        "fetched_at": TimestampType(),
        "record_id": LongType(),
        "fetch_date": DateType(),
    }
    return Table(
        spark,
        path,
        schema_of("id", "name", *LOCATION_KEY, **recency_columns),
        ["fetch_date"],
    )


def announce_new(
    listings: DataFrame, directory: DataFrame, path: str
) -> DataStreamWriter:
    """Upsert the earliest record for each fetched id that is not in the static ``directory``."""
    spark = listings.sparkSession
    table = new_listings_table(spark, path).prepare()

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        earliest = clean(first_per_group(batch, ["id"], RECENCY_ORDER)).select(
            table.schema.names
        )
        with materialized(earliest, spark) as candidates:
            # Filter the directory to the batch's ids first, so that a small batch avoids
            # shuffling the directory.
            matched = null_safe_join(directory, candidates.select("id"), ["id"], "semi")
            known_ids = matched.select("id").distinct()
            with materialized(candidates.join(known_ids, "id", "anti")) as new_listings:
                _upsert_first(table, new_listings, RECENCY_ORDER)

    with_fetch_date = drop_null_ids(listings).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    return with_fetch_date.writeStream.foreachBatch(merge_batch)


def _upsert_first(
    table: Table, candidates: DataFrame, order_by: Sequence[Column | str]
) -> None:
    """Idempotently merge ``candidates``, keeping the first row per id according to ``order_by``."""
    table.merge(
        candidates, ["id"], lambda rows: first_per_group(rows, ["id"], order_by)
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze files and return the silver records, each with its source file."""
    silver_dir = create_scratch_dir(spark, "silver")
    job = partial(append_to_silver, silver_dir=silver_dir)
    replay(read_input(spark, data_dir, "bronze_files"), job)
    records = appended_silver_table(spark, silver_dir).read()
    return records.select(*FILE_KEY, *records.drop(*FILE_KEY).columns)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per listing from a stream with duplicates and out-of-order records."""
    silver_dir = create_scratch_dir(spark, "silver")
    job = partial(keep_current, silver_dir=silver_dir)
    replay(read_input(spark, data_dir, "daily_listings"), job)
    return current_silver_table(spark, silver_dir).read()


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each streamed listing that is not in the existing directory."""
    path = create_scratch_dir(spark, "announcements")
    job = partial(
        announce_new, directory=read_input(spark, data_dir, "raw_listings"), path=path
    )
    replay(read_input(spark, data_dir, "daily_listings"), job)
    new_listings = new_listings_table(spark, path).read()
    return new_listings.select(
        "id", F.col("fetched_at").alias("first_fetched_at"), "name", *LOCATION_KEY
    )
