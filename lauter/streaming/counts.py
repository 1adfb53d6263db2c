"""Incrementally update gold counts from a stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date
from lauter.plans.gold.views import (
    FINEST_VIEW,
    count_view,
    prepare_views,
    read_views,
    store_views,
)
from lauter.sources.inputs import SCHEMAS, read_input
from lauter.sources.scratch import materialized, create_scratch_dir
from lauter.sources.tables import Table
from lauter.streaming.redelivery import DeliveryLog
from lauter.streaming.running import replay

_COUNTS_SCHEMA = (
    "fetch_date date, country string, n_on_time bigint, n_late bigint, "
    "max_delay_ms bigint, batch bigint"
)


def keep_views_current(raw: DataFrame, gold_dir: str) -> DataStreamWriter:
    """Overwrite the three gold views after each batch of raw records.

    The counts are kept in Spark's state store, which is versioned with the checkpoint, so replaying
    a batch is idempotent.
    """
    spark = raw.sparkSession
    prepare_views(spark, gold_dir)

    def write_views(counts: DataFrame, batch_id: int) -> None:
        with materialized(counts, spark) as finest_counts:
            store_views(finest_counts, gold_dir, mark=batch_id)

    running_counts = count_view(clean(raw), FINEST_VIEW)
    return running_counts.writeStream.outputMode("complete").foreachBatch(write_views)


class DailyCounter:
    """Counts fetched records by date and country, and also stores late arrivals separately.

    A record is late if it arrives after its UTC fetch date. Each batch writes its own partition of
    ``tallies`` and of ``late``, which a replay overwrites.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ledger = DeliveryLog(spark, f"{base_dir}/ledger")
        late_schema = StructType(
            [*SCHEMAS["daily_listings"], StructField("batch", LongType())]
        )
        self.late = Table(spark, f"{base_dir}/late", late_schema, ["batch"]).prepare()
        self.tallies = Table(
            spark, f"{base_dir}/tallies", _COUNTS_SCHEMA, ["batch"]
        ).prepare()

    def writer(self, listings: DataFrame) -> DataStreamWriter:
        return listings.writeStream.foreachBatch(self.add)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        is_late = utc_date("arrived_at") > utc_date("fetched_at")
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
        with self.ledger.first_deliveries(batch, batch_id) as records:
            self.late.put_partitions(records.filter(is_late))
            self.tallies.put_partitions(
                clean(records)
                .groupBy(utc_date("fetched_at").alias("fetch_date"), "country", "batch")
                .agg(
                    F.count_if(~is_late).alias("n_on_time"),
                    F.count_if(is_late).alias("n_late"),
                    F.unix_millis(F.timestamp_micros(F.max(delay_micros))).alias(
                        "max_delay_ms"
                    ),
                )
            )

    def counts(self) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_on_time", "n_late"))
        return (
            self.tallies.read()
            .groupBy("fetch_date", "country")
            .agg(*sums, F.max("max_delay_ms").alias("max_delay_ms"))
        )


def stream_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the three gold views."""
    gold_dir = create_scratch_dir(spark, "gold")
    job = partial(keep_views_current, gold_dir=gold_dir)
    replay(read_input(spark, data_dir, "raw_listings"), job)
    return read_views(spark, gold_dir)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched records and return on-time and late counts by fetch date and country."""
    counter = DailyCounter(spark, create_scratch_dir(spark, "daily-counts"))
    replay(read_input(spark, data_dir, "daily_listings"), counter.writer)
    return counter.counts()
