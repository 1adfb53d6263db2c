"""Sessionize fetched records to track when listings disappear from the source and reappear."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lauter.functions.dates import utc_date
from lauter.plans.daily import drop_null_ids
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialized, create_scratch_dir
from lauter.sources.tables import Table
from lauter.streaming.redelivery import DeliveryLog
from lauter.streaming.running import replay

_SESSION_SCHEMA = "id string, first_seen timestamp, last_seen timestamp, n_records bigint, last_date date"


class PresenceTracker:
    """Maintains each listing's sessions (``spells``): runs of records at most ``max_gap`` apart.

    Spark's session windows would have to drop late records or re-emit every session after each
    batch. Instead, each batch is merged into the stored sessions for its ids, so a late record can
    still bridge two sessions. The table is partitioned by session end date to avoid rewriting
    closed sessions. Its commit metadata holds the last batch id and the maximum event time seen.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_gap: timedelta = timedelta(hours=36),
    ):
        self.table = Table(
            spark, f"{base_dir}/spells", _SESSION_SCHEMA, ["last_date"]
        ).prepare()
        self.ledger = DeliveryLog(spark, f"{base_dir}/ledger")
        self.gap_micros = max_gap // timedelta(microseconds=1)

    def writer(self, listings: DataFrame) -> DataStreamWriter:
        return listings.select(
            "record_id", "id", "fetched_at"
        ).writeStream.foreachBatch(self.add)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        metadata = self.table.prepare().mark or {}
        if metadata.get("batch") == batch_id:
            return
        with (
            self.ledger.first_deliveries(batch, batch_id) as records,
            materialized(self._pieces(records)) as partial_sessions,
        ):
            max_event_time = F.greatest(
                F.unix_micros(F.max("last_seen")), F.lit(metadata.get("clock"))
            )
            metadata = {
                "batch": batch_id,
                "clock": partial_sessions.agg(max_event_time).first()[0],
            }
            self.table.merge(
                drop_null_ids(partial_sessions), ["id"], self._joined_up, metadata
            )

    def spells(self) -> DataFrame:
        """Return all sessions, flagged ``ended`` once idle for more than the gap in event time."""
        idle_micros = F.lit((self.table.mark or {}).get("clock")) - F.unix_micros(
            "last_seen"
        )
        return (
            self.table.read()
            .drop("last_date")
            .withColumn("ended", idle_micros > self.gap_micros)
        )

    def _pieces(self, records: DataFrame) -> DataFrame:
        """Pre-aggregate records into partial sessions, using time buckets as wide as the gap.

        An id's records in one bucket always belong to the same session, so this reduces each id to
        a few rows per week regardless of its record count.
        """
        time_bucket = F.floor(F.unix_micros("fetched_at") / self.gap_micros)
        bounds = dict.fromkeys(("first_seen", "last_seen"), F.col("fetched_at"))
        return _aggregate_sessions(
            records.withColumns({"group": time_bucket, "n_records": F.lit(1), **bounds})
        )

    def _joined_up(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("first_seen", "last_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
        flagged = partial_sessions.withColumn("is_new", idle_micros > self.gap_micros)
        return _aggregate_sessions(
            flagged.withColumn("group", F.count_if("is_new").over(window))
        )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    sessions = partial_sessions.groupBy("id", "group").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_records").alias("n_records"),
    )
    return sessions.drop("group").withColumn("last_date", utc_date("last_seen"))


def stream_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched records and return each listing's presence sessions."""
    tracker = PresenceTracker(spark, create_scratch_dir(spark, "spells"))
    replay(read_input(spark, data_dir, "daily_listings"), tracker.writer)
    return tracker.spells()
