"""Deduplicate fetched records across batches, however far apart the duplicates arrive.

Without a watermark, Spark's ``dropDuplicates`` would keep every record id in state indefinitely,
and it shuffles all duplicates of a record to one task. Duplicates share a fetch date, so a table of
ids partitioned by date does the same job, and each batch reads only the partitions for its dates.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.sources.scratch import materialized
from lauter.sources.tables import Table

_DELIVERY_SCHEMA = "record_id bigint, batch bigint, fetch_date date"


class DeliveryLog:
    """Logs the batch in which each record first arrived. Its ``table`` can be compacted as usual."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _DELIVERY_SCHEMA, ["fetch_date"])

    @contextmanager
    def first_deliveries(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Log and yield records not seen in earlier batches, adding ``fetch_date`` and ``batch``.

        A replayed batch ignores its own log entries, so it yields the same records again.
        """
        log_table = self.table.prepare()
        batch_id_col = F.lit(batch_id).cast("bigint")
        incoming = batch.withColumns(
            {"fetch_date": utc_date("fetched_at"), "batch": batch_id_col}
        )
        partition_filter = log_table.in_partitions(log_table.partitions_of(incoming))
        seen = log_table.read().filter(partition_filter & (F.col("batch") < batch_id))
        unseen = incoming.dropDuplicates(["record_id"]).join(seen, "record_id", "anti")
        with materialized(unseen, log_table.spark) as records:
            log_table.append(records)
            yield records
