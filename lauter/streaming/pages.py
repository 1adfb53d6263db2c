"""Commit pages from a stream of out-of-order API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lauter.functions.pages import remove_line_breaks
from lauter.operators.joins import null_safe_join
from lauter.plans.ingest.paging import RESPONSE_KEY, find_stop_pages, is_in_range
from lauter.sources.api import response_record_count, with_paging_defaults
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialized, create_scratch_dir
from lauter.sources.tables import Table, as_shuffled
from lauter.streaming.running import replay

ATTEMPT_KEY = ["run_id", "attempt"]

_PAGE_SCHEMA = "run_id bigint, attempt int, page int, n_records bigint, content string, batch bigint"
_STOP_PAGE_SCHEMA = (
    "run_id bigint, attempt int, first_page bigint, last_page int, "
    "stop_page bigint, stop_reason string, batch bigint"
)


class PageCommitter:
    """Commits each attempt's contiguous pages and buffers those that arrive out of order.

    Each batch adds one partition to each of three tables: ``pages`` for the pages it commits,
    ``held`` for the pages it buffers, and ``breaks`` for the new stop pages of its open attempts.
    Its starting state comes only from earlier batches, so a replay overwrites just its own output.
    """

    def __init__(self, runs: DataFrame, base_dir: str):
        self.spark = runs.sparkSession
        self.ranges = with_paging_defaults(runs).select(
            "run_id", "first_page", "last_page"
        )
        self.pages, self.held, self.breaks = (
            Table(self.spark, f"{base_dir}/{name}", schema, ["batch"]).prepare()
            for name, schema in {
                "pages": _PAGE_SCHEMA,
                "held": _PAGE_SCHEMA,
                "breaks": _STOP_PAGE_SCHEMA,
            }.items()
        )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        with_counts = responses.withColumn("n_records", response_record_count())
        content = F.when(F.col("n_records") > 0, remove_line_breaks("body")).alias(
            "content"
        )
        pages = with_counts.select(*RESPONSE_KEY, "n_records", content)
        return pages.writeStream.foreachBatch(self.commit)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        def write_batch(table: Table, rows: DataFrame) -> Table:
            with_batch_id = rows.withColumn("batch", F.lit(batch_id))
            return table.put_partitions(with_batch_id, batch_id, as_shuffled)

        with (
            materialized(batch, self.spark) as incoming,
            materialized(self._starts(incoming, batch_id)) as ranges,
        ):
            buffered = self.held.read().filter(F.col("batch") < batch_id)
            pending_partitions = self.held.partitions_of(
                null_safe_join(buffered, ranges, ATTEMPT_KEY).filter(is_in_range())
            )
            available = incoming.union(
                buffered.filter(self.held.in_partitions(pending_partitions)).drop(
                    "batch"
                )
            )
            pages_in_range = null_safe_join(available, ranges, ATTEMPT_KEY).filter(
                is_in_range()
            )
            stop_pages = write_batch(
                self.breaks,
                ranges.join(
                    find_stop_pages(ranges, pages_in_range, ATTEMPT_KEY), ATTEMPT_KEY
                ),
            )
            stop_pages = stop_pages.read().filter(F.col("batch") == batch_id)

            page = F.col("page")
            stop_page = F.col("stop_page")
            is_after_gap = (page > stop_page) & (F.col("stop_reason") == "missing")
            to_buffer = null_safe_join(incoming, stop_pages, ATTEMPT_KEY).filter(
                is_in_range() & is_after_gap
            )
            to_commit = null_safe_join(available, stop_pages, ATTEMPT_KEY).filter(
                is_in_range() & (page < stop_page)
            )
            write_batch(self.held, to_buffer.dropDuplicates(RESPONSE_KEY))
            write_batch(self.pages, to_commit.dropDuplicates(RESPONSE_KEY))

    def progress(self) -> DataFrame:
        """Return the last committed page and committed record count for each attempt seen so far."""
        totals = (
            self.pages.read()
            .groupBy(ATTEMPT_KEY)
            .agg(
                F.max("page").alias("committed_through"),
                F.sum("n_records").alias("n_records"),
            )
        )
        attempts = self.breaks.read().select(ATTEMPT_KEY).distinct()
        return attempts.join(totals, ATTEMPT_KEY, "left").fillna(0, "n_records")

    def _starts(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return the remaining page range for each attempt in the batch that is still open."""
        batch_attempts = (
            incoming.select(ATTEMPT_KEY).distinct().join(self.ranges, "run_id")
        )
        previous_stops = self.breaks.read().filter(F.col("batch") < batch_id)
        latest_stops = (
            previous_stops.join(batch_attempts, ATTEMPT_KEY, "semi")
            .groupBy(ATTEMPT_KEY)
            .agg(
                F.max("stop_page").alias("stop_page"),
                F.bool_or(F.col("stop_reason") != "missing").alias("ended"),
            )
        )
        open_attempts = batch_attempts.join(latest_stops, ATTEMPT_KEY, "left").filter(
            "ended IS NOT TRUE"
        )
        first_page = F.coalesce("stop_page", "first_page").alias("first_page")
        return open_attempts.select(*ATTEMPT_KEY, first_page, "last_page")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API responses and return each attempt's commit progress."""
    runs = read_input(spark, data_dir, "fetch_runs")
    committer = PageCommitter(runs, create_scratch_dir(spark, "pages"))
    replay(read_input(spark, data_dir, "api_responses"), committer.writer)
    return committer.progress()
