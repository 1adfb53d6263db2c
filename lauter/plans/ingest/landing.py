"""Land fetched pages in bronze and report each run's outcome."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.pages import page_length
from lauter.operators.ranking import latest_per_group
from lauter.plans.bronze.scan import restore_bronze
from lauter.plans.ingest.paging import fetch, load_recorded_runs, with_content
from lauter.plans.ingest.publication import Publication
from lauter.plans.stages import StageFailed
from lauter.sources.api import FIRST_PAGE, LAST_PAGE, PER_PAGE, PageSource
from lauter.sources.bronze import FILE_KEY, ingest_log_table, read_files
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The outcome of each run, and the run that last wrote each file."""

    outcomes: DataFrame
    writers: DataFrame


def ingest(
    runs: DataFrame, source: PageSource, bronze_dir: str, attempts: int = 2
) -> IngestResult:
    """Fetch the pages for each run and land them in that feed's directory.

    Pages fetched before a failure are kept. Re-ingesting the same runs is idempotent.
    """
    fetched = fetch(runs, source, attempts)
    writers = Publication(runs.sparkSession, bronze_dir).land(fetched)
    return IngestResult(report_outcomes(fetched.outcomes, bronze_dir), writers)


def ingest_feed(
    spark: SparkSession,
    source: PageSource,
    output_dir: str,
    first_page: int = FIRST_PAGE,
    per_page: int = PER_PAGE,
    last_page: int = LAST_PAGE,
    attempts: int = 2,
) -> str:
    """Land one feed's page range directly in ``output_dir``, and return a glob of its files.

    Raises ``StageFailed`` if a page fails on the final attempt. Earlier pages are still landed.
    """
    run = create_single_run(spark, first_page, per_page, last_page)
    raise_if_failed(ingest(run, source, output_dir, attempts).outcomes)
    return f"{output_dir}/*.json"


def raise_if_failed(outcomes: DataFrame) -> None:
    if failed := outcomes.filter(F.col("outcome") == "failed").first():
        raise StageFailed(f"The bronze stage failed at page {failed.stop_page}")


def create_single_run(
    spark: SparkSession, first_page: int, per_page: int, last_page: int
) -> DataFrame:
    """Create a run starting now, with a null ``feed_id``, for a single-feed bronze directory."""
    return spark.sql(
        "SELECT 1L AS run_id, CAST(NULL AS BIGINT) AS feed_id, current_timestamp() AS started_at, "
        "? AS first_page, ? AS per_page, ? AS last_page",
        args=[first_page, per_page, last_page],
    )


def report_outcomes(outcomes: DataFrame, bronze_dir: str) -> DataFrame:
    """Overwrite the directory's ingest log with the outcomes, and warn if any runs failed."""
    table = ingest_log_table(outcomes.sparkSession, bronze_dir).replace(outcomes)
    ingest_log = table.read()
    if n_failed := ingest_log.filter(F.col("outcome") == "failed").count():
        log.warning("%d ingest runs failed; see %s", n_failed, table.path)
    return ingest_log


def archive_runs(
    runs: DataFrame, source: PageSource, archive_dir: str, attempts: int = 2
) -> DataFrame:
    """Archive every run's pages, unlike ``ingest``, which keeps only the latest version per feed.

    The ``pages`` table holds one row per run and page, from the latest attempt that fetched it. The
    ``outcomes`` table, which is returned, holds each run's outcome and its page and record counts.
    """
    fetched = fetch(runs, source, attempts)
    latest_pages = latest_per_group(fetched.pages, ["run_id", "page"], ["attempt"])
    pages = store(with_content(latest_pages, fetched.responses), f"{archive_dir}/pages")
    totals = pages.groupBy("run_id").agg(
        F.count("*").alias("n_pages"), F.sum("n_records").alias("n_records")
    )
    run_statuses = fetched.outcomes.select("run_id", "attempts", "outcome", "stop_page")
    outcomes = run_statuses.join(totals, "run_id", "left").fillna(
        0, ["n_pages", "n_records"]
    )
    return store(outcomes, f"{archive_dir}/outcomes")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs without retries and list each bronze file with the run that last wrote it."""
    bronze_dir = restore_bronze(spark, data_dir)
    writers = ingest(
        *load_recorded_runs(spark, data_dir), bronze_dir, attempts=1
    ).writers
    files = read_files(spark, bronze_dir).select(
        *FILE_KEY, page_length("content").alias("n_records")
    )
    return files.join(writers, FILE_KEY, "left").select(
        *FILE_KEY, "run_id", "n_records"
    )


def bronze_ingest_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and its page and record counts, retrying failed runs once."""
    return archive_runs(
        *load_recorded_runs(spark, data_dir),
        create_scratch_dir(spark, "archive"),
        attempts=2,
    )
