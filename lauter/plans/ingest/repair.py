"""Backfill gaps in bronze folders from logged responses, without refetching from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join
from lauter.plans.bronze.scan import restore_bronze
from lauter.plans.bronze.upkeep import PAGE_SERIES_KEY, stored_pages
from lauter.plans.ingest.paging import latest_page_versions, page_sizes, with_content
from lauter.sources.api import with_paging_defaults
from lauter.sources.bronze import FILE_KEY, read_files, write_files
from lauter.sources.inputs import read_input


def repair_gaps(runs: DataFrame, responses: DataFrame, bronze_dir: str) -> DataFrame:
    """Write the latest logged version of each missing or corrupt page and return those pages.

    A run discards responses after its first failure, but those pages can still fill a gap.
    Usable files are never overwritten, and no page is added beyond a folder's highest page.
    """
    pages = stored_pages(read_files(runs.sparkSession, bronze_dir))
    max_pages = pages.groupBy(PAGE_SERIES_KEY).agg(F.max("page").alias("highest"))

    non_empty_pages = page_sizes(responses).filter(F.col("n_records") > 0)
    logged_pages = null_safe_join(
        non_empty_pages, with_paging_defaults(runs), ["run_id"]
    )
    candidates = null_safe_join(logged_pages, max_pages, PAGE_SERIES_KEY).filter(
        F.col("page").between(1, F.col("highest"))
    )
    repairs = latest_page_versions(
        null_safe_join(
            candidates, pages.filter("usable"), [*PAGE_SERIES_KEY, "page"], "anti"
        )
    )

    write_files(with_content(repairs, responses), bronze_dir)
    return repairs.select(*FILE_KEY, "run_id", "attempt", "n_records")


def bronze_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or corrupt bronze pages from the response log and return the repairs."""
    runs = read_input(spark, data_dir, "fetch_runs")
    responses = read_input(spark, data_dir, "api_responses")
    return repair_gaps(runs, responses, restore_bronze(spark, data_dir))
