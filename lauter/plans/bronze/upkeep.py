"""Purge stale pages and detect missing pages in a bronze directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.functions.pages import parse_page_file_name, page_length, parse_page
from lauter.operators.joins import null_safe_join
from lauter.operators.running import HOT_GROUP_ROWS, OrderedGroups, RunningAggregate
from lauter.sources.bronze import FILE_KEY, write_files
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir

# Page numbers are only comparable within the same feed and page size.
PAGE_SERIES_KEY = ["feed_id", "per_page"]


def page_status(files: DataFrame) -> DataFrame:
    """Classify each feed's files as current, superseded or leftover.

    Files modified on the feed's latest UTC date are ``current``. An older file is ``superseded`` if
    the current files contain all its ids, and ``leftover`` if deleting it would lose ids.
    """
    latest_per_feed = files.groupBy("feed_id").agg(F.max("modified_at").alias("newest"))
    ids = F.array_except(parse_page("content", "id:string")["id"], F.array(F.lit(None)))
    is_current = utc_date("modified_at") == utc_date("newest")
    with_latest = null_safe_join(
        files.withColumn("ids", ids).drop("content"), latest_per_feed, ["feed_id"]
    )
    ids_per_file = materialize(
        with_latest.select(*FILE_KEY, is_current.alias("is_current"), "ids")
    )

    exploded_ids = ids_per_file.withColumn("id", F.explode("ids"))
    current_ids = exploded_ids.filter("is_current").select("feed_id", "id").distinct()
    older_ids = exploded_ids.filter(~F.col("is_current"))
    uncovered_counts = (
        null_safe_join(older_ids, current_ids, ["feed_id", "id"], "anti")
        .groupBy(FILE_KEY)
        .count()
    )
    status = (
        F.when(F.col("is_current"), "current")
        .when(F.col("count") > 0, "leftover")
        .otherwise("superseded")
    )
    id_counts = ids_per_file.withColumn("n_ids", F.array_size("ids").cast("bigint"))
    return (
        null_safe_join(id_counts, uncovered_counts, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            status.alias("status"),
            "n_ids",
            F.col("count").alias("n_uncovered"),
        )
        .fillna(0, ["n_ids", "n_uncovered"])
    )


def purge_stale_pages(files: DataFrame, output_dir: str) -> DataFrame:
    """Copy all non-superseded files to a new bronze directory and return every file's status."""
    status = materialize(page_status(files))
    superseded = status.filter(F.col("status") == "superseded").select(FILE_KEY)
    write_files(null_safe_join(files, superseded, FILE_KEY, "anti"), output_dir)
    return status


def stored_pages(files: DataFrame) -> DataFrame:
    """Return one row per stored page, flagged ``usable`` if it is a valid array, even if empty."""
    n_records = page_length("content").alias("n_records")
    return materialize(
        files.select("feed_id", *parse_page_file_name("file_name"), n_records)
        .filter((F.col("page") >= 1) & F.col("per_page").isNotNull())
        .groupBy(*PAGE_SERIES_KEY, "page")
        .agg((F.count("n_records") > 0).alias("usable"))
    )


def find_page_gaps(files: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Find ranges of missing or malformed pages, up to the highest page per feed and page size.

    Files are grouped by the preceding usable page, so the cost scales with the number of files
    rather than the length of the gaps.
    """
    pages = stored_pages(files)
    page, usable = F.col("page"), F.col("usable")
    groups = OrderedGroups(
        pages, PAGE_SERIES_KEY, "page", F.shiftright(page, 12), hot_rows
    )
    page_ranges = (
        groups.scan(pages, last_usable=RunningAggregate(F.max, F.when(usable, page)))
        .groupBy(
            *PAGE_SERIES_KEY,
            (F.coalesce("last_usable", F.lit(0)) + 1).alias("first_page"),
        )
        .agg(
            F.max(page - usable.cast("int")).alias("last_page"),
            F.count_if(~usable).alias("n_broken"),
        )
    )
    gap_length = F.col("last_page") - F.col("first_page") + 1
    return page_ranges.filter(gap_length > 0).select(
        *PAGE_SERIES_KEY,
        "first_page",
        "last_page",
        (gap_length - F.col("n_broken")).alias("n_missing"),
        "n_broken",
    )


def bronze_stale_page_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bronze layer without its superseded files and return each file's status."""
    files = read_input(spark, data_dir, "bronze_files")
    return purge_stale_pages(files, create_scratch_dir(spark, "bronze"))


def bronze_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to refetch after partial or interrupted runs."""
    return find_page_gaps(read_input(spark, data_dir, "bronze_files"))
