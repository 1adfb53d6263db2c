"""Pagination logic that determines which pages a run ingests.

A run reads from its first page to its last and stops before the first empty or failed page. This
sequential rule is computed as a minimum over page numbers, so all pages of all runs are evaluated
in parallel. Only numeric metadata is shuffled; bodies are joined last, for the accepted pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.functions.pages import remove_line_breaks, page_file_name
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import latest_per_group
from lauter.sources.api import (
    PageSource,
    RecordedSource,
    response_record_count,
    with_paging_defaults,
)
from lauter.sources.bronze import FILE_KEY
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import store_unsorted

RESPONSE_KEY = ["run_id", "attempt", "page"]


@dataclass(frozen=True)
class FetchResult:
    """The result of ``fetch``.

    ``outcomes`` has one row per run: its columns, ``attempts``, ``stop_page`` and ``outcome``,
    which is complete (an empty page was reached), capped (the page range was exhausted) or failed.
    ``pages`` has one row per accepted page of any attempt, with the run columns and ``n_records``.
    ``responses`` holds the response bodies, for use with ``with_content``.
    """

    outcomes: DataFrame
    pages: DataFrame
    responses: DataFrame


def fetch(runs: DataFrame, source: PageSource, attempts: int = 1) -> FetchResult:
    """Fetch every run's pages, restarting failed runs for up to ``attempts`` total attempts."""
    pending = with_paging_defaults(runs)
    outcomes, pages, responses = [], [], []
    for attempt in range(1, attempts + 1):
        attempt_responses = source.responses(pending, attempt)
        sizes = page_sizes(attempt_responses)
        attempt_outcomes = materialize(
            with_run_outcomes(pending, sizes).withColumn("attempts", F.lit(attempt))
        )
        accepted_pages = null_safe_join(sizes, attempt_outcomes, ["run_id"]).filter(
            is_before_stop_page()
        )
        should_retry = (F.col("outcome") == "failed") & F.lit(attempt < attempts)

        responses.append(attempt_responses)
        pages.append(
            accepted_pages.select(*runs.columns, "attempt", "page", "n_records")
        )
        outcomes.append(attempt_outcomes.filter(~should_retry))
        pending = attempt_outcomes.filter(should_retry).select(*runs.columns)
        if attempt == attempts or pending.isEmpty():
            break
    return FetchResult(_union_all(outcomes), _union_all(pages), _union_all(responses))


def page_sizes(responses: DataFrame) -> DataFrame:
    """Materialize deduplicated response keys with ``n_records``, null for failed responses."""
    sizes = responses.select(*RESPONSE_KEY, response_record_count().alias("n_records"))
    return materialize(sizes.distinct())


def with_content(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each page's body as single-line JSON in ``content``, preserving all fields."""
    bodies = responses.select(*RESPONSE_KEY, "body")
    # A plain equi-join leaves rows partitioned by key, so deduplication does not reshuffle bodies.
    deduplicated = bodies.join(pages, RESPONSE_KEY).dropDuplicates(RESPONSE_KEY)
    return deduplicated.withColumn("content", remove_line_breaks("body")).drop("body")


def latest_page_versions(pages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest page version for each file, in run order, with its ``file_name``.

    Writing only these versions gives the same folders as executing the runs sequentially.
    """
    page_files = pages.withColumn("file_name", page_file_name("page", "per_page"))
    return materialize(
        latest_per_group(
            page_files, [*FILE_KEY, *extra_keys], ["started_at", "run_id", "attempt"]
        )
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_stop_pages(
    start_pages: DataFrame, sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the lowest page without records for each key, starting at its ``first_page``.

    ``sizes`` has ``page`` and ``n_records`` for pages from ``first_page`` on. The result has
    ``stop_page`` and a ``stop_reason`` of empty, failed or missing. Only the first page or one that
    follows a non-empty page can be the first missing page, so page ranges are never enumerated.
    """
    # Each response yields a candidate for its own page, with size -1 if it failed. The first page
    # and the page after each non-empty response are added as candidates with a null size.
    page = F.col("page").cast("bigint")
    size = F.col("size")
    step = F.col("step")
    responses = sizes.withColumn("size", F.coalesce("n_records", F.lit(-1)))
    candidates = (
        responses.withColumn(
            "step", F.explode(F.sequence(F.lit(0), (size > 0).cast("int")))
        )
        .select(
            *keys,
            (page + step).alias("stop_page"),
            F.when(step == 0, size).alias("size"),
        )
        .union(start_pages.select(*keys, "first_page", F.lit(None)))
    )
    reason = (
        F.when(size.isNull(), "missing").when(size == 0, "empty").otherwise("failed")
    )
    return (
        candidates.groupBy(*keys, "stop_page")
        .agg(F.max(size).alias("size"))
        .filter(size.isNull() | (size <= 0))
        .groupBy(*keys)
        .agg(F.min(F.struct("stop_page", reason.alias("stop_reason"))).alias("stop"))
        .select(*keys, "stop.*")
    )


def with_run_outcomes(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``stop_page`` to ``runs`` for the attempt described by ``sizes``."""
    in_range = null_safe_join(sizes, runs, ["run_id"]).filter(is_in_range())
    is_capped = F.col("stop_page") > F.col("last_page")
    outcome = (
        F.when(is_capped, "capped")
        .when(F.col("stop_reason") == "empty", "complete")
        .otherwise("failed")
    )
    return runs.join(find_stop_pages(runs, in_range, ["run_id"]), "run_id").select(
        *runs.columns,
        outcome.alias("outcome"),
        F.when(~is_capped, F.col("stop_page")).cast("int").alias("stop_page"),
    )


def is_in_range() -> Column:
    return F.col("page").between(F.col("first_page"), F.col("last_page"))


def is_before_stop_page() -> Column:
    """Check whether a page, joined to its run's outcome, is in range and before the stop page."""
    return is_in_range() & (
        F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    )


def load_recorded_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedSource]:
    """Load the scheduled runs in ``data_dir`` and a source that replays their responses."""
    source = RecordedSource(read_input(spark, data_dir, "api_responses"))
    return read_input(spark, data_dir, "fetch_runs"), source


def daily_sources(
    runs: DataFrame, source: RecordedSource
) -> Callable[[date], RecordedSource]:
    """Return a function mapping a UTC date to a source for only the runs started on that date.

    The response log is partitioned by date once, so replaying a date avoids parsing the full log.
    """
    run_dates = runs.select(
        "run_id", utc_date("started_at").alias("run_date")
    ).distinct()
    scratch_dir = create_scratch_dir(runs.sparkSession, "answers")
    responses = store_unsorted(
        null_safe_join(source.recorded, run_dates, ["run_id"]),
        scratch_dir,
        ["run_date"],
    )
    return lambda run_date: RecordedSource(
        responses.filter(F.col("run_date").eqNullSafe(run_date))
    )


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that each run reads on its first attempt."""
    pages = fetch(*load_recorded_runs(spark, data_dir)).pages
    return pages.select("run_id", "page", "per_page", "n_records")
