"""Run the bronze, silver and gold stages in order, or resume an interrupted refresh."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from lauter.functions.dates import within_dates
from lauter.plans.bronze.scan import restore_bronze
from lauter.plans.daily import collect_utc_dates
from lauter.plans.gold.views import (
    VIEWS,
    prepare_views,
    publish_gold,
    read_views,
    view_table,
)
from lauter.plans.ingest.landing import ingest
from lauter.plans.ingest.paging import daily_sources, load_recorded_runs
from lauter.plans.ingest.publication import Publication
from lauter.plans.refresh.cleaned import cleaned_records
from lauter.plans.silver.build import already_clean, build_silver, replace_silver
from lauter.plans.stages import StageFailed, run_stage
from lauter.schema import TYPE_LOCATION_KEY, schema_of
from lauter.sources.api import PageSource
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import Table, open_silver_table


class NoSuccessfulRunError(StageFailed):
    """Raised when no run has ever succeeded. Silver and gold are left unchanged."""


def refresh(
    runs: DataFrame,
    source: PageSource,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    attempts: int = 2,
) -> DataFrame:
    """Ingest ``runs``, rebuild silver from bronze and gold from silver; return the runs' outcomes.

    Each run and stage is tried up to ``attempts`` times. A stage that still fails stops the
    downstream stages. Each feed is published as of its last successful run, in this refresh or an
    earlier one, and is skipped if it has none. Pages from later failed runs are retained but not
    published.
    """
    spark = runs.sparkSession
    ingested = run_stage(
        "bronze", lambda: ingest(runs, source, bronze_dir, attempts), attempts
    )
    _publish_silver(Publication(spark, bronze_dir), silver_dir, attempts)
    publish_gold(spark, silver_dir, gold_dir, attempts=attempts)
    return ingested.outcomes


def _publish_silver(
    publication: Publication, silver_dir: str, attempts: int = 1
) -> None:
    """Rebuild silver from the published pages and record their version in its commit metadata."""
    if publication.feeds().isEmpty():
        raise NoSuccessfulRunError("The bronze stage failed: no run succeeded")

    def build() -> Table:
        records = cleaned_records(publication)
        return replace_silver(records, silver_dir, publication.version, already_clean)

    run_stage("silver", build, attempts)


def resume(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str
) -> list[str]:
    """Resume a refresh interrupted after fetching, and return the names of the tables written.

    Pending pages are landed first. Silver is rebuilt only if it is missing, partially written or
    older than the last landing; if no landing was ever recorded, all pages are used. A view is
    rebuilt if it is missing, partially written or built from a different silver version, so that
    all three views stay consistent.
    """
    publication = Publication(spark, bronze_dir)
    silver = open_silver_table(spark, silver_dir)
    written = []
    publication.finish()
    if not silver.is_finished() or silver.mark != publication.version:
        if publication.version:
            _publish_silver(publication, silver_dir)
        else:
            build_silver(spark, bronze_dir, silver_dir)
        written.append("silver")
    tables = {view: view_table(spark, gold_dir, view) for view in VIEWS}
    silver_version = silver.version
    stale_views = [
        view
        for view, table in tables.items()
        if not (silver_version and table.is_finished() and table.mark == silver_version)
    ]
    if stale_views:
        publish_gold(spark, silver_dir, gold_dir, stale_views)
    return written + stale_views


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on the existing bronze directories and return the gold views."""
    bronze_dir = restore_bronze(spark, data_dir)
    silver_dir = create_scratch_dir(spark, "silver")
    gold_dir = create_scratch_dir(spark, "gold")
    try:
        refresh(*load_recorded_runs(spark, data_dir), bronze_dir, silver_dir, gold_dir)
    except NoSuccessfulRunError:
        prepare_views(spark, gold_dir)
    return read_views(spark, gold_dir)


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh interrupted after one view, resume it and return the gold views."""
    bronze_dir = restore_bronze(spark, data_dir)
    silver_dir = create_scratch_dir(spark, "silver")
    gold_dir = create_scratch_dir(spark, "gold")
    build_silver(spark, bronze_dir, silver_dir)
    publish_gold(spark, silver_dir, gold_dir, ["by_type"])
    resume(spark, bronze_dir, silver_dir, gold_dir)
    return read_views(spark, gold_dir)


def medallion_daily_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same layers once per run date and return a snapshot of the gold views for each.

    The refresh for the middle date is interrupted after bronze and then resumed.
    """
    bronze_dir = restore_bronze(spark, data_dir)
    gold_dir = create_scratch_dir(spark, "gold")
    layer_dirs = bronze_dir, create_scratch_dir(spark, "silver"), gold_dir
    prepare_views(spark, gold_dir)
    columns = ["view_name", *TYPE_LOCATION_KEY]
    schema = schema_of(*columns, count=LongType(), run_date=DateType())
    history = Table(
        spark, create_scratch_dir(spark, "history"), schema, ["run_date"]
    ).prepare()

    runs, source = load_recorded_runs(spark, data_dir)
    dates = collect_utc_dates(runs, "started_at")
    source_for_date = daily_sources(runs, source)
    for day in dates:
        daily_runs = runs.filter(within_dates("started_at", day, day))
        with suppress(NoSuccessfulRunError):
            if day == dates[len(dates) // 2]:
                ingest(daily_runs, source_for_date(day), bronze_dir)
                resume(spark, *layer_dirs)
            else:
                refresh(daily_runs, source_for_date(day), *layer_dirs)
        history.put_partitions(
            read_views(spark, gold_dir).withColumn("run_date", F.lit(day))
        )
    return history.read().select("run_date", *columns, "count")
