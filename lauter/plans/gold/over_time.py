"""Daily gold counts: backfills, restatements, incremental updates and day-over-day deltas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date, within_dates
from lauter.operators.ranking import latest_per_group
from lauter.plans.daily import (
    RECENCY_ORDER,
    DateCheckpoint,
    deduplicate_and_clean,
    drop_null_ids,
    filter_by_dates,
    collect_utc_dates,
)
from lauter.plans.gold.views import VIEWS, roll_up, union_views, view_table
from lauter.schema import LOCATION_KEY, TYPE_LOCATION_KEY, schema_of
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialized, create_scratch_dir
from lauter.sources.tables import Table


def backfill_views(
    daily: DataFrame,
    gold_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    rerun: bool = False,
) -> list[date]:
    """Publish the three views for each fetch date in a range, and return the dates written.

    Already published dates are skipped unless they have new rows or ``rerun`` is set. A date is
    checkpointed only after all three views are written. All dates are aggregated in a single pass
    over the records.
    """
    spark = daily.sparkSession
    checkpoint = _publish_checkpoint(spark, gold_dir)
    pending = checkpoint.due(
        daily.filter(within_dates("fetched_at", start_date, end_date)),
        "fetched_at",
        rerun,
    )
    if pending:
        with materialized(_daily_counts(daily, list(pending))) as counts:
            _store_daily_views(counts, gold_dir)
        checkpoint.record(pending)
    return list(pending)


def restate_views(daily: DataFrame, gold_dir: str, as_of: date) -> list[date]:
    """Update the daily views with rows that arrived by ``as_of``, and return the dates written.

    When late-arriving data affects a date published from earlier arrivals, every changed count is
    written to ``restatements_table`` before the views are updated.
    """
    spark = daily.sparkSession
    checkpoint = _publish_checkpoint(spark, gold_dir)
    restatements = restatements_table(spark, gold_dir)
    arrivals = daily.filter(within_dates("arrived_at", None, as_of))
    if not (pending := checkpoint.due(arrivals, "fetched_at")):
        return []
    prior_arrivals = filter_by_dates(arrivals, "fetched_at", list(pending)).filter(
        utc_date("arrived_at") < as_of
    )
    restated_dates = sorted(
        set(checkpoint.dates()) & set(collect_utc_dates(prior_arrivals))
    )
    with materialized(_daily_counts(arrivals, list(pending))) as counts:
        if restated_dates:
            views = {view: roll_up(counts, view, "fetch_date") for view in VIEWS}
            changes = _diff_counts(
                stored=read_daily_views(spark, gold_dir),
                recounted=union_views(views, "fetch_date"),
                reported=restatements.read().filter(F.col("as_of_date") == as_of),
            ).filter(F.col("fetch_date").isin(restated_dates))
            restatements.rewrite_partitions(
                [], changes.withColumn("as_of_date", F.lit(as_of))
            )
        _store_daily_views(counts, gold_dir)
    checkpoint.record(pending)
    return list(pending)


def restatements_table(spark: SparkSession, gold_dir: str) -> Table:
    count_fields = {"count_before": LongType(), "count_after": LongType()}
    date_fields = {"fetch_date": DateType(), "as_of_date": DateType()}
    schema = schema_of("view_name", *TYPE_LOCATION_KEY, **count_fields, **date_fields)
    return Table(spark, f"{gold_dir}/restatements", schema, ["as_of_date"]).prepare()


def _diff_counts(
    stored: DataFrame, recounted: DataFrame, reported: DataFrame
) -> DataFrame:
    """Return changed counts. On a batch retry, keep any ``count_before`` already ``reported``."""
    keys = ["fetch_date", "view_name", *TYPE_LOCATION_KEY]
    null = F.lit(None)
    combined = (
        stored.select(*keys, "count", null, null)
        .union(recounted.select(*keys, null, "count", null))
        .union(reported.select(*keys, null, null, "count_before"))
        .toDF(*keys, "stored", "recounted", "reported")
    )
    count_before = F.least(F.coalesce(F.max("stored"), F.lit(0)), F.max("reported"))
    compared = combined.groupBy(keys).agg(
        count_before.alias("count_before"), F.max("recounted").alias("count_after")
    )
    return compared.filter("count_before != count_after")


def _publish_checkpoint(spark: SparkSession, gold_dir: str) -> DateCheckpoint:
    for view in VIEWS:
        _daily_view_table(spark, gold_dir, view).prepare()
    return DateCheckpoint(spark, f"{gold_dir}/_published")


def _daily_counts(daily: DataFrame, dates: list[date]) -> DataFrame:
    records = deduplicate_and_clean(
        filter_by_dates(daily, "fetched_at", dates), *TYPE_LOCATION_KEY
    )
    return records.groupBy("fetch_date", *TYPE_LOCATION_KEY).count()


def _store_daily_views(counts: DataFrame, gold_dir: str) -> None:
    for view in VIEWS:
        table = _daily_view_table(counts.sparkSession, gold_dir, view)
        table.put_partitions(roll_up(counts, view, "fetch_date"))


def read_daily_views(spark: SparkSession, gold_dir: str) -> DataFrame:
    return union_views(
        {view: _daily_view_table(spark, gold_dir, view).read() for view in VIEWS},
        "fetch_date",
    )


def _daily_view_table(spark: SparkSession, gold_dir: str, view: str) -> Table:
    return view_table(spark, gold_dir, view, fetch_date=DateType())


def apply_arrivals(
    daily: DataFrame, gold_dir: str, through: date | None = None
) -> Table:
    """Incrementally update current listing counts with rows that arrived since the last run.

    When a listing's latest record changes, its old group is decremented and its new group is
    incremented. The ``counts`` table is partitioned by date. The ``current`` table tracks each
    listing's group and is written last, because its commit metadata marks the batch as applied.
    The last applied date can still receive rows, so its counts are also snapshotted to one of two
    alternating ``closing`` tables. The commit metadata identifies the active one.
    """
    spark = daily.sparkSession
    counts_schema = schema_of(
        *TYPE_LOCATION_KEY, count=LongType(), as_of_date=DateType()
    )
    current_schema = schema_of(
        "id",
        *TYPE_LOCATION_KEY,
        fetched_at=TimestampType(),
        record_id=LongType(),
        as_of_date=DateType(),
    )
    counts = Table(spark, f"{gold_dir}/counts", counts_schema, ["as_of_date"]).prepare()
    current = Table(
        spark, f"{gold_dir}/current", current_schema, ["as_of_date"]
    ).prepare()
    snapshots = [
        Table(spark, f"{gold_dir}/closing/{slot}", counts_schema) for slot in (0, 1)
    ]
    checkpoint = DateCheckpoint(spark, f"{gold_dir}/_applied")
    metadata = current.mark
    last_applied_date, slot = (
        (date.fromisoformat(metadata["date"]), metadata["side"])
        if metadata
        else (None, 0)
    )
    pending = checkpoint.due(
        daily.filter(within_dates("arrived_at", last_applied_date, through)),
        "arrived_at",
    )
    if not (dates := list(pending)):
        return counts

    arrivals = filter_by_dates(daily, "arrived_at", dates)
    with materialized(_newer_records(arrivals, current.read())) as changes:
        opening_counts = snapshots[slot].prepare().read()
        updates = changes.filter(F.col("replaced").isNotNull())
        deltas = (
            opening_counts.select(
                *TYPE_LOCATION_KEY, "count", F.lit(dates[0]).alias("as_of_date")
            )
            .union(changes.select(*TYPE_LOCATION_KEY, F.lit(1), "as_of_date"))
            .union(updates.select("replaced.*", F.lit(-1), "as_of_date"))
        )
        counts.put_partitions(_running_counts(deltas, dates))
        snapshots[1 - slot].replace(
            counts.read().filter(F.col("as_of_date") == dates[-1])
        )
        metadata = {"date": dates[-1].isoformat(), "side": 1 - slot}
        current.upsert(changes.filter("is_last"), ["id"], metadata)
    checkpoint.record(pending)
    return counts


def _newer_records(arrivals: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest record per id and arrival date, if it is newer than all prior records.

    The ``replaced`` column holds the group of the record it supersedes.
    """
    dated_arrivals = drop_null_ids(arrivals).withColumn(
        "as_of_date", utc_date("arrived_at")
    )
    columns = ["id", "as_of_date", *RECENCY_ORDER, *TYPE_LOCATION_KEY]
    latest_per_day = clean(
        latest_per_group(dated_arrivals, ["id", "as_of_date"], RECENCY_ORDER)
    ).select(columns)
    recency = F.struct(*RECENCY_ORDER)
    state = F.struct(
        recency.alias("recency"), F.struct(*TYPE_LOCATION_KEY).alias("group")
    )
    # Window partitions stay small: after deduplication, each id has at most one row per date.
    date_window = Window.partitionBy("id").orderBy("as_of_date")
    previous_state = F.greatest(
        "stored",
        F.max(state).over(date_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return (
        latest_per_day.join(current.select("id", state.alias("stored")), "id", "left")
        .withColumn("held", previous_state)
        .filter(F.col("held").isNull() | (recency > F.col("held.recency")))
        .select(
            *columns,
            F.col("held.group").alias("replaced"),
            F.lead("as_of_date").over(date_window).isNull().alias("is_last"),
        )
    )


def _running_counts(deltas: DataFrame, dates: list[date]) -> DataFrame:
    """Compute each group's running total from its deltas, forward-filled across ``dates``."""
    date_window = Window.partitionBy(*TYPE_LOCATION_KEY).orderBy("since")
    running_totals = (
        deltas.groupBy(*TYPE_LOCATION_KEY, F.col("as_of_date").alias("since"))
        .agg(F.sum("count").alias("delta"))
        .withColumns(
            {
                "count": F.sum("delta").over(date_window),
                "until": F.lead("since").over(date_window),
            }
        )
    )
    day, until = F.col("as_of_date"), F.col("until")
    return (
        running_totals.filter(F.col("count") > 0)
        .withColumn("as_of_date", F.explode(F.lit(dates)))
        .filter((day >= F.col("since")) & (until.isNull() | (day < until)))
    )


def location_deltas(daily: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Count records per location and date, with the day-over-day delta and a trailing mean."""
    start_date, end_date = daily.agg(
        utc_date(F.min("fetched_at")), utc_date(F.max("fetched_at"))
    ).first()
    date_spine = F.sequence(
        F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    )
    counts = (
        deduplicate_and_clean(daily, *LOCATION_KEY)
        .groupBy(*LOCATION_KEY, "fetch_date")
        .count()
    )
    # A location's map has at most one entry per date.
    counts_by_date = F.map_from_entries(F.collect_list(F.struct("fetch_date", "count")))
    dense_counts = (
        counts.groupBy(*LOCATION_KEY)
        .agg(counts_by_date.alias("by_day"))
        .withColumn("fetch_date", F.explode(date_spine))
        .select(
            "fetch_date",
            *LOCATION_KEY,
            F.coalesce(F.col("by_day")[F.col("fetch_date")], F.lit(0)).alias("count"),
        )
    )
    date_window = Window.partitionBy(*LOCATION_KEY).orderBy("fetch_date")
    return dense_counts.withColumns(
        {
            "delta": F.col("count") - F.lag("count").over(date_window),
            "baseline": F.avg("count").over(
                date_window.rowsBetween(-baseline_days, -1)
            ),
        }
    )


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three views for every fetch date and return their rows."""
    gold_dir = create_scratch_dir(spark, "gold")
    backfill_views(read_input(spark, data_dir, "daily_listings"), gold_dir)
    return read_daily_views(spark, gold_dir)


def gold_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each day's arrivals and return the published counts restated by late-arriving data."""
    daily = read_input(spark, data_dir, "daily_listings")
    gold_dir = create_scratch_dir(spark, "gold")
    for day in collect_utc_dates(daily, "arrived_at"):
        restate_views(daily, gold_dir, day)
    keys = ["as_of_date", "fetch_date", "view_name", *TYPE_LOCATION_KEY]
    return (
        restatements_table(spark, gold_dir)
        .read()
        .select(*keys, "count_before", "count_after")
    )


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings per type and location after each day's arrivals."""
    daily = read_input(spark, data_dir, "daily_listings")
    counts = apply_arrivals(daily, create_scratch_dir(spark, "gold"))
    return counts.read().select("as_of_date", *TYPE_LOCATION_KEY, "count")


def gold_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day changes per location, to detect growth and refreshes that lost data."""
    return location_deltas(read_input(spark, data_dir, "daily_listings"))
