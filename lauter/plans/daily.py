"""Shared helpers for jobs that process daily fetches."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean
from lauter.functions.dates import utc_date, within_dates
from lauter.sources.folders import Folder

# Sort key that orders a listing's records from oldest to newest.
RECENCY_ORDER = ("fetched_at", "record_id")


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id").isNotNull())


def deduplicate_and_clean(daily: DataFrame, *columns: str) -> DataFrame:
    """Return distinct cleaned records with ``record_id``, ``fetch_date`` and the given columns."""
    return (
        clean(daily)
        .select("record_id", utc_date("fetched_at").alias("fetch_date"), *columns)
        .distinct()
    )


def filter_by_fetch_date(daily: DataFrame, day: date | None) -> DataFrame:
    """Return the records fetched on a UTC date, or no rows if ``day`` is None."""
    return daily.filter(within_dates("fetched_at", day, day) if day else F.lit(False))


def collect_utc_dates(df: DataFrame, timestamp_col: str = "fetched_at") -> list[date]:
    """Collect the sorted distinct UTC dates. The result is bounded by date range, not row count."""
    return sorted(
        day for (day,) in df.select(utc_date(timestamp_col)).distinct().collect()
    )


class DateCheckpoint:
    """Track a job's progress per date so it can detect dates that have received new rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def dates(self) -> list[date]:
        return [date.fromisoformat(name) for name in self.folder.names()]

    def due(
        self, daily: DataFrame, timestamp_col: str, rerun: bool = False
    ) -> dict[date, dict]:
        """Return the pending dates of ``timestamp_col``, in order.

        A date is pending if it has no checkpoint, or has later arrivals or more rows than its
        checkpoint. With ``rerun``, every date is pending. Each date maps to the stats to pass to
        ``record`` once it has been processed.
        """
        totals = daily.groupBy(utc_date(timestamp_col)).agg(
            F.unix_micros(F.max("arrived_at")), F.count("*")
        )
        pending = {}
        for day, newest_arrival, n_rows in sorted(totals.collect()):
            stats = {"newest_arrival": newest_arrival, "n_rows": n_rows}
            saved_stats = self.folder.read_note(day.isoformat())
            if (
                rerun
                or not saved_stats
                or any(stats[key] > saved_stats[key] for key in stats)
            ):
                pending[day] = stats
        return pending

    def record(self, processed: Mapping[date, dict]) -> None:
        for day, stats in processed.items():
            self.folder.write_note(day.isoformat(), stats)


def filter_by_dates(
    df: DataFrame, timestamp_col: str, dates: Sequence[date]
) -> DataFrame:
    """Filter to the given UTC dates, which must be sorted. The range enables predicate pushdown."""
    return df.filter(
        within_dates(timestamp_col, dates[0], dates[-1])
        & utc_date(timestamp_col).isin(dates)
    )


def with_next_date(df: DataFrame, date_col: str, dates: Sequence[date]) -> DataFrame:
    """Add ``next_date``: the entry in ``dates`` after ``date_col``, or null if there is none."""
    date_pairs = {
        date_col: pa.array(dates[:-1], pa.date32()),
        "next_date": pa.array(dates[1:], pa.date32()),
    }
    next_date_lookup = df.sparkSession.createDataFrame(pa.table(date_pairs))
    return df.join(F.broadcast(next_date_lookup), date_col, "left")
