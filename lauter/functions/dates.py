"""Date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def within_dates(
    timestamp_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range; None means unbounded.

    The column is compared directly, so the predicate is pushed down to the Parquet scan.
    """
    in_range = F.lit(True)
    if start_date:
        in_range &= F.col(timestamp_col) >= _utc_midnight(start_date)
    if end_date:
        in_range &= F.col(timestamp_col) < _utc_midnight(end_date, days_later=1)
    return in_range


def _utc_midnight(day: date, days_later: int = 0) -> Column:
    epoch_days = (day - date(1970, 1, 1)).days + days_later
    return F.timestamp_seconds(F.lit(epoch_days * SECONDS_PER_DAY))
