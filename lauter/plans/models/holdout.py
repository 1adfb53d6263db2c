"""Deterministic train/holdout split of the listings that is stable across refreshes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(listing_id: Column | str) -> Column:
    """Return true for the quarter of ids whose SHA-256 digest starts with 0, 1, 2 or 3."""
    return F.sha2(listing_id, 256) < "4"
