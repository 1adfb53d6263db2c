"""Column expressions for phone numbers and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_real_phone(digits: Column | str) -> Column:
    """Check that a number has at least seven digits and is not a repeated-digit placeholder."""
    return (F.length(digits) >= 7) & (F.replace(digits, F.left(digits, F.lit(1))) != "")


def web_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host, without scheme, leading ``www.``, port or path."""
    return F.regexp_extract(
        F.lower(F.trim(url)), r"\A(?:https?://)?(?:www\.)?([^/?#:]*)", 1
    )
