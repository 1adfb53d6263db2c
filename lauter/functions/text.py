"""Unicode-aware text expressions. Null input returns null unless documented otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_only(text: Column | str, characters: str) -> Column:
    """Remove every character not in ``characters``, the body of a regex character class."""
    return F.regexp_replace(text, f"[^{characters}]+", "")


def single_spaced(text: Column | str) -> Column:
    """Collapse consecutive Unicode separators into a single ASCII space."""
    return F.regexp_replace(text, r"\p{Z}+", " ")


def fold(text: Column | str) -> Column:
    """Normalize to lowercase alphanumerics for case- and punctuation-insensitive comparison."""
    return keep_only(F.lower(text), r"\p{L}\p{N}")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_filled(text: Column | str) -> Column:
    """Return true unless the text is null or empty; never null. Whitespace counts as content."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def character_pattern(text: Column | str) -> Column:
    """Replace each ASCII digit with 9 and each letter with A: ``K49 3J`` becomes ``A99 9A``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{L}", "A")


def join_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels of true conditions, comma-separated and in order; empty if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def trigrams(text: Column | str) -> Column:
    """Return an array of the distinct trigrams (three consecutive code points) in the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    n_common = F.array_size(F.array_intersect(left, right))
    return F.try_divide(n_common, F.array_size(left) + F.array_size(right) - n_common)
