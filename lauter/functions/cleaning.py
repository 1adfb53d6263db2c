"""Cleaning rules and the rule sequence that transforms raw records into silver records.

A rule maps named column expressions to named column expressions. A list of rules therefore
compiles to a single projection, from which Spark prunes unused columns.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.text import empty_to_null, keep_only, single_spaced
from lauter.schema import (
    ADDRESS_LINES,
    LOCATION_KEY,
    MERGED_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    TYPE_LOCATION_KEY,
)

Columns = dict[str, Column]
Rule = Callable[[Columns], Columns]


def make_transform_rule(function: Callable[[Column], Column], *names: str) -> Rule:
    """Return a rule that applies ``function`` to each named column."""
    return lambda columns: columns | {name: function(columns[name]) for name in names}


def make_keep_chars_rule(characters: str, *names: str) -> Rule:
    """Return a rule that strips everything except ``characters`` from the named columns."""
    return make_transform_rule(partial(keep_only, characters=characters), *names)


def make_coalesce_rule(target: str, *sources: str) -> Rule:
    """Return a rule that coalesces ``sources`` into ``target``. Empty strings count as non-null."""
    return lambda columns: columns | {
        target: F.coalesce(*(columns[name] for name in sources))
    }


def make_drop_rule(*names: str) -> Rule:
    return lambda columns: {
        name: expr for name, expr in columns.items() if name not in names
    }


# Allowed characters for each field type. The Unicode categories are L for letters, N for
# numbers, Z for separators, Pd for dashes and Pi for opening quotes.
PHONE_CHARACTERS = r"\p{N}"
COUNTRY_CHARACTERS = r"\p{L}\p{Z}"
PLACE_CHARACTERS = r"\p{L}\p{Z}\p{Pd}\p{Pi}"
ADDRESS_CHARACTERS = r"\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&',"

LOWERCASE_KEYS = make_transform_rule(F.lower, *TYPE_LOCATION_KEY)
UNIFY_STATE = make_coalesce_rule("state", "state", "state_province")
UNIFY_ADDRESS = make_coalesce_rule("address_1", "street", "address_1")
PHONE_DIGITS = make_keep_chars_rule(PHONE_CHARACTERS, "phone")
CLEAN_COUNTRY = make_keep_chars_rule(COUNTRY_CHARACTERS, "country")
CLEAN_PLACE = make_keep_chars_rule(PLACE_CHARACTERS, "state", "city")
CLEAN_ADDRESS = make_keep_chars_rule(ADDRESS_CHARACTERS, *ADDRESS_LINES)
COLLAPSE_SPACES = make_transform_rule(single_spaced, *ADDRESS_LINES)
TRIM_FIELDS = make_transform_rule(F.trim, *ADDRESS_LINES, "city", *LOCATION_KEY)
DROP_MERGED = make_drop_rule(*MERGED_COLUMNS)

# Partition directories do not distinguish empty keys from null keys. Normalize them here so that
# in-memory rows match the rows read back.
NULL_EMPTY_KEYS = make_transform_rule(empty_to_null, *LOCATION_KEY)

# Order matters: state_province is coalesced into state after lowercasing, so it keeps its case.
SILVER_RULES = (
    LOWERCASE_KEYS,
    UNIFY_STATE,
    UNIFY_ADDRESS,
    PHONE_DIGITS,
    CLEAN_COUNTRY,
    CLEAN_PLACE,
    CLEAN_ADDRESS,
    COLLAPSE_SPACES,
    TRIM_FIELDS,
    NULL_EMPTY_KEYS,
    DROP_MERGED,
)


def compile_rules(rules: Iterable[Rule], names: Iterable[str]) -> Columns:
    """Build one aliased expression per output column from the input columns ``names``."""
    columns = {name: F.col(name) for name in names}
    for rule in rules:
        columns = rule(columns)
    return {name: expr.alias(name) for name, expr in columns.items()}


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply ``rules`` to any DataFrame without adding or dropping rows."""
    return df.select(*compile_rules(rules, df.columns).values())


@cache
def _compile_silver_columns() -> Columns:
    return compile_rules(SILVER_RULES, RAW_COLUMNS)


def cleaned(name: str) -> Column:
    """Return the expression that derives a silver column from a raw record."""
    return _compile_silver_columns()[name]


def clean(raw: DataFrame) -> DataFrame:
    """Clean raw records into the 14 silver columns, followed by any extra input columns."""
    extra_columns = (name for name in raw.columns if name not in RAW_COLUMNS)
    return raw.select(*map(cleaned, SILVER_COLUMNS), *extra_columns)
