"""Queries that apply the cleaning rules to raw records, together or individually.

Each single-rule query returns the id and the affected columns, so that a rule's effect on real
data can be inspected before reordering or replacing it.
"""

from pyspark.sql import DataFrame, SparkSession

from lauter.functions import cleaning
from lauter.schema import ADDRESS_LINES, LOCATION_KEY, TYPE_LOCATION_KEY
from lauter.sources.inputs import read_input


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw records."""
    return cleaning.clean(read_input(spark, data_dir, "raw_listings"))


def _apply_rule_to_input(
    rule: cleaning.Rule, spark: SparkSession, data_dir: str
) -> DataFrame:
    return cleaning.apply_rules(read_input(spark, data_dir, "raw_listings"), [rule])


def lowercase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase type, country and state so that grouping is case-insensitive."""
    return _apply_rule_to_input(cleaning.LOWERCASE_KEYS, spark, data_dir).select(
        "id", *TYPE_LOCATION_KEY
    )


def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except Unicode digits from phone numbers."""
    return _apply_rule_to_input(cleaning.PHONE_DIGITS, spark, data_dir).select(
        "id", "phone"
    )


def unify_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null states from ``state_province``."""
    return _apply_rule_to_input(cleaning.UNIFY_STATE, spark, data_dir).select(
        "id", "state"
    )


def unify_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the first address line with ``street`` where ``street`` is not null."""
    return _apply_rule_to_input(cleaning.UNIFY_ADDRESS, spark, data_dir).select(
        "id", "address_1"
    )


def clean_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters and separators in country names."""
    return _apply_rule_to_input(cleaning.CLEAN_COUNTRY, spark, data_dir).select(
        "id", "country"
    )


def clean_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters, separators, dashes and opening quotes in state and city names."""
    return _apply_rule_to_input(cleaning.CLEAN_PLACE, spark, data_dir).select(
        "id", "state", "city"
    )


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only place-name characters, numbers and limited punctuation in address lines."""
    return _apply_rule_to_input(cleaning.CLEAN_ADDRESS, spark, data_dir).select(
        "id", *ADDRESS_LINES
    )


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive separators in address lines into a single ASCII space."""
    return _apply_rule_to_input(cleaning.COLLAPSE_SPACES, spark, data_dir).select(
        "id", *ADDRESS_LINES
    )


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing ASCII spaces from address lines and place names."""
    return _apply_rule_to_input(cleaning.TRIM_FIELDS, spark, data_dir).select(
        "id", *ADDRESS_LINES, "city", *LOCATION_KEY
    )


def drop_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the two columns that cleaning merges into others."""
    return _apply_rule_to_input(cleaning.DROP_MERGED, spark, data_dir)
