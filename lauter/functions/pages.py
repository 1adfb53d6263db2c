"""Expressions for pages: JSON arrays of raw records, returned by the API and stored in bronze."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lauter.schema import RAW_SCHEMA

# File name format for a landed page (page number and page size), and the regex that parses it.
FILE_NAME_FORMAT = "raw_page=%d_items=%d.json"
FILE_NAME_PATTERN = r"\Araw_page=([0-9]+)_items=([0-9]+)\.json\z"

# Spark's reader accepts these two non-standard JSON extensions by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a number with a fraction or exponent in any field except longitude and latitude. In
# JSON, a quote between a word character and a colon can only be the end of a field name.
_FRACTION_IN_TEXT_FIELD = r'"(?<=\w")(?<!itude")\s*+:\s*+(-?\d++[.eE][-+.\deE]*+)'


def page_file_name(page: Column | str, per_page: Column | str) -> Column:
    return F.format_string(FILE_NAME_FORMAT, page, per_page)


def parse_page_file_name(file_name: Column | str) -> list[Column]:
    """Extract ``page`` and ``per_page`` from a landed file's name; null if it does not match."""
    return [
        F.regexp_extract(file_name, FILE_NAME_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(("page", "per_page"), start=1)
    ]


def is_blank(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\A\s*\z"))


def has_no_trailing_text(text: Column | str) -> Column:
    """Check that no text follows the leading JSON array, assuming the array is valid.

    Spark's parsers ignore trailing text, so they need the last bracket only if it closes the array.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    closes_earlier = F.json_array_length(
        F.left(trimmed, F.length(trimmed) - 1)
    ).isNotNull()
    return trimmed.startswith("[") & trimmed.endswith("]") & ~closes_earlier


def parse_objects(text: Column | str, fields: str) -> Column:
    """Parse the leading JSON array into structs with the DDL ``fields``; null if malformed."""
    return F.from_json(text, f"array<struct<{fields}>>", STRICT_JSON)


def parse_page(text: Column | str, fields: str = "") -> Column:
    """Parse like ``parse_objects``, but return null unless the whole text is a single array."""
    return F.when(has_no_trailing_text(text), parse_objects(text, fields))


def page_length(text: Column | str) -> Column:
    """Return the number of records in a page, or null if the page is invalid."""
    return F.array_size(parse_page(text)).cast("bigint")


def parse_page_variants(text: Column | str) -> Column:
    """Parse a valid page's objects into maps of field name to variant, preserving JSON types."""
    objects = F.try_parse_json(text).try_cast("array<map<string,variant>>")
    # Non-object elements cast to null. Wrap the array to bind it to a lambda variable for checking.
    valid_pages = F.filter(F.array(objects), lambda page: F.forall(page, F.isnotnull))
    return F.when(has_no_trailing_text(text), F.get(valid_pages, 0))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value from ``parse_page_variants``."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 4)
    return (
        F.when(value.isNull() | (type_prefix == "VOID"), "null")
        .when(type_prefix == "STRI", "string")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "OBJE", "object")
        .otherwise("number")
    )


def quote_fractional_numbers(content: Column | str) -> Column:
    """Quote fractional numbers in text fields, since ``from_json`` would reformat 1.50 as 1.5."""
    return F.regexp_replace(content, _FRACTION_IN_TEXT_FIELD, '":"$1"')


def parse_page_records(content: Column | str) -> Column:
    """Parse a page into an array of raw records, matching Spark's JSON data source.

    A blank page yields no records, and a malformed page yields a single null record.
    """
    records = F.from_json(
        quote_fractional_numbers(content), ArrayType(RAW_SCHEMA), STRICT_JSON
    )
    fallback = F.array_repeat(
        F.lit(None).cast(RAW_SCHEMA), (~is_blank(content)).cast("int")
    )
    return F.coalesce(F.when(has_no_trailing_text(content), records), fallback)


def parse_json_lines(content: Column | str) -> Column:
    """Parse JSON Lines into an array of raw records. Each malformed line yields one null record."""

    def parse_line(line: Column) -> Column:
        records = F.from_json(line, ArrayType(RAW_SCHEMA), STRICT_JSON)
        return F.coalesce(records, F.array(F.lit(None).cast(RAW_SCHEMA)))

    lines = F.split(quote_fractional_numbers(content), "\n")
    return F.flatten(
        F.transform(F.filter(lines, lambda line: ~is_blank(line)), parse_line)
    )


def remove_line_breaks(json_text: Column | str) -> Column:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    return F.replace(F.replace(json_text, F.lit("\n")), F.lit("\r"))
