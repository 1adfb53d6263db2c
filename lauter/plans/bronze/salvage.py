"""Recover data the standard read loses: complete records in truncated files and quoted coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.pages import (
    json_type,
    parse_objects,
    parse_page,
    quote_fractional_numbers,
)
from lauter.schema import COORDINATES, RAW_COLUMNS
from lauter.sources.bronze import FILE_KEY
from lauter.sources.inputs import read_input
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import store

_FIELDS = ", ".join(
    f"{name}:{'variant' if name in COORDINATES else 'string'}" for name in RAW_COLUMNS
)
_PLAIN_DECIMAL = r"\A[-+]?[0-9]+(\.[0-9]+)?\z"

# Matches up to and including the next bracket or brace outside a string literal.
_NEXT_BRACKET_PATTERN = r'\G(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+[{}\[\]]'


def close_truncated_array(content: Column | str) -> Column:
    """Close a truncated JSON array after its last complete element. Return null if not truncated."""

    def make_state(
        depth: Column, offset: Column, last_complete_offset: Column
    ) -> Column:
        return F.struct(
            depth.alias("depth"),
            offset.alias("read"),
            last_complete_offset.alias("whole"),
        )

    def update_state(state: Column, chunk: Column) -> Column:
        depth = state["depth"] + F.when(
            chunk.endswith("{") | chunk.endswith("["), 1
        ).otherwise(-1)
        offset = state["read"] + F.length(chunk)
        return make_state(
            depth, offset, F.when(depth == 1, offset).otherwise(state["whole"])
        )

    def close_array(state: Column) -> Column:
        return F.when(
            state["depth"] > 0, F.concat(F.left(content, state["whole"]), F.lit("]"))
        )

    chunks = F.regexp_extract_all(content, F.lit(_NEXT_BRACKET_PATTERN), 0)
    return F.aggregate(
        chunks, make_state(F.lit(0), F.lit(0), F.lit(0)), update_state, close_array
    )


def salvage(files: DataFrame) -> DataFrame:
    """Return the recovered records with all 16 fields, a 1-based ``position`` and a ``reason``."""
    elements = F.coalesce(
        "intact", parse_objects(close_truncated_array("content"), _FIELDS)
    )
    records = (
        files.withColumn("content", quote_fractional_numbers("content"))
        .withColumn("intact", parse_page("content", _FIELDS))
        .select(
            *FILE_KEY,
            F.col("intact").isNull().alias("is_cut"),
            elements.alias("elements"),
        )
        .select(*FILE_KEY, "is_cut", F.posexplode("elements").alias("index", "record"))
        .select(*FILE_KEY, "is_cut", (F.col("index") + 1).alias("position"), "record.*")
    )
    has_quoted_coordinate = _is_quoted_number(F.col("longitude")) | _is_quoted_number(
        F.col("latitude")
    )
    reason = F.when(F.col("is_cut"), "cut_file").otherwise("quoted_coordinate")
    return (
        records.filter(F.col("is_cut") | has_quoted_coordinate)
        .withColumns({name: _parse_number(F.col(name)) for name in COORDINATES})
        .select(*FILE_KEY, "position", reason.alias("reason"), *RAW_COLUMNS)
    )


def _is_quoted_number(value: Column) -> Column:
    return (json_type(value) == "string") & value.cast("string").rlike(_PLAIN_DECIMAL)


def _parse_number(value: Column) -> Column:
    is_number = (json_type(value) == "number") | _is_quoted_number(value)
    return F.when(is_number, value.cast("string").try_cast("double"))


def bronze_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records recovered from bronze to a table and read them back."""
    recovered = salvage(read_input(spark, data_dir, "bronze_files"))
    stored = store(recovered.hint("rebalance"), create_scratch_dir(spark, "salvage"))
    return stored.select(*FILE_KEY, "position", "reason", "id", "name", *COORDINATES)
