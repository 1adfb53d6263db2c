"""Validate landed JSON against the fixed schema, so mismatches do not silently become nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.pages import is_blank, json_type, parse_page_variants
from lauter.schema import COORDINATES, RAW_COLUMNS, TEXT_COLUMNS
from lauter.sources.bronze import FILE_KEY, write_files
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import store_unsorted


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``verdict``, ``n_records`` and ``n_bad`` (records mistyped or with no id)."""
    record_errors = F.transform(parse_page_variants("content"), _record_error)
    verdict = (
        F.when(
            F.col("flaws").isNull(),
            F.when(is_blank("content"), "blank").otherwise("malformed"),
        )
        .when(F.array_size("flaws") == 0, "no_records")
        .when(F.array_contains("flaws", "mistyped"), "mistyped")
        .when(F.array_contains("flaws", "missing_id"), "missing_id")
        .otherwise("ok")
    )
    return files.withColumn("flaws", record_errors).select(
        *files.columns,
        verdict.alias("verdict"),
        F.array_size("flaws").cast("bigint").alias("n_records"),
        F.array_size(F.array_compact("flaws")).cast("bigint").alias("n_bad"),
    )


def _record_error(record: Column) -> Column:
    def is_type_mismatch(name: Column, value: Column) -> Column:
        is_number = name.isin(*COORDINATES)
        is_text = name.isin(*TEXT_COLUMNS)
        return ~json_type(value).isin(
            "null", F.when(is_number, "number").when(is_text, "string")
        )

    has_type_mismatch = F.size(F.map_filter(record, is_type_mismatch)) > 0
    return F.when(has_type_mismatch, "mistyped").when(
        json_type(record["id"]) == "null", "missing_id"
    )


def quarantine_files(
    files: DataFrame, accepted_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid files to a bronze directory and the rest, unchanged, to a quarantine table.

    The quarantine table is partitioned by ``verdict``. Returns every file's validation result.
    """
    validated = materialize(validate_files(files))
    is_valid = F.col("verdict") == "ok"
    write_files(validated.filter(is_valid), accepted_dir)
    store_unsorted(validated.filter(~is_valid), quarantine_dir, ["verdict"])
    return validated.select(*FILE_KEY, "verdict", "n_records", "n_bad")


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the record count, feed count and first-seen time per top-level field and JSON type.

    A schema field missing from a record is counted under the type ``absent``.
    """
    records = files.select(
        "feed_id",
        "modified_at",
        F.explode(parse_page_variants("content")).alias("record"),
    )
    field_names = F.array_union(F.map_keys("record"), F.lit(list(RAW_COLUMNS)))
    name = F.col("field_name")
    field_type = F.when(
        F.array_contains(F.map_keys("record"), name), json_type(F.col("record")[name])
    )
    return (
        records.withColumn("field_name", F.explode(field_names))
        .groupBy(
            name,
            field_type.otherwise("absent").alias("json_type"),
            name.isin(*RAW_COLUMNS).alias("in_schema"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.min("modified_at").alias("first_seen"),
        )
    )


def bronze_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze files and return every file's validation result."""
    files = read_input(spark, data_dir, "bronze_files")
    return quarantine_files(
        files,
        create_scratch_dir(spark, "accepted"),
        create_scratch_dir(spark, "quarantine"),
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in landed JSON: unknown fields, missing fields and type changes."""
    return detect_schema_drift(read_input(spark, data_dir, "bronze_files"))
