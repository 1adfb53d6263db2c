"""Read the bronze layer as raw files or typed records."""

from pyspark.sql import DataFrame, SparkSession

from lauter.functions.pages import parse_page_file_name
from lauter.sources.bronze import (
    FILE_KEY,
    read_files,
    read_json,
    parse_records,
    write_files,
)
from lauter.sources.inputs import read_input
from lauter.sources.scratch import create_scratch_dir


def records_with_lineage(files: DataFrame) -> DataFrame:
    """Return raw records with their source feed, file, page and page size."""
    pages = files.select(*FILE_KEY, *parse_page_file_name("file_name"), "content")
    return parse_records(pages).drop("position")


def restore_bronze(spark: SparkSession, data_dir: str) -> str:
    """Write the ``bronze_files`` input table to a new bronze directory and return its path."""
    bronze_dir = create_scratch_dir(spark, "bronze")
    write_files(read_input(spark, data_dir, "bronze_files"), bronze_dir)
    return bronze_dir


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw bronze records with file and page lineage."""
    return records_with_lineage(read_input(spark, data_dir, "bronze_files"))


def bronze_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as JSON files and read them back, one row per file."""
    return read_files(spark, restore_bronze(spark, data_dir)).drop("modified_at")


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from a directory of JSON files using the fixed schema."""
    return read_json(spark, restore_bronze(spark, data_dir))
