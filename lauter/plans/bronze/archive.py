"""Compact old pages into a few compressed files that the silver job reads like regular pages."""

import json
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.functions.pages import remove_line_breaks, parse_page
from lauter.plans.silver.build import build_silver
from lauter.sources.bronze import write_files
from lauter.sources.inputs import read_input
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import target_file_size

_DATE_FOLDERS = {"year": F.year, "month": F.month, "day": F.day}


def archive_pages(files: DataFrame, bronze_dir: str, before: date | None) -> list[str]:
    """Write ``files`` as a new bronze layer and return glob patterns for its archive and pages.

    Valid pages modified on a UTC date earlier than ``before`` are written as gzip-compressed JSON
    Lines, partitioned by date. All other files, including malformed ones, remain pages in their
    feed's directory.
    """
    modified_date = utc_date("modified_at")
    is_valid = F.forall(parse_page("content"), lambda record: record.isNotNull())
    should_archive = F.coalesce(
        (modified_date < F.lit(before)) & is_valid, F.lit(False)
    )
    partition_columns = (
        date_part(modified_date).alias(name)
        for name, date_part in _DATE_FOLDERS.items()
    )
    pages = files.filter(should_archive).select(
        *partition_columns,
        _split_json_array(remove_line_breaks("content")).alias("lines"),
    )
    lines = pages.select(*_DATE_FOLDERS, F.explode_outer("lines")).dropna()
    with target_file_size(files.sparkSession):
        writer = lines.hint("rebalance", *_DATE_FOLDERS).write.partitionBy(
            *_DATE_FOLDERS
        )
        writer.text(f"{bronze_dir}/archive", compression="gzip")
    write_files(files.filter(~should_archive), f"{bronze_dir}/pages")
    return [f"{bronze_dir}/archive/year=*/month=*/day=*/*.gz", f"{bronze_dir}/pages/*"]


def archive_date(path: Column | str) -> Column:
    """Extract the partition date from an archive file's path, or null for an unarchived page."""
    pattern = r"/year=(-?\d+)/month=(\d+)/day=(\d+)/[^/]*\z"
    return F.make_date(
        *(F.regexp_extract(path, pattern, n).try_cast("int") for n in (1, 2, 3))
    )


def _split_json_array(page: Column) -> Column:
    """Split a valid page into verbatim JSON objects. Spark's JSON functions would reformat numbers."""

    def iter_objects(content: str) -> Iterator[str]:
        decoder = json.JSONDecoder(parse_int=str, strict=False)
        end = 0
        while (start := content.find("{", end)) >= 0:
            _, end = decoder.raw_decode(content, start)
            yield content[start:end]

    @F.arrow_udf("array<string>")
    def split_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_objects(text)) for text in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return split_pages(page)


def bronze_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages older than the latest date, then rebuild and return the silver table."""
    files = read_input(spark, data_dir, "bronze_files")
    latest_date = files.agg(utc_date(F.max("modified_at"))).first()[0]
    patterns = archive_pages(
        files, create_scratch_dir(spark, "bronze"), before=latest_date
    )
    silver_dir = create_scratch_dir(spark, "silver")
    return build_silver(
        spark, patterns, silver_dir, archive_date=archive_date("path")
    ).read()
