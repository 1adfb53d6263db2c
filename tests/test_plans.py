"""Test physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from lauter.catalog import find_queries
from lauter.plans.daily import filter_by_fetch_date
from lauter.plans.gold.views import count_view
from lauter.plans.ingest.paging import (
    fetch,
    latest_page_versions,
    load_recorded_runs,
    with_content,
)
from lauter.plans.silver.build import store_raw_as_silver
from lauter.session import settings
from lauter.sources.inputs import read_input
from tests.support import get_executed_plan

QUERIES = find_queries()


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", get_executed_plan(df))
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if field
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("count_by_type", {"brewery_type"}),
        ("count_by_location", {"country", "state", "state_province"}),
        ("gold_top_cities", {"id", "city", "country", "state", "state_province"}),
        ("bronze_json_scan", {"feed_id", "file_name", "content"}),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, tiny_dir)) == columns


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("clean_listings", 0),
        ("bronze_json_scan", 0),
        ("count_by_type_location", 1),
        ("merged_column_conflicts", 1),
        ("approx_location_bounds", 1),
        ("website_chains", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs(
    spark, tiny_dir, name, n_shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, tiny_dir))
    assert plan.count("Exchange ") == n_shuffles
    assert not re.search("Python|InArrow|InPandas", plan)


def test_cleaning_runs_in_single_codegen_stage(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["clean_listings"](spark, tiny_dir))
    *operators, scan = (line.lstrip("+- ") for line in plan.splitlines())
    assert scan.startswith("FileScan")
    assert all(operator.startswith("*(1) ") for operator in operators)


def test_gold_view_scans_single_silver_column(spark, awkward_dir):
    silver_df = store_raw_as_silver(spark, awkward_dir).read()
    assert get_scanned_columns(count_view(silver_df, "by_type_location")) == {
        "brewery_type"
    }


def test_date_filter_is_pushed_down(spark, tiny_dir):
    filtered_df = filter_by_fetch_date(
        read_input(spark, tiny_dir, "daily_listings"), date(2025, 5, 1)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at",
        get_executed_plan(filtered_df),
    )


def test_page_bodies_are_shuffled_once(spark, tiny_dir):
    fetch_result = fetch(*load_recorded_runs(spark, tiny_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            with_content(
                latest_page_versions(fetch_result.pages), fetch_result.responses
            )
        )
    assert plan.count("Exchange ") == plan.count("FileScan ") == 2
