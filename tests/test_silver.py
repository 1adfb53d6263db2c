from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean
from lauter.plans.silver.admission import publish_validated
from lauter.plans.silver.build import build_silver, read_locations, replace_silver
from lauter.plans.silver.compaction import (
    append_days,
    compact,
    partition_file_stats,
    silver_compaction,
    sized_output,
)
from lauter.plans.silver.history import change_feed, listing_versions, transition_counts
from lauter.plans.stages import StageFailed
from lauter.sources.inputs import read_input
from lauter.sources.tables import Table
from tests.support import (
    assert_matches_reference,
    at,
    collect_multiset,
    get_parquet_mtimes,
    get_reference_rows,
    make_daily_listing,
    create_dataframe,
)


def create_raw_listings_df(spark, *rows):
    return create_dataframe(
        spark,
        "raw_listings",
        [dict(zip(("id", "country", "state"), row)) for row in rows],
    )


def test_build_silver_fails_when_bronze_directory_is_missing(spark, folder):
    with pytest.raises(StageFailed, match="silver"):
        build_silver(spark, folder("nowhere"), folder("silver"))


def test_read_locations_prunes_partitions(spark, folder):
    rows = [
        ("a", "x", "s"),
        ("b", "x", "t"),
        ("c", "y", None),
        ("d", None, "s"),
        ("e", "z", "s"),
    ]
    silver_table = replace_silver(
        create_raw_listings_df(spark, *rows), folder("silver")
    )
    for relative_path in get_parquet_mtimes(silver_table.path):
        if relative_path.startswith(("country=x/state=t", "country=z")):
            with open(f"{silver_table.path}/{relative_path}", "w") as file:
                file.write("deliberately not Parquet")

    partition_filters = [
        {"country": "x", "state": "s"},
        {"country": "y"},
        {"country": None},
        {"state": "q"},
    ]
    assert collect_multiset(
        read_locations(spark, silver_table.path, partition_filters), "id"
    ) == Counter(zip("acd"))
    assert read_locations(spark, silver_table.path, []).collect() == []


def test_rejected_records_are_quarantined_with_raw_values(spark, folder):
    valid_record = {
        "id": "a",
        "name": " ",
        "brewery_type": "BAR",
        "country": "X.",
        "state": "S",
    }
    raw_df = create_dataframe(
        spark,
        "raw_listings",
        [valid_record, valid_record | {"id": "", "latitude": 1.0}],
    )
    publish_validated(raw_df, folder("silver"), folder("quarantine"))
    assert collect_multiset(spark.read.parquet(folder("silver")), "id", "country") == {
        ("a", "x"): 1
    }
    quarantined = collect_multiset(
        spark.read.parquet(folder("quarantine")), "country", "reasons"
    )
    assert quarantined == {("X.", "missing_id,bad_coordinates"): 1}


def test_compaction_produces_one_file_per_small_partition(spark, awkward_dir):
    rows_by_location = defaultdict(list)
    for row in get_reference_rows(awkward_dir, "cleaned_daily_records"):
        rows_by_location[row["country"], row["state"]].append(row)

    def compute_expected_counts(rows):
        ids, dates = (
            {row[column] for row in rows} - {None} for column in ("id", "fetch_date")
        )
        return len(rows), len(ids), len(dates), 1

    expected = Counter(
        (*location, *compute_expected_counts(rows))
        for location, rows in rows_by_location.items()
    )
    assert collect_multiset(silver_compaction(spark, awkward_dir)) == expected


def test_compaction_preserves_rows_and_is_idempotent(spark, folder, awkward_dir):
    daily_df = read_input(spark, awkward_dir, "daily_listings")
    silver_table = append_days(daily_df, folder("silver"), rows_per_task=30)
    rows_before = collect_multiset(silver_table.read())
    compact(silver_table)
    compacted_mtimes = get_parquet_mtimes(silver_table.path)
    compact(silver_table)
    assert collect_multiset(silver_table.read()) == rows_before
    assert get_parquet_mtimes(silver_table.path) == compacted_mtimes


def test_compaction_splits_oversized_file_evenly(spark, folder):
    df = spark.range(20_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    df = df.withColumn("key", F.lit("hot"))
    Table(spark, folder("table"), df.schema, ["key"]).replace(df)
    table = Table(spark, folder("table"), df.schema, ["key"], file_bytes=100_000)
    assert compact(table).first().n_files == 1
    stats = partition_file_stats(table).first()
    assert stats.n_rows == 20_000
    assert 80_000 < stats.n_bytes / stats.n_files <= stats.largest_file < 120_000


def test_silver_write_produces_one_file_per_small_partition(spark, awkward_dir):
    expected = [
        (*row.values(), 1)
        for row in get_reference_rows(awkward_dir, "partitioned_sink")
    ]
    partition_stats = collect_multiset(
        sized_output(spark, awkward_dir), "country", "state", "n_rows", "n_files"
    )
    assert partition_stats == Counter(expected)


@pytest.mark.parametrize(
    ("job", "name"),
    [(listing_versions, "silver_history"), (transition_counts, "type_transitions")],
)
def test_history_matches_reference_for_hot_keys(spark, awkward_dir, job, name):
    daily_df = read_input(spark, awkward_dir, "daily_listings")
    assert_matches_reference(job(daily_df, hot_rows=9), awkward_dir, name)


def test_change_feed_includes_new_values(spark):
    rows = [
        make_daily_listing(1, "a", at(1), name="Old", city="Bend"),
        make_daily_listing(2, "a", at(3), name="New", phone="1", city="Bend."),
        make_daily_listing(3, None, at(4)),
    ]
    changes_df = change_feed(create_dataframe(spark, "daily_listings", rows))
    actual = collect_multiset(
        changes_df, F.day("fetch_date"), "change", "changed_columns", "new_values.name"
    )
    assert set(actual) == {
        (1, "insert", None, "Old"),
        (3, "update", "name,phone", "New"),
        (4, "delete", None, None),
    }
