from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lauter.plans.daily import DateCheckpoint, collect_utc_dates
from lauter.plans.gold.estimates import (
    approx_distinct_listings,
    approx_location_bounds,
    estimate_distinct_listings,
    store_id_sketches,
)
from lauter.plans.gold.over_time import (
    apply_arrivals,
    backfill_views,
    read_daily_views,
    restate_views,
    restatements_table,
)
from lauter.plans.gold.reports import map_tiles
from lauter.plans.gold.views import VIEWS, publish_gold
from lauter.plans.silver.build import replace_silver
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


def stop(*_, **__):
    raise OSError("stopped")


def test_publish_gold_writes_three_parquet_tables(spark, folder):
    micro_row = {"id": "a", "brewery_type": "micro", "country": "us", "state": "texas"}
    rows = [micro_row, micro_row, micro_row | {"brewery_type": "brewpub"}, {}]
    rows.append(micro_row | {"state": None, "state_province": "Texas"})
    replace_silver(create_dataframe(spark, "raw_listings", rows), folder("silver"))
    publish_gold(spark, folder("silver"), folder("gold"))

    rows_by_view = {
        view: set(collect_multiset(spark.read.parquet(folder(f"gold/{view}"))))
        for view in VIEWS
    }
    assert rows_by_view["by_type"] == {("micro", 3), ("brewpub", 1), (None, 1)}
    assert rows_by_view["by_location"] == {
        ("us", "texas", 3),
        ("us", "Texas", 1),
        (None, None, 1),
    }
    assert sorted(row[-1] for row in rows_by_view["by_type_location"]) == [1, 1, 1, 2]
    assert len(get_parquet_mtimes(folder("gold"))) == 3


def test_map_tile_has_mean_coordinates_and_most_common_type(spark):
    rows = [
        (-0.01, 0.1, "pub"),
        (-0.02, 0.1, "bar"),
        (-0.06, 0.1, None),
        (0.0, 0.0, "pub"),
    ]
    tiles_df = map_tiles(
        create_dataframe(
            spark, "latitude double, longitude double, brewery_type string", rows
        )
    )
    assert set(collect_multiset(tiles_df)) == {
        (zoom, 0, -1, 3, -0.03, 0.1, "bar") for zoom in range(3)
    }


def test_backfill_resumes_with_missing_dates(spark, folder, awkward_dir, monkeypatch):
    daily_df = read_input(spark, awkward_dir, "daily_listings")
    gold_dir = folder("gold")
    dates = collect_utc_dates(daily_df)
    assert backfill_views(daily_df, gold_dir, dates[1], dates[2]) == dates[1:3]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_leave_note", stop)
        backfill_views(daily_df, gold_dir)
    assert backfill_views(daily_df, gold_dir) == [dates[0], *dates[3:]]
    assert backfill_views(daily_df, gold_dir) == []

    mtimes_before = get_parquet_mtimes(gold_dir)
    backfill_views(daily_df, gold_dir, dates[0], dates[0], rerun=True)
    replaced_files = mtimes_before.keys() - get_parquet_mtimes(gold_dir).keys()
    assert [str(dates[0]) in name for name in replaced_files] == [True] * 3
    assert_matches_reference(
        read_daily_views(spark, gold_dir), awkward_dir, "gold_daily_backfill"
    )


def test_incremental_counts_carry_forward_across_runs_and_failures(
    spark, folder, awkward_dir, monkeypatch
):
    daily_df = read_input(spark, awkward_dir, "daily_listings")
    gold_dir = folder("gold")
    dates = collect_utc_dates(daily_df, "arrived_at")
    for day in (dates[1], dates[2], dates[2], dates[5]):
        apply_arrivals(daily_df, gold_dir, through=day)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", stop)
        apply_arrivals(daily_df, gold_dir, through=dates[8])
    assert_matches_reference(
        apply_arrivals(daily_df, gold_dir)
        .read()
        .select("as_of_date", *VIEWS["by_type_location"], "count"),
        awkward_dir,
        "gold_incremental",
    )


def test_applies_rows_arriving_after_intraday_run(
    spark, folder, awkward_dir, monkeypatch
):
    daily_df = read_input(spark, awkward_dir, "daily_listings")
    early_arrivals_df = daily_df.filter(F.col("arrived_at") < at(3, 6))
    backfill_views(early_arrivals_df, folder("views"))
    backfill_views(daily_df, folder("views"))
    assert_matches_reference(
        read_daily_views(spark, folder("views")), awkward_dir, "gold_daily_backfill"
    )

    apply_arrivals(early_arrivals_df, folder("gold"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", stop)
        apply_arrivals(daily_df, folder("gold"))
    counts_df = apply_arrivals(daily_df, folder("gold")).read()
    result_df = counts_df.select("as_of_date", *VIEWS["by_type_location"], "count")
    assert_matches_reference(result_df, awkward_dir, "gold_incremental")


def test_restatement_recovers_from_failure_and_rewrites_only_affected_date(
    spark, folder, monkeypatch
):
    rows = [make_daily_listing(1, "a", at(1)), make_daily_listing(2, "a", at(2))]
    rows.append(make_daily_listing(3, None, at(1), arrived_at=at(3)))
    daily_df = create_dataframe(spark, "daily_listings", [*rows, rows[2]])
    gold_dir = folder("gold")
    restate_views(daily_df, gold_dir, at(2).date())
    mtimes_before = get_parquet_mtimes(gold_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DateCheckpoint, "record", stop)
        restate_views(daily_df, gold_dir, at(3).date())
    assert restate_views(daily_df, gold_dir, at(3).date()) == [at(1).date()]
    assert [restate_views(daily_df, gold_dir, at(day).date()) for day in (3, 2)] == [
        [],
        [],
    ]
    assert all(
        "05-01" in name
        for name in mtimes_before.keys() - get_parquet_mtimes(gold_dir).keys()
    )
    restatements_df = restatements_table(spark, gold_dir).read()
    assert collect_multiset(
        restatements_df, F.day("fetch_date"), "count_before", "count_after"
    ) == {(1, 1, 2): 3}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_distinct_listings_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids_by_group = defaultdict(set)
    for row in get_reference_rows(data_dir, "cleaned_daily_records"):
        if row["id"] is not None:
            ids_by_group[row["country"], row["fetch_date"]].add(row["id"])

    estimates = approx_distinct_listings(spark, data_dir).collect()
    assert Counter((row.country, row.fetch_date) for row in estimates) == Counter(
        ids_by_group.keys()
    )
    for country, day, daily_estimate, weekly_estimate in estimates:
        weekly_ids = set().union(
            *(
                ids_by_group.get((country, day - timedelta(offset)), ())
                for offset in range(7)
            )
        )
        assert daily_estimate == pytest.approx(
            len(ids_by_group[country, day]), rel=0.03
        )
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.03)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark, folder):
    seed_df = create_dataframe(
        spark,
        "daily_listings",
        [make_daily_listing(0, None, at(1)), make_daily_listing(50_000, None, at(7))],
    )
    id_col = F.explode(F.sequence("record_id", F.col("record_id") + 99_999))
    daily_df = seed_df.withColumn("id", id_col).withColumn(
        "id", F.col("id").cast("string")
    )
    sketches_df = store_id_sketches(daily_df, folder("sketches")).read()
    assert sketches_df.agg(F.max(F.length("ids"))).first()[0] < 20_000
    latest_row = (
        estimate_distinct_listings(sketches_df).orderBy(F.desc("fetch_date")).first()
    )
    assert (latest_row.ids_day, latest_row.ids_week) == pytest.approx(
        (100_000, 150_000), rel=0.03
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_location_bounds_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coordinates = defaultdict(list)
    for row in get_reference_rows(data_dir, "clean_listings"):
        lat, lon = row["latitude"], row["longitude"]
        if (
            None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
            and (lat or lon)
        ):
            coordinates[row["country"], row["state"]].append((lat, lon))

    bounds = approx_location_bounds(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in bounds} == {
        k: len(v) for k, v in coordinates.items()
    }
    for row in bounds:
        for values, estimates in zip(zip(*coordinates[row[:2]]), (row[3:6], row[6:9])):
            values = sorted(values)
            tolerance = 1 + row.n_rows / 100
            for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= quantile * row.n_rows
                    <= max_rank + tolerance
                )
