"""Test report queries against small, hand-computed cases covering ties, nulls and boundaries."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lauter.catalog import find_queries
from lauter.functions.dates import utc_date
from tests.support import (
    at,
    collect_multiset,
    make_bronze_file_row,
    make_daily_listing,
    write_tables,
)

QUERIES = find_queries()
BEND = {"country": "X", "state": "S", "city": "Bend"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_listings(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def assert_rows(result_df, *expected_rows):
    assert collect_multiset(result_df) == Counter(expected_rows)


def test_missed_records_counts_ids_after_page_gap_and_ignores_nulls(run):
    bodies = {1: '[{"id": "a"}, {"id": "a"}, {}]', 2: '[{"id": "a"}, {"id": "A"}]'}
    bodies[4] = '[{"id": "c"}]'
    responses = [(1, 1, page, 200, 1, body) for page, body in bodies.items()]
    runs = [(1, 1, at(1)), (2, 1, at(1))]
    result_df = run(
        "ingest_missed_records", fetch_runs=runs, api_responses=responses * 2
    )
    assert_rows(result_df, (1, 3, 2, 1, 1), (2, 0, 0, 0, 0))


def test_endpoint_health_uses_first_matching_failure_category(run):
    responses = [
        (399, 30_000, "[]"),
        (500, 30_001, None),
        (400, 2, None),
        (200, 1, "{}"),
    ]
    responses = [(1, 1, page, *response) for page, response in enumerate(responses)]
    result_df = run(
        "endpoint_health_daily",
        fetch_runs=[(1, 1, at(1, 23))],
        api_responses=responses * 2,
    )
    assert_rows(result_df, (at(1).date(), 200, 4, 1, 1, 1, 2, 30_001))


def test_feed_freshness_breaks_start_time_ties_by_highest_run_id(run):
    runs = [(1, 1, at(1)), (2, 1, at(1), 5, 1, 4), (3, 1, at(1)), (4, 2, at(1))]
    result_df = run("feed_freshness", fetch_runs=runs).drop("last_success_at")
    assert_rows(result_df, (1, 3, True, 1), (2, 1, None, 1))


def test_schema_drift_distinguishes_null_from_absent_fields(run):
    files = [
        make_bronze_file_row(1, [{"id": None}, {"ID": 1}, {"id": "1"}]),
        make_bronze_file_row(2, '[{"id": 1}'),
    ]
    result_df = run("bronze_schema_drift", bronze_files=files).filter(
        "lower(field_name) = 'id'"
    )
    assert_rows(
        result_df.select("field_name", "json_type", "in_schema", "n_records"),
        *(("id", json_type, True, 1) for json_type in ("null", "absent", "string")),
        ("ID", "number", False, 1),
    )


def test_dedup_breaks_timestamp_ties_by_feed_then_file_name_then_position(run):
    def make_file_row(file_number, feed_id, *names):
        return make_bronze_file_row(
            file_number, [{"id": "a", "name": name} for name in names], feed_id
        )

    files = [
        make_file_row(99, 1, "feed"),
        make_file_row(10, 2, "file"),
        make_file_row(9, 2, "place", None),
    ]
    result_df = run("silver_dedup_latest", bronze_files=files)
    assert_rows(result_df.select("name", "n_copies"), (None, 4))


# Day 2 has two records with the same timestamp; brewery_type later reverts to its day 1 value.
LISTING_VERSIONS = [
    make_daily_listing(record_id, "a", at(day), brewery_type=brewery_type)
    for record_id, day, brewery_type in [
        (9, 1, "bar"),
        (1, 2, "pub"),
        (2, 2, None),
        (3, 4, "BAR"),
    ]
] + [make_daily_listing(4, "a", at(5), brewery_type="bar")]


def test_history_creates_new_version_when_value_reverts(run):
    day_columns = (F.day(utc_date(name)) for name in ("valid_from", "valid_to"))
    result_df = run("silver_history", daily_listings=LISTING_VERSIONS).select(
        "version", "brewery_type", *day_columns
    )
    assert_rows(result_df, (1, "bar", 1, 2), (2, None, 2, 4), (3, "bar", 4, None))


def test_type_transitions_include_changes_to_and_from_null(run):
    result_df = run("type_transitions", daily_listings=LISTING_VERSIONS)
    assert_rows(
        result_df, (at(2).date(), "bar", None, 1, 1), (at(4).date(), None, "bar", 1, 1)
    )


def test_daily_deltas_fill_missing_days_with_zero(run):
    result_df = run("gold_daily_deltas", daily_listings=LISTING_VERSIONS * 2).drop(
        "fetch_date", *BEND
    )
    assert_rows(
        result_df, (1, None, None), (2, 1, 1.0), (0, -2, 1.5), (1, 1, 1.0), (1, 0, 1.0)
    )


def test_rollup_level_distinguishes_null_keys_from_totals(run):
    rows = make_listings(
        "id city phone website_url", ("a", None, "n/a", ""), ("a", "?", "²", " ")
    )
    assert_rows(
        run("gold_location_rollup", raw_listings=rows).drop("country", "state"),
        *((level, None, 2, 1, 1, 1) for level in ("total", "country", "state")),
        ("city", None, 1, 1, 0, 0),
        ("city", "", 1, 1, 1, 1),
    )


def test_tied_types_share_a_rank(run):
    rows = make_listings("brewery_type", "a", "a", [None], [None], "b", state="s")
    rows += make_listings("brewery_type", *"bbbbb")
    assert_rows(
        run("gold_type_mix", raw_listings=rows)
        .filter("state = 's'")
        .drop("country", "state"),
        ("a", 2, 0.4, 2.0, 1),
        (None, 2, 0.4, 2.0, 1),
        ("b", 1, 0.2, 0.2 / 0.6, 3),
    )


def test_top_cities_breaks_ties_by_code_point(run):
    rows = make_listings(
        "id city", "1a", "1a", "2Z", "3É", "4z", "5z", "6?", (None, "A")
    )
    result_df = run("gold_top_cities", raw_listings=rows).select(
        "city_rank", "city", "n_ids"
    )
    assert_rows(result_df, (1, "z", 2), (2, "Z", 1), (3, "a", 1))


def test_website_chain_requires_two_distinct_ids_per_host(run):
    rows = make_listings(
        "id website_url country state",
        ("a", " HTTPS://www.x.test:80/", "U", "S"),
        ("b", "x.test#www", "V", None),
        ("c", "www.www.x.test"),
        ("c", "www.www.x.test"),
        (None, "x.test", "W", "S"),
    )
    assert_rows(run("website_chains", raw_listings=rows), ("x.test", 2, 1, 2))


def test_cleaning_impact_counts_filled_emptied_and_merged_states(run):
    rows = make_listings(
        "state state_province", (None, "S"), ("?", "S"), ("", None), "s", "S", ()
    )
    result_df = run("cleaning_impact", raw_listings=rows).filter(
        "column_name = 'state'"
    )
    assert_rows(result_df, ("state", 4, 1, 1, 4, 2))


def test_column_conflicts_report_first_matching_relation(run):
    relations = {
        "both_null": (None, None),
        "only_preferred": ("", None),
        "only_fallback": (None, ""),
        "equal": ("?", "?"),
        "same_fold": ("?", "-"),
        "blank_wins": ("?", "a"),
        "conflict": ("a", "?"),
    }
    rows = make_listings(
        "country state state_province",
        *((name, *pair) for name, pair in relations.items()),
    )
    result_df = run("merged_column_conflicts", raw_listings=rows).filter(
        "pair_name = 'state'"
    )
    assert_rows(
        result_df, *((name.replace("_", ""), "state", name, 1) for name in relations)
    )


def test_repeated_id_audit_includes_nulls_in_distinct_counts(run):
    rows = make_listings("id state name", "as", "as", "aS", "asn", "a", "A", (), ())
    assert_rows(run("repeated_id_audit", raw_listings=rows), ("a", 5, 4, 3, 2))


def test_column_profile_uses_code_points_for_length_and_tie_breaking(run):
    rows = make_listings("name", ["🍺🍺"], [""], "a", "a", "B", "B", ())
    result_df = run("raw_column_profile", raw_listings=rows).filter(
        "column_name IN ('name', 'city')"
    )
    assert_rows(
        result_df, ("name", 1, 1, 1, 4, 2, "B", 2), ("city", 7, 0, 0, 0, None, None, 0)
    )


def test_postal_code_pattern_at_exactly_one_percent_is_not_rare(run):
    rows = make_listings("postal_code", *[["12"]] * 97, ["01"], ["é٣ 1"], [""], ())
    assert_rows(
        run("postal_code_patterns", raw_listings=rows).drop("country"),
        ("99", 98, 0.98, False, "01"),
        ("A٣ 9", 1, 0.01, False, "é٣ 1"),
        ("", 1, 0.01, False, ""),
    )


def test_review_sample_selects_ten_smallest_hashes_per_state(run):
    rows = make_listings("id state", *"abcdefghijk", "a", "as", ())
    expected_ids = sorted(
        "abcdefghijk", key=lambda listing_id: sha256(listing_id.encode()).digest()
    )[:10]
    result_df = run("review_sample", raw_listings=rows).drop("country")
    assert_rows(
        result_df,
        ("s", "a", 1.0),
        *((None, listing_id, 1.1) for listing_id in expected_ids),
    )


# a and b match on phone, b and c on address. The other phone numbers are too short or placeholders.
LINKED_LISTINGS = [
    *make_listings(
        "id phone name",
        ("a", "123-4567", "Z"),
        ("a", "1234567", "Z"),
        ("b", "1234567", ""),
    ),
    *make_listings(
        "id street name", ("b", "1 Elm", "Y"), ("c", "1 ELM.", None), **BEND
    ),
    *make_listings(
        "id phone", ("d", "123456"), ("e", "123456"), ("d", "0000000"), ("e", "0000000")
    ),
]


def test_entity_matching_is_transitive_and_ignores_placeholders(run):
    result_df = run("duplicate_entities", raw_listings=LINKED_LISTINGS)
    assert_rows(
        result_df,
        *((listing_id, "a", 3) for listing_id in "abc"),
        ("d", "d", 1),
        ("e", "e", 1),
    )


def test_golden_records_deduplicate_cleaned_rows_and_break_ties_by_smallest_value(run):
    result_df = run("golden_records", raw_listings=LINKED_LISTINGS).filter("n_ids > 1")
    assert_rows(result_df, ("a", 3, "Y", None, "1234567", None))


def test_names_match_within_edit_distance_two(run):
    id_name_pairs = zip("abccde", ["Elm Ales", "elmal", "ELMA", "Elm-Al", "?", "e"])
    result_df = run(
        "duplicate_name_pairs",
        raw_listings=make_listings("id name", *id_name_pairs, **BEND),
    )
    assert_rows(result_df, ("a", "b", 2), ("a", "c", 2), ("b", "c", 0))


def test_coordinate_outliers_require_distance_over_50_km(run):
    def offset_latitude(metres):
        return 10 + metres / 111_194.9266

    candidates = (
        ("edge", offset_latitude(50_000), 20),
        ("far", offset_latitude(50_001), 20),
        ("s", 20, 10),
        ("n", 10, -20),
    )
    rows = make_listings(
        "id latitude longitude",
        *((listing_id, 10, 20) for listing_id in "abcd"),
        *candidates,
        **BEND,
    )
    result_df = run("coordinate_outliers", raw_listings=rows).select("id", "cause")
    assert_rows(
        result_df, ("far", "unknown"), ("s", "swapped"), ("n", "longitude_sign")
    )


def test_imputes_each_coordinate_with_lower_median_of_most_specific_level(run):
    rows = make_listings(
        "latitude longitude city", (1, 8, "Bend"), (2, 7, "Bend"), (3, 9, ""), **BEND
    )
    rows += make_listings(
        "id latitude longitude city", ("a", 0, 0), ("b", 91, 1, ""), **BEND
    )
    result_df = run("fill_missing_coordinates", raw_listings=[*rows, {}]).drop(*BEND)
    assert_rows(
        result_df, ("a", "city", 1, 7), ("b", "state", 2, 8), (None, "none", None, None)
    )
