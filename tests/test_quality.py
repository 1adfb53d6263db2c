import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from lauter.plans.matching.similar import approx_similar_listings
from lauter.plans.quality.addresses import address_standardize, standardize_addresses
from lauter.plans.quality.location_keys import (
    location_key_variants,
    store_by_canonical_location,
)
from lauter.plans.quality.profiles import KEY_LIKE_COLUMNS, approx_frequent_values
from lauter.plans.silver.rules import clean_listings
from tests.support import (
    collect_multiset,
    run_reference_sql,
    create_dataframe,
    read_input_rows,
)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_location_variants_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def normalize_key(text):
        return regex.sub(r"\P{L}", "", unicodedata.normalize("NFD", text.lower()))

    variants_by_key = defaultdict(list)
    for country, state, n_rows in run_reference_sql(data_dir, "count_by_location")[1]:
        if country and state:
            variants_by_key[normalize_key(country), normalize_key(state)].append(
                (-n_rows, country, state)
            )
    expected = Counter(
        (country, state, -negated_count, *min(variants)[1:], len(variants))
        for variants in variants_by_key.values()
        for negated_count, country, state in variants
    )
    assert collect_multiset(location_key_variants(spark, data_dir)) == expected


def test_all_rows_are_written_under_canonical_location(spark, folder, awkward_dir):
    silver_df = clean_listings(spark, awkward_dir)
    mapping = {
        row[:2]: row[3:5]
        for row in store_by_canonical_location(silver_df, folder("t")).collect()
    }
    locations = collect_multiset(silver_df, "country", "state").elements()
    expected = Counter(mapping.get(location, location) for location in locations)
    assert (
        collect_multiset(spark.read.parquet(folder("t")), "country", "state")
        == expected
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_frequent_values_match_exact_counts_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_input_rows(data_dir, "raw_listings")
    counts = Counter(
        (c, row[c]) for row in rows for c in KEY_LIKE_COLUMNS if row[c] is not None
    )
    estimates = {
        row[:2]: row[2] for row in approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in counts.items() if count >= 0.002 * len(rows)
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert abs(counts[value] - estimate) <= 0.001 * len(rows) <= counts[value]


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_similar_listings_match_brute_force_with_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    texts = defaultdict(str)
    for row in read_input_rows(data_dir, "raw_listings"):
        street = row["address_1"] if row["street"] is None else row["street"]
        text = "".join(filter(None, (row["name"], street, row["city"]))).lower()
        texts[row["id"]] = max(texts[row["id"]], regex.sub(r"[^\p{L}\p{N}]", "", text))
    trigrams = {
        listing_id: {text[i : i + 3] for i in range(len(text) - 2)}
        for listing_id, text in texts.items()
        if listing_id is not None and len(text) >= 3
    }
    expected = Counter(
        (id_a, id_b, similarity)
        for id_a, id_b in combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[id_a] & trigrams[id_b])
            / len(trigrams[id_a] | trigrams[id_b])
        )
        >= 0.8
    )
    actual = collect_multiset(approx_similar_listings(spark, data_dir))
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 0
    assert all(similarity < 1 for *_, similarity in expected - actual)


# Synthetic address lines with the expected house number, street, unit and notes.
ADDRESS_CASES = [
    (("25 1/2 Ember Dr",), ("25 1/2", "Ember Dr", None, None)),
    (("“7b  S.E.　Elm Hwy”",), ("7B", "SE Elm Hwy", None, None)),
    (("1 IRRAL AVE #4",), ("1", "Irral Ave", "Unit 4", None)),
    (("3 Bay Ln\r\nRear door", "Ste. 10"), ("3", "Bay Ln", "Suite 10", "Rear door")),
    (("9 Gate Ln - past the mill",), ("9", "Gate Ln", None, "past the mill")),
    (("WALDENSTRASSE 14", "Lot 82½"), ("14", "Waldenstraße", "Lot 82 1/2", None)),
    (("УЛ. ЛИНЯ, Д. 640", "Hall 13–C"), ("640", "ул. Линя", "Hall 13-C", None)),
    (("별나로 4100-23", "P.O. Box 7"), ("4100-23", "별나로", "PO Box 7", None)),
    (
        ("Market Hall", "Bldg. 3, Dock A&B", "Old  Yard, Gate 8/2"),
        (None, "Market Hall", "Building 3, Dock A&B, Gate 8/2", "Old Yard"),
    ),
    (("???", " Bay #  11 "), (None, None, "Bay 11", None)),
    ((None,), (None, None, None, None)),
]


def test_addresses_are_parsed_into_components(spark):
    rows = [
        {"id": str(index), **dict(zip(("street", "address_2", "address_3"), lines))}
        for index, (lines, _) in enumerate(ADDRESS_CASES)
    ]
    result_rows = standardize_addresses(
        create_dataframe(spark, "raw_listings", rows)
    ).collect()
    actual = {
        int(row.id): (row.house_number, row.street, row.unit, row.notes)
        for row in result_rows
    }
    assert actual == dict(enumerate(expected for _, expected in ADDRESS_CASES))


def test_address_spelling_and_order_are_inferred_per_country(spark):
    streets = {
        "North": ["1 Elm St.", "2 Elm ST.", "Elm Street 3"],
        "South": ["Oak Street 1", "Oak Street 2 #5", "3 Oak St"],
    }
    rows = [
        {"country": country, "street": s}
        for country in streets
        for s in streets[country]
    ]
    rows.append({"country": "NORTH.", "street": "", "address_1": "4 Elm St"})
    result_df = standardize_addresses(create_dataframe(spark, "raw_listings", rows))
    assert sorted(row.address for row in result_df.collect()) == [
        *(f"{number} Elm St." for number in (1, 2, 3, 4)),
        *("Oak Street 1", "Oak Street 2, Unit 5", "Oak Street 3"),
    ]


def test_house_number_is_extracted_for_nearly_all_streets(spark, small_dir):
    result_rows = address_standardize(spark, small_dir).collect()
    assert len(result_rows) == len(read_input_rows(small_dir, "raw_listings"))
    house_numbers = [row.house_number for row in result_rows if row.street]
    assert house_numbers.count(None) <= 0.001 * len(house_numbers)
