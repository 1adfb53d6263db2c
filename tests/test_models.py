"""Test model quality on held-out rows and check that those rows never leak into training."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lauter.functions.cleaning import clean
from lauter.plans.models import listing_type
from lauter.plans.models.anomalies import anomaly_scores, listing_anomaly_scores
from lauter.plans.models.duplicate_pairs import predict_duplicate_pairs, score_pairs
from lauter.plans.models.holdout import is_held_out
from lauter.plans.models.listing_type import predict_brewery_type, predict_types
from lauter.plans.models.missing_location import (
    predict_locations,
    predict_missing_state,
)
from lauter.sources.inputs import read_input
from tests.support import (
    collect_multiset,
    create_dataframe,
    read_input_rows,
    sum_plan_metric,
    spy_on_materialize,
)


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def assert_one_row_per_id(rows, data_dir):
    ids = {row["id"] for row in read_input_rows(data_dir, "raw_listings")} - {None}
    assert Counter(row.id for row in rows) == Counter(ids)
    assert all(
        row.held_out == (sha256(row.id.encode()).hexdigest()[0] in "0123")
        for row in rows
    )


def overwrite_held_out_values(raw_df, column, value):
    return raw_df.withColumn(
        column, F.when(is_held_out("id"), value).otherwise(F.col(column))
    )


def test_type_predictions_beat_majority_class_baseline(spark, small_dir):
    rows = predict_brewery_type(spark, small_dir).collect()
    assert_one_row_per_id(rows, small_dir)
    train_label_counts = Counter(
        row.label for row in rows if row.label and not row.held_out
    )
    assert all(
        row.predicted_type in train_label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    held_out_rows = [row for row in rows if row.label and row.held_out]
    baseline_accuracy = share(
        row.label == train_label_counts.most_common(1)[0][0] for row in held_out_rows
    )
    assert (
        share(row.label == row.predicted_type for row in held_out_rows)
        > baseline_accuracy + 0.25
    )


def test_held_out_types_do_not_leak_into_predictions(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "raw_listings")
    predictions = [
        collect_multiset(predict_types(df), "id", "predicted_type", "confidence")
        for df in (raw_df, overwrite_held_out_values(raw_df, "brewery_type", "leaked"))
    ]
    assert predictions[0] == predictions[1]


def test_type_model_learns_high_cardinality_labels_and_rare_tokens(spark):
    rows = [
        {
            "id": f"{label_index}.{n}",
            "name": f"Sign{label_index}",
            "brewery_type": f"type{label_index}",
        }
        for label_index in range(300)
        for n in range(2)
    ]
    # Put the name and the label in separate rows with the same id.
    rows = [
        row | {null_column: None}
        for row in rows
        for null_column in ("name", "brewery_type")
    ]
    predictions = predict_types(create_dataframe(spark, "raw_listings", rows)).collect()
    train_labels = {row.label for row in predictions if not row.held_out}
    assert len(train_labels) > 250
    assert all(
        row.predicted_type == row.label
        for row in predictions
        if row.label in train_labels
    )


def test_listings_are_not_shuffled_once_per_label(spark, monkeypatch):
    n_listings, n_labels = 2000, 50
    rows = [
        {"id": str(n), "name": "Old Mill", "brewery_type": f"type{n % n_labels}"}
        for n in range(n_listings)
    ]
    materialized_dfs = spy_on_materialize(monkeypatch, listing_type)
    predictions_df = predict_types(create_dataframe(spark, "raw_listings", rows))
    n_shuffled = sum(
        sum_plan_metric(df, "shuffleRecordsWritten")
        for df in [*materialized_dfs, predictions_df]
    )
    assert 0 < n_shuffled < n_listings * n_labels / 2


def test_type_predictions_are_independent_of_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    raw_df = read_input(spark, awkward_dir, "raw_listings")
    expected = collect_multiset(predict_types(raw_df))
    monkeypatch.setattr(listing_type, "BROADCAST_WEIGHTS", 20)
    assert collect_multiset(predict_types(raw_df)) == expected


@pytest.mark.parametrize(
    ("kind", "expected"), [(" ", (None, None)), (" BAR", ("bar", 1.0))]
)
def test_type_model_handles_minimal_training_data(spark, kind, expected):
    raw_df = create_dataframe(
        spark, "raw_listings", [{"id": "a", "brewery_type": kind}, {"id": "b"}]
    )
    assert collect_multiset(predict_types(raw_df), "predicted_type", "confidence") == {
        expected: 2
    }


def test_location_predictions_exceed_accuracy_threshold(spark, small_dir):
    rows = predict_missing_state(spark, small_dir).collect()
    assert_one_row_per_id(rows, small_dir)
    train_locations = {
        (row.country, row.state) for row in rows if row.state and not row.held_out
    }
    assert {row[-2:] for row in rows} <= train_locations
    held_out_rows = [row for row in rows if row.state and row.held_out]
    assert share((row.country, row.state) == row[-2:] for row in held_out_rows) > 0.95


def test_held_out_locations_do_not_leak_into_predictions(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "raw_listings")
    predictions = [
        collect_multiset(
            predict_locations(clean(df)), "id", "predicted_country", "predicted_state"
        )
        for df in (raw_df, overwrite_held_out_values(raw_df, "state", "leaked"))
    ]
    assert predictions[0] == predictions[1]


def test_listing_without_features_falls_back_to_most_common_location(spark):
    rows = [{"id": "a", "country": "X", "state_province": "S"}, {"id": "b"}]
    predictions_df = predict_locations(
        clean(create_dataframe(spark, "raw_listings", rows))
    )
    assert collect_multiset(predictions_df, "predicted_country", "predicted_state") == {
        ("x", "s"): 2
    }


def test_location_features_use_all_rows_with_same_id(spark):
    rows = [
        {"id": listing_id, "country": "X", "state": "usual"}
        for listing_id in ("a", "e")
    ]
    rows += [{"id": "g", "country": "X", "state": "rare", "postal_code": "12345"}]
    rows += [{"id": "g", "city": "Bend"}, {"id": "b", "city": "Bend"}]
    predictions_df = predict_locations(
        clean(create_dataframe(spark, "raw_listings", rows))
    )
    assert predictions_df.filter("id = 'b'").first().predicted_state == "rare"


def test_duplicate_pair_predictions_exceed_f1_threshold(spark, small_dir):
    rows = predict_duplicate_pairs(spark, small_dir).collect()
    pair_labels = [
        (row["pair_id"], row["is_match"])
        for row in read_input_rows(small_dir, "review_pairs")
    ]
    assert Counter(row[:2] for row in rows) == Counter(pair_labels)
    assert all(
        0 <= row.score <= 1 and row.predicted_match == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (row.is_match, row.predicted_match) for row in rows if row.pair_id % 4 == 0
    )
    true_positives = confusion_matrix[True, True]
    errors = confusion_matrix[True, False] + confusion_matrix[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) > 0.9


def test_pair_scores_are_symmetric_and_ignore_held_out_labels(spark, awkward_dir):
    raw_df, pairs_df = (
        read_input(spark, awkward_dir, name)
        for name in ("raw_listings", "review_pairs")
    )
    altered_label = F.when(F.col("pair_id") % 4 == 0, True).otherwise(F.col("is_match"))
    altered_df = pairs_df.withColumns(
        {"id_a": F.col("id_b"), "id_b": F.col("id_a"), "is_match": altered_label}
    )
    original_scores, altered_scores = (
        {row.pair_id: row.score for row in score_pairs(df, raw_df).collect()}
        for df in (pairs_df, altered_df)
    )
    assert original_scores == pytest.approx(altered_scores, abs=1e-9)


@pytest.mark.parametrize(
    ("verdict", "expected"), [(None, False), (False, False), (True, True)]
)
def test_score_pairs_handles_single_class_or_unlabeled_data(spark, verdict, expected):
    pairs_df = create_dataframe(
        spark, "review_pairs", [(1, "a", "b", verdict), (4, "a", "c", None)]
    )
    scored_df = score_pairs(pairs_df, create_dataframe(spark, "raw_listings", []))
    assert collect_multiset(scored_df, "predicted_match") == {(expected,): 2}


def test_anomalous_records_rank_first_with_expected_reasons(spark):
    normal_row = {
        "name": "Elm Ales",
        "country": "X",
        "phone": "555-0101",
        "postal_code": "01234",
    }
    # Synthetic anomalies. The postal code is normal in country Y but anomalous in country X.
    anomalies = {
        "name": {"name": "BrÃ¼nn Ales"},
        "phone": {"phone": "000-0000"},
        "postal_code": {"postal_code": "K1 2B"},
        "coordinates": {"latitude": 0.0, "longitude": 0.0},
    }
    rows = [normal_row] * 2000 + [
        normal_row | {"country": "Y", "postal_code": "K1 2B"}
    ] * 50
    rows += [
        normal_row | fields | {"id": reason} for reason, fields in anomalies.items()
    ]
    scored_rows = anomaly_scores(
        create_dataframe(spark, "raw_listings", rows)
    ).collect()

    assert len(scored_rows) == len(rows)
    # Country Y's postal code is not rare there, but is still the top contributor to its scores.
    default_reasons = {"x": "", "y": "postal_code"}
    assert all(
        row.reasons == (row.id or default_reasons[row.country]) for row in scored_rows
    )
    assert all(
        (row.country_rank <= 4) == bool(row.id)
        for row in scored_rows
        if row.country == "x"
    )


def test_top_contributing_feature_is_reported_even_if_not_rare(spark):
    scored_df = anomaly_scores(
        create_dataframe(spark, "raw_listings", [{"name": "Elm Ales"}] * 9 + [{}])
    )
    assert collect_multiset(scored_df, "name", "reasons") == {
        ("Elm Ales", ""): 9,
        (None, "name"): 1,
    }


def test_anomalies_are_ranked_by_score_within_country(spark, awkward_dir):
    rows = listing_anomaly_scores(spark, awkward_dir).collect()
    assert len(rows) == len(read_input_rows(awkward_dir, "raw_listings"))
    for row in rows:
        higher_scoring_rows = [
            other
            for other in rows
            if other.country == row.country and other.score > row.score
        ]
        assert row.country_rank == len(higher_scoring_rows) + 1
