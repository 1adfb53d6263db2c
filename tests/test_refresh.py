from pathlib import Path

import pytest

from lauter.plans.gold.views import VIEWS, publish_gold, read_views
from lauter.plans.ingest import publication
from lauter.plans.ingest.landing import ingest, create_single_run
from lauter.plans.refresh import cleaned, medallion
from lauter.plans.refresh.medallion import NoSuccessfulRunError, refresh, resume
from lauter.plans.refresh.reconciliation import reconcile
from lauter.plans.silver.build import build_silver
from lauter.plans.stages import StageFailed
from lauter.sources.api import RecordedSource
from lauter.sources.bronze import read_json, write_files
from tests.endpoints import fake_endpoint
from tests.support import (
    at,
    collect_multiset,
    make_bronze_file_row,
    get_parquet_mtimes,
    create_dataframe,
    write_tables,
)


@pytest.fixture
def layers(folder):
    return folder("bronze"), folder("silver"), folder("gold")


def land(spark, bronze_dir, page, *brewery_types):
    records = [{"brewery_type": brewery_type} for brewery_type in brewery_types]
    write_files(
        create_dataframe(spark, "bronze_files", [make_bronze_file_row(page, records)]),
        bronze_dir,
    )


def by_type(spark, gold_dir):
    return dict(spark.read.parquet(f"{gold_dir}/by_type").collect())


@pytest.fixture
def published(spark, layers):
    land(spark, layers[0], 1, "bar", "bar")
    build_silver(spark, *layers[:2])
    publish_gold(spark, *layers[1:])


def test_failed_run_writes_to_bronze_but_is_not_published(spark, layers):
    runs_df = create_dataframe(
        spark, "fetch_runs", [(9, 1, at(1)), (2, 1, at(2)), (3, 2, at(1))]
    )
    responses = [
        (9, 1, 1, 200, 1, '[{"brewery_type": "published"}]'),
        (9, 1, 2, 200, 1, "[]"),
        (2, 1, 1, 200, 1, '[{"brewery_type": "after the last success"}]'),
        (3, 1, 1, 200, 1, '[{"brewery_type": "never succeeded"}]'),
    ]
    outcomes_df = refresh(
        runs_df,
        RecordedSource(create_dataframe(spark, "api_responses", responses)),
        *layers,
    )
    assert collect_multiset(outcomes_df, "outcome") == {
        ("complete",): 1,
        ("failed",): 2,
    }
    assert by_type(spark, layers[2]) == {"published": 1}
    bronze_types = collect_multiset(read_json(spark, layers[0]), "brewery_type")
    assert set(bronze_types) == {("after the last success",), ("never succeeded",)}


@pytest.mark.usefixtures("published")
def test_tables_are_unchanged_when_no_run_succeeds(spark, folder, layers):
    mtimes_before = get_parquet_mtimes(layers[1]), get_parquet_mtimes(layers[2])
    with pytest.raises(NoSuccessfulRunError):
        refresh(
            create_single_run(spark, 1, 2, 5),
            fake_endpoint(folder("log"), "error"),
            *layers,
        )
    with pytest.raises(NoSuccessfulRunError):
        resume(spark, *layers)
    assert (
        get_parquet_mtimes(layers[1]),
        get_parquet_mtimes(layers[2]),
    ) == mtimes_before


@pytest.mark.parametrize("failures", [1, 2])
def test_silver_retries_once_and_blocks_gold_if_retry_fails(
    spark, folder, layers, monkeypatch, failures
):
    errors = [OSError("disk full")] * failures
    original_replace_silver = medallion.replace_silver

    def flaky_replace_silver(*args):
        if errors:
            raise errors.pop()
        return original_replace_silver(*args)

    monkeypatch.setattr(medallion, "replace_silver", flaky_replace_silver)
    refresh_args = (
        create_single_run(spark, 1, 2, 5),
        fake_endpoint(folder("log"), 2, 1),
        *layers,
    )
    if failures == 1:
        refresh(*refresh_args)
        assert by_type(spark, layers[2]) == {"bar": 3}
    else:
        with pytest.raises(StageFailed, match="disk full"):
            refresh(*refresh_args)
        assert not Path(layers[2]).exists()


@pytest.mark.usefixtures("published")
@pytest.mark.parametrize(
    ("unfinished", "rewritten"),
    [("gold/by_location", ["by_location"]), ("silver", ["silver", *VIEWS])],
)
def test_resume_rebuilds_only_incomplete_and_downstream_tables(
    spark, folder, layers, unfinished, rewritten
):
    views_before = collect_multiset(read_views(spark, layers[2]))
    Path(folder(unfinished), "_SUCCESS").unlink()
    assert resume(spark, *layers) == rewritten
    assert resume(spark, *layers) == []
    assert collect_multiset(read_views(spark, layers[2])) == views_before


@pytest.mark.usefixtures("published")
def test_stale_gold_views_are_detected_and_rebuilt(spark, layers):
    land(spark, layers[0], 2, "micro")
    build_silver(spark, *layers[:2])
    publish_gold(spark, *layers[1:], views=["by_type"])
    with pytest.raises(StageFailed, match="by_location"):
        reconcile(spark, *layers)

    silver_mtimes = get_parquet_mtimes(layers[1])
    assert resume(spark, *layers) == ["by_location", "by_type_location"]
    assert get_parquet_mtimes(layers[1]) == silver_mtimes
    assert collect_multiset(reconcile(spark, *layers), "n_records") == {(3,): 5}


@pytest.mark.usefixtures("published")
def test_resume_rebuilds_stale_silver_after_new_ingest(spark, layers):
    responses = [(1, 1, 2, 200, 1, '[{"brewery_type": "micro"}]')]
    source = RecordedSource(create_dataframe(spark, "api_responses", responses))
    ingest(
        create_dataframe(spark, "fetch_runs", [(1, 1, at(1), 2, 2, 2)]),
        source,
        layers[0],
    )
    assert resume(spark, *layers) == ["silver", *VIEWS]
    assert resume(spark, *layers) == []
    assert by_type(spark, layers[2]) == {"bar": 2, "micro": 1}


def make_daily_feed_runs(spark, day, **pages_by_feed):
    """Build one run per feed with one page per brewery type. A run fails unless its list ends with None."""
    runs, responses = [], []
    for feed_name, brewery_types in pages_by_feed.items():
        run_id = 100 * day + ord(feed_name)
        runs.append((run_id, ord(feed_name), at(day), 1, 2, 9))
        bodies = (
            f'[{{"brewery_type": "{brewery_type}"}}]' if brewery_type else "[]"
            for brewery_type in brewery_types
        )
        responses += [
            (run_id, 1, page, 200, 1, body) for page, body in enumerate(bodies, start=1)
        ]
    return create_dataframe(spark, "fetch_runs", runs), RecordedSource(
        create_dataframe(spark, "api_responses", responses)
    )


def test_feed_retains_published_data_until_next_successful_run(spark, layers):
    def refresh_and_get_types(day, **pages_by_feed):
        refresh(*make_daily_feed_runs(spark, day, **pages_by_feed), *layers, attempts=1)
        return set(by_type(spark, layers[2]))

    assert refresh_and_get_types(1, a=["a1", None], b=["b1", None]) == {"a1", "b1"}
    assert refresh_and_get_types(2, a=["a2", None], b=["b2", "b2 more"], c=["c2"]) == {
        "a2",
        "b1",
    }
    assert refresh_and_get_types(3, b=["b3"]) == {"a2", "b1"}
    reconcile(spark, *layers)
    assert refresh_and_get_types(4, b=["b4", None]) == {"a2", "b4", "b2 more"}


@pytest.mark.parametrize(
    ("module", "step"),
    [
        (publication, "write_files"),
        (medallion, "replace_silver"),
        (medallion, "publish_gold"),
    ],
)
def test_resume_never_publishes_failed_run(spark, layers, monkeypatch, module, step):
    def fail_stage(*_, **__):
        raise StageFailed("stopped")

    successful_run_df, successful_source = make_daily_feed_runs(
        spark, 1, a=["good", None]
    )
    failed_run_df, failed_source = make_daily_feed_runs(spark, 2, a=["x", "y"])
    combined_inputs = successful_run_df.union(failed_run_df), RecordedSource(
        successful_source.recorded.union(failed_source.recorded)
    )
    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(module, step, fail_stage)
        refresh(*combined_inputs, *layers, attempts=1)
    resume(spark, *layers)
    assert by_type(spark, layers[2]) == {"good": 1}
    assert set(collect_multiset(read_json(spark, layers[0]), "brewery_type")) == {
        ("x",),
        ("y",),
    }
    if step == "publish_gold":
        refresh(*combined_inputs, *layers, attempts=1)
        assert by_type(spark, layers[2]) == {"good": 1}


def test_each_scheduled_date_receives_only_its_own_responses(
    spark, tmp_path, monkeypatch
):
    run_ids_per_call = []
    original_responses = RecordedSource.responses

    def spy_responses(source, runs, attempt):
        responses_df = original_responses(source, runs, attempt)
        run_ids_per_call.append(collect_multiset(responses_df, "run_id"))
        return responses_df

    monkeypatch.setattr(RecordedSource, "responses", spy_responses)
    data_dir = write_tables(
        tmp_path,
        fetch_runs=[(1, 1, at(1, 23.9), 1, 2, 1), (2, 2, at(2), 1, 2, 1)],
        api_responses=[
            (run_id, 1, 1, 200, 1, '[{"brewery_type": "bar"}]') for run_id in (1, 2)
        ],
    )
    views_df = medallion.medallion_daily_schedule(spark, data_dir).filter(
        "view_name = 'by_type'"
    )
    assert collect_multiset(views_df, "run_date", "count") == {
        (at(1).date(), 1): 1,
        (at(2).date(), 2): 1,
    }
    assert run_ids_per_call == [{(1,): 1}, {(2,): 1}]


def test_only_changed_pages_are_reparsed(spark, layers, monkeypatch):
    files_read_per_call = []
    original_read_listed = publication.read_listed

    def spy_read_listed(listing):
        files_read_per_call.append(listing.files.count())
        return original_read_listed(listing)

    def get_cleaned_types():
        records_df = cleaned.cleaned_records(publication.Publication(spark, layers[0]))
        return sorted(row.brewery_type for row in records_df.collect())

    monkeypatch.setattr(publication, "read_listed", spy_read_listed)
    ingest(
        *make_daily_feed_runs(spark, 1, a=["kept", "old", "lost", None]),
        layers[0],
        attempts=1,
    )
    assert get_cleaned_types() == ["kept", "lost", "old"]
    _, modified_file, deleted_file = sorted(Path(layers[0]).glob("feed_id=*/*.json"))
    modified_file.write_text(modified_file.read_text().replace("old", "NEW"))
    deleted_file.unlink()
    assert get_cleaned_types() == get_cleaned_types() == ["kept", "new"]
    monkeypatch.setattr(cleaned, "RULES_VERSION", cleaned.RULES_VERSION + 1)
    assert get_cleaned_types() == ["kept", "new"]
    assert files_read_per_call == [3, 1, 0, 2]
