import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from lauter.plans.ingest.landing import archive_runs, ingest, ingest_feed
from lauter.plans.ingest.monitoring import endpoint_health_daily
from lauter.plans.ingest.paging import load_recorded_runs
from lauter.plans.ingest.repair import repair_gaps
from lauter.plans.stages import StageFailed
from lauter.sources import api
from lauter.sources.bronze import read_files, read_json, write_files
from tests.endpoints import URL, fake_endpoint, requested_urls
from tests.support import (
    at,
    collect_multiset,
    make_bronze_file_row,
    create_dataframe,
    write_tables,
)


def list_ingested_pages(bronze_dir):
    names = (file.name for file in Path(bronze_dir).glob("*.json"))
    return sorted(int(name.removeprefix("raw_page=").split("_")[0]) for name in names)


@pytest.mark.parametrize(
    ("pages", "paging", "expected"),
    [
        pytest.param(
            (2, 1, 2, 0), {}, [1, 2, 3], id="a short page does not stop the run"
        ),
        pytest.param((2, 0, 2), {}, [1], id="an empty page does"),
        pytest.param((2, 0, "error"), {}, [1], id="a failure past the end is ignored"),
        pytest.param(
            (2,) * 9, {"first_page": 3, "last_page": 4}, [3, 4], id="inclusive range"
        ),
    ],
)
def test_ingests_expected_pages(spark, folder, pages, paging, expected):
    output_glob = ingest_feed(
        spark, fake_endpoint(folder("log"), *pages), folder("bronze"), **paging
    )
    assert output_glob == f"{folder('bronze')}/*.json"
    assert list_ingested_pages(folder("bronze")) == expected


def test_empty_page_range_makes_no_requests(spark, folder):
    ingest_feed(spark, fake_endpoint(folder("log"), 2), folder("bronze"), first_page=51)
    assert requested_urls(folder("log")) == []
    assert read_json(spark, folder("bronze")).count() == 0


def test_batches_request_each_page_once_and_stop_after_end_of_feed(spark, folder):
    source = fake_endpoint(folder("log"), *[1] * 7, first_wave=2)
    ingest_feed(spark, source, folder("bronze"), per_page=1, last_page=2**31 - 1)
    assert list_ingested_pages(folder("bronze")) == list(range(1, 8))
    expected_urls = sorted(
        f"{URL}?page={page}&per_page=1" for page in range(1, 2 + 4 + 8 + 1)
    )
    assert requested_urls(folder("log")) == expected_urls


def test_page_failure_raises_after_writing_earlier_pages(spark, folder):
    with pytest.raises(StageFailed, match="page 2"):
        ingest_feed(
            spark, fake_endpoint(folder("log"), 2, "error", 2), folder("bronze")
        )
    assert list_ingested_pages(folder("bronze")) == [1]
    outcomes_df = spark.read.parquet(folder("bronze/_ingest/outcomes"))
    assert collect_multiset(outcomes_df, "outcome", "attempts", "stop_page") == {
        ("failed", 2, 2): 1
    }


def test_retry_recovers_from_transient_failure(spark, folder):
    ingest_feed(spark, fake_endpoint(folder("log"), 2, "flaky", 2), folder("bronze"))
    assert list_ingested_pages(folder("bronze")) == [1, 2, 3]


def test_preserves_all_fields_and_writes_separate_files_per_page_size(spark, folder):
    for per_page in (2, 2, 3):
        ingest_feed(
            spark, fake_endpoint(folder("log"), 1), folder("bronze"), per_page=per_page
        )
    (line,) = Path(folder("bronze/raw_page=1_items=2.json")).read_text().splitlines()
    assert json.loads(line) == [{"id": "1.0", "brewery_type": "Bar", "extra": [0]}]
    assert read_json(spark, folder("bronze")).count() == 2


def test_each_feed_uses_its_own_url_and_directory(spark, folder):
    runs_df = create_dataframe(
        spark, "fetch_runs", [(1, 7, at(1), 1, 5, 1), (2, 8, at(1), None, None, 1)]
    )
    ingest(
        runs_df,
        fake_endpoint(folder("log"), 1, url=URL + "?feed={feed_id}"),
        folder("bronze"),
    )
    expected_urls = [
        f"{URL}?feed=7&page=1&per_page=5",
        f"{URL}?feed=8&page=1&per_page=200",
    ]
    assert requested_urls(folder("log")) == expected_urls
    assert collect_multiset(read_files(spark, folder("bronze")), "feed_id") == {
        (7,): 1,
        (8,): 1,
    }


def test_ingest_is_idempotent(spark, folder, awkward_dir):
    snapshots = []
    for _ in range(2):
        ingest(*load_recorded_runs(spark, awkward_dir), folder("bronze"))
        snapshots.append(
            collect_multiset(read_files(spark, folder("bronze")).drop("modified_at"))
        )
    assert snapshots[0] and snapshots[0] == snapshots[1]


def test_archive_stores_each_page_once_per_run(spark, folder, awkward_dir):
    archive_runs(*load_recorded_runs(spark, awkward_dir), folder("archive"))
    pages_df = spark.read.parquet(folder("archive/pages"))
    assert set(collect_multiset(pages_df, "run_id", "page").values()) == {1}
    assert all(
        len(json.loads(row.content)) == row.n_records for row in pages_df.collect()
    )


def test_repair_only_fills_page_gaps(spark, folder):
    existing_files = [
        make_bronze_file_row(1, "[]"),
        make_bronze_file_row(3, "["),
        make_bronze_file_row(5, "[{}]"),
    ]
    write_files(
        create_dataframe(spark, "bronze_files", existing_files), folder("bronze")
    )
    runs_df = create_dataframe(spark, "fetch_runs", [(1, 1, at(1), 1, 2, 1)])
    responses = [
        (1, 1, page, 500 if page == 4 else 200, 1, "[{}, {}]") for page in range(1, 7)
    ]
    responses_df = create_dataframe(spark, "api_responses", responses)

    assert repair_gaps(runs_df, responses_df, folder("bronze")).count() == 2
    assert repair_gaps(runs_df, responses_df, folder("bronze")).count() == 0
    files = sorted(Path(folder("bronze/feed_id=1")).iterdir())
    assert [file.read_text() for file in files] == [
        "[]",
        "[{}, {}]",
        "[{}, {}]",
        "[{}]",
    ]


def test_response_body_must_be_single_json_array(spark, folder):
    # Synthetic response bodies, all but the last deliberately corrupted.
    bodies = [
        "[] upstream error [502]",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        '\n[{"id": "]["}] ',
    ]
    runs = [(run_id, 1, at(1), 1, 2, 1) for run_id in range(len(bodies))]
    responses = [(run_id, 1, 1, 200, 1, body) for run_id, body in enumerate(bodies)]
    data_dir = write_tables(folder("tables"), fetch_runs=runs, api_responses=responses)
    outcomes_df = archive_runs(*load_recorded_runs(spark, data_dir), folder("archive"))
    assert collect_multiset(outcomes_df, "attempts", "outcome") == {
        (2, "failed"): 4,
        (1, "capped"): 1,
    }
    assert endpoint_health_daily(spark, data_dir).first().n_bad_bodies == 4


class StubResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (StubResponse('["é"]'.encode("utf-8-sig")), (200, '["é"]')),
        (HTTPError(URL, 503, "busy", None, None), (503, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_maps_errors_to_statuses(monkeypatch, answer, expected):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (URL, 30)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    assert api.http_get(URL) == expected
