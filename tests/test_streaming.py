"""Test state between micro-batches. Final results are compared with SQL in ``test_queries``."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lauter.plans.gold.views import publish_gold, read_views
from lauter.plans.silver.compaction import compact
from lauter.sources.bronze import stream_files, write_files
from lauter.sources.inputs import SCHEMAS, read_input
from lauter.streaming import silver
from lauter.streaming.counts import DailyCounter, keep_views_current
from lauter.streaming.pages import PageCommitter
from lauter.streaming.presence import PresenceTracker
from lauter.streaming.running import replay, start
from tests.support import (
    at,
    collect_multiset,
    make_bronze_file_row,
    get_parquet_mtimes,
    make_daily_listing,
    create_dataframe,
)


@pytest.fixture
def deliver(spark, folder):
    """Return a function that sends rows to a job as one micro-batch, then replays that batch.

    Deleting the batch's commit file simulates a crash just after the job writes to its sink.
    """

    def run_batch_twice(job, table_name, rows):
        create_dataframe(spark, table_name, rows).write.mode("append").parquet(
            folder("inbox")
        )
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            folder("inbox")
        )
        start(spark, job(stream_df), folder("progress")).awaitTermination()
        commits_dir = Path(folder("progress/commits"))
        last_batch_id = max(commits_dir.glob("[0-9]*")).name
        for file in [
            commits_dir / last_batch_id,
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()
        restarted_query = start(spark, job(stream_df), folder("progress"))
        restarted_query.awaitTermination()
        assert restarted_query.lastProgress.batchId == int(last_batch_id)

    return run_batch_twice


def test_replay_delivers_each_row_exactly_once_across_batches(spark, awkward_dir):
    pairs_df = read_input(spark, awkward_dir, "review_pairs")
    batches = []
    start_batch_ids = []

    def build_writer(stream_df):
        start_batch_ids.append(len(batches))
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_multiset(batch_df))
        )

    replay(pairs_df, build_writer)
    assert (start_batch_ids, len(batches)) == ([0, 2], 3)
    assert batches[0] + batches[1] + batches[2] == collect_multiset(pairs_df)


def test_out_of_order_pages_are_buffered_until_contiguous(spark, folder, deliver):
    committer = PageCommitter(
        create_dataframe(spark, "fetch_runs", [(1, 1, at(1))]), folder("pages")
    )

    def process_batch(*pages, status=200):
        deliver(
            committer.writer,
            "api_responses",
            [(1, 1, page, status, 5, "[{}]") for page in pages],
        )
        return sorted(row.page for row in committer.pages.read().collect())

    assert process_batch(3, 2, 5) == []
    assert collect_multiset(committer.progress()) == {(1, 1, None, 0): 1}
    assert process_batch(4, status=500) == []
    assert process_batch(1, 1, 2) == [1, 2, 3]
    assert process_batch(3, 6) == [1, 2, 3]
    assert collect_multiset(committer.progress()) == {(1, 1, 3, 3): 1}


def test_batch_writes_state_only_for_affected_attempts(spark, folder, deliver):
    runs_df = create_dataframe(
        spark, "fetch_runs", [(run_id, 1, at(1)) for run_id in range(5)]
    )
    committer = PageCommitter(runs_df, folder("pages"))
    deliver(
        committer.writer, "api_responses", [(n, 1, 2, 200, 5, "[{}]") for n in range(5)]
    )
    mtimes_before = get_parquet_mtimes(folder("pages"))
    deliver(committer.writer, "api_responses", [(3, 1, 1, 200, 5, "[{}]")])
    assert get_parquet_mtimes(folder("pages")).items() > mtimes_before.items()
    tables = committer.pages, committer.held, committer.breaks
    written_run_ids = [
        collect_multiset(table.read().filter("batch = 1"), "run_id") for table in tables
    ]
    assert written_run_ids == [{(3,): 2}, {}, {(3,): 1}]


def test_bronze_files_are_appended_to_silver_exactly_once(spark, folder):
    pages = [
        make_bronze_file_row(1, [{"id": "a", "country": "X."}]),
        make_bronze_file_row(2, "[", feed_id=2),
    ]
    for batch_pages in (pages[:1], pages, []):
        write_files(
            create_dataframe(spark, "bronze_files", batch_pages), folder("bronze")
        )
        writer = silver.append_to_silver(
            stream_files(spark, folder("bronze")), folder("silver")
        )
        start(spark, writer, folder("progress")).awaitTermination()

    silver_df = silver.appended_silver_table(spark, folder("silver")).read()
    assert collect_multiset(silver_df, "feed_id", "file_name", "id", "country") == {
        (1, "raw_page=1_items=2.json", "a", "x"): 1,
        (2, "raw_page=2_items=2.json", None, None): 1,
    }
    publish_gold(spark, folder("silver"), folder("gold"))
    assert collect_multiset(spark.read.parquet(folder("gold/by_type"))) == {
        (None, 2): 1
    }
    with pytest.raises(ValueError, match="Only the stream"):
        compact(silver.appended_silver_table(spark, folder("silver")))


def test_gold_views_are_updated_after_each_batch(spark, folder, deliver):
    for total in (2, 4):
        deliver(
            lambda stream_df: keep_views_current(stream_df, folder("gold")),
            "raw_listings",
            [{}, {}],
        )
        assert collect_multiset(read_views(spark, folder("gold")), "count") == {
            (total,): 3
        }


def test_upsert_ignores_late_arriving_older_versions(spark, folder, deliver):
    def process_batch(*rows):
        deliver(
            lambda stream_df: silver.keep_current(stream_df, folder("silver")),
            "daily_listings",
            rows,
        )
        return get_parquet_mtimes(folder("silver"))

    mtimes_before = process_batch(
        make_daily_listing(5, "a", at(2), state="Old"),
        make_daily_listing(6, None, at(2)),
    )
    assert (
        process_batch(
            make_daily_listing(9, "a", at(1), state="Older"),
            make_daily_listing(4, "a", at(2)),
        )
        == mtimes_before
    )
    (updated_path,) = process_batch(make_daily_listing(1, "a", at(3), state="New"))
    assert "state=new" in updated_path


def test_late_arriving_earlier_record_updates_new_listing(spark, folder, deliver):
    known_listings_df = create_dataframe(spark, "raw_listings", [{"id": "known"}, {}])

    def process_batch(*rows):
        deliver(
            lambda stream_df: silver.announce_new(
                stream_df, known_listings_df, folder("new")
            ),
            "daily_listings",
            rows,
        )
        return collect_multiset(
            silver.new_listings_table(spark, folder("new")).read(), "id", "name"
        )

    assert process_batch(
        make_daily_listing(1, "known", at(2)),
        make_daily_listing(2, "a", at(2), name="B"),
    ) == {("a", "B"): 1}
    assert process_batch(
        make_daily_listing(3, "a", at(1), name="A"), make_daily_listing(4, "a", at(3))
    ) == {("a", "A"): 1}


def test_redelivered_record_is_deduplicated_in_counts_and_late_table(
    spark, folder, deliver
):
    counter = DailyCounter(spark, folder("counts"))
    late_record = make_daily_listing(1, "a", at(1, 23), arrived_at=at(2, 1))
    deliver(
        counter.writer,
        "daily_listings",
        [late_record, make_daily_listing(2, "a", at(30))],
    )
    deliver(
        counter.writer,
        "daily_listings",
        [late_record, make_daily_listing(3, None, at(1))],
    )
    counts = collect_multiset(
        counter.counts(), F.day("fetch_date"), "n_on_time", "n_late", "max_delay_ms"
    )
    assert counts == {(1, 1, 1, 7_200_000): 1, (30, 1, 0, 0): 1}
    assert collect_multiset(counter.late.read(), "record_id") == {(1,): 1}


def test_late_record_merges_two_sessions(spark, folder, deliver):
    tracker = PresenceTracker(spark, folder("spells"))

    def process_batch(*rows):
        deliver(tracker.writer, "daily_listings", rows)
        return sorted(
            collect_multiset(tracker.spells(), "n_records", "ended").elements()
        )

    first_record = make_daily_listing(1, "a", at(1))
    assert process_batch(first_record, make_daily_listing(2, "a", at(1, 72))) == [
        (1, False),
        (1, True),
    ]
    assert process_batch(first_record, make_daily_listing(3, "a", at(1, 36))) == [
        (3, False)
    ]
    assert process_batch(make_daily_listing(4, None, at(1, 108.001))) == [(3, True)]
