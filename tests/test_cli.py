import pytest
from pyspark.sql.types import LongType

from lauter import cli
from lauter.plans.stages import StageFailed
from lauter.sources.tables import open_silver_table
from tests.endpoints import URL, fake_endpoint, requested_urls
from tests.support import (
    assert_matches_reference,
    collect_multiset,
    get_parquet_mtimes,
    create_dataframe,
)


@pytest.fixture
def offline(monkeypatch, folder):
    def make_fake_source(url, connections):
        return fake_endpoint(folder("log"), 2, 2, 1, url=url, connections=connections)

    monkeypatch.setattr(cli, "HttpSource", make_fake_source)


@pytest.mark.usefixtures("offline")
def test_pipeline_stages_run_individually(spark, folder, capsys):
    bronze_dir = folder("bronze")
    silver_dir = folder("silver")
    gold_dir = folder("gold")
    cli.main(
        [
            "ingest",
            URL,
            bronze_dir,
            "--first-page",
            "2",
            "--last-page",
            "3",
            "--per-page",
            "2",
        ]
    )
    cli.main(["silver", capsys.readouterr().out.strip(), silver_dir])
    cli.main(["compact", silver_dir])
    cli.main(["gold", silver_dir, gold_dir])
    cli.main(["reconcile", bronze_dir, silver_dir, gold_dir])
    assert requested_urls(folder("log")) == [
        f"{URL}?page={page}&per_page=2" for page in (2, 3)
    ]
    assert collect_multiset(spark.read.parquet(f"{gold_dir}/by_type")) == {
        ("bar", 3): 1
    }
    assert "by_type_location" in capsys.readouterr().out


@pytest.mark.usefixtures("offline")
def test_resume_is_noop_after_full_refresh(spark, folder, capsys):
    layer_dirs = [folder("bronze"), folder("silver"), folder("gold")]
    cli.main(["refresh", URL, *layer_dirs])
    cli.main(["resume", *layer_dirs])
    assert collect_multiset(spark.read.parquet(folder("gold/by_type"))) == {
        ("bar", 5): 1
    }
    assert capsys.readouterr().out.strip() == ""


def test_compaction_preserves_extra_columns(spark, folder):
    table = open_silver_table(spark, folder("silver"), n_copies=LongType())
    for n_copies in (1, 2):
        table.append(create_dataframe(spark, table.schema, [{"n_copies": n_copies}]))
    cli.main(["compact", table.path])
    assert len(get_parquet_mtimes(table.path)) == 1
    assert collect_multiset(table.read(), "n_copies") == {(1,): 1, (2,): 1}


@pytest.mark.usefixtures("spark")
def test_gold_fails_when_silver_table_is_missing(folder):
    with pytest.raises(StageFailed):
        cli.main(["gold", folder("silver"), folder("gold")])


def test_backfill_prints_processed_dates(folder, awkward_dir, capsys):
    cli.main(
        [
            "backfill",
            awkward_dir,
            folder("gold"),
            "--first=2025-05-03",
            "--last=2025-05-06",
        ]
    )
    assert capsys.readouterr().out.split() == ["2025-05-03", "2025-05-06"]


def test_named_query_output_matches_reference(spark, folder, awkward_dir):
    cli.main(["query", "gold_top_cities", awkward_dir, "--output", folder("out")])
    assert_matches_reference(
        spark.read.parquet(folder("out")), awkward_dir, "gold_top_cities"
    )
