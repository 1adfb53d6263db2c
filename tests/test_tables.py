from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lauter.operators.ranking import latest_per_group
from lauter.plans.silver.compaction import compact, partition_file_stats
from lauter.session import settings
from lauter.sources.scratch import materialize, materialized, shared_root
from lauter.sources.tables import Table, IncompleteTableError
from tests.support import collect_multiset, get_parquet_mtimes, create_dataframe

SCHEMA = "id string, n int, country string, state string"
ROWS = [
    ("a", 1, "x", "s"),
    ("b", 1, "x", "S"),
    ("c", 1, "o'ü", None),
    ("d", 1, None, "007"),
]


@pytest.fixture
def table(spark, folder):
    empty_table = Table(spark, folder("table"), SCHEMA, ["country", "state"])
    return empty_table.replace(create_dataframe(spark, SCHEMA, ROWS), mark="first")


def test_partition_values_round_trip(table):
    assert set(collect_multiset(table.read())) == set(ROWS)
    assert table.mark == "first"


def test_replace_removes_stale_partition_directories(spark, table):
    version = table.version
    table.replace(create_dataframe(spark, SCHEMA, ROWS[:1]))
    assert [path.name for path in Path(table.path).glob("country=*/*")] == ["state=s"]
    assert table.version != version


def test_empty_table_is_readable(spark, table):
    assert table.replace(create_dataframe(spark, SCHEMA, [])).read().collect() == []


def test_read_and_upsert_raise_without_success_marker(spark, table):
    (Path(table.path) / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError):
        table.upsert(create_dataframe(spark, SCHEMA, ROWS), ["id"])


def test_failed_overwrite_leaves_table_incomplete_until_replaced(spark, table):
    with pytest.raises(Py4JJavaError):
        table.replace(
            create_dataframe(
                spark, SCHEMA, [("a", 1, "x", "too long for a folder" * 20)]
            )
        )
    with pytest.raises(IncompleteTableError):
        table.upsert(create_dataframe(spark, SCHEMA, ROWS[:1]), ["id"])
    with pytest.raises(IncompleteTableError):
        compact(table)
    assert table.replace(
        create_dataframe(spark, SCHEMA, ROWS)
    ).prepare().read().count() == len(ROWS)


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    mtimes_before = get_parquet_mtimes(table.path)
    moved_rows = [("c", 2, "y", "t"), ("d", 2, "y", "t")]
    table.upsert(create_dataframe(spark, SCHEMA, moved_rows), ["id"])
    assert set(collect_multiset(spark.read.parquet(table.path))) == {
        *ROWS[:2],
        *moved_rows,
    }
    unaffected_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if path.startswith("country=x/")
    }
    assert get_parquet_mtimes(table.path).items() > unaffected_mtimes.items()
    assert len(list(Path(table.path).glob("country=*/state=*"))) == 3


def test_noop_merge_does_not_rewrite_data_files(spark, table):
    mtimes_before = get_parquet_mtimes(table.path)
    stale_df = create_dataframe(spark, SCHEMA, [ROWS[0], ("b", 0, "y", "t")])
    table.merge(
        stale_df, ["id"], lambda df: latest_per_group(df, ["id"], ["n"]), mark="second"
    )
    assert (get_parquet_mtimes(table.path), table.mark) == (mtimes_before, "second")


@pytest.mark.parametrize("step", ["_write", "_overwrite_with_nothing", "_leave_note"])
def test_prepare_completes_interrupted_upsert(spark, table, monkeypatch, step):
    def simulate_failure(*_):
        if step == "_write":
            # Worst case: the partition's old file is deleted but its replacement is not yet written.
            next(Path(table.path).glob("country=x/state=s/*.parquet")).unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, step, simulate_failure)
        table.upsert(
            create_dataframe(spark, SCHEMA, [("b", 2, "x", "s")]), ["id"], mark="second"
        )
    assert not table.is_finished()

    table.prepare()
    assert collect_multiset(table.read()) == dict.fromkeys(
        [ROWS[0], ("b", 2, "x", "s"), *ROWS[2:]], 1
    )
    assert table.mark == "second"


def test_mark_survives_interrupted_metadata_write(table):
    table.folder.file_system.create(
        table.folder.hadoop_path("_note.json"), True
    ).close()
    assert table.mark == "first"


def test_failed_validation_leaves_table_unchanged(table):
    def failing_check(_staged):
        raise ValueError("wrong count")

    mtimes_before = get_parquet_mtimes(table.path)
    existing_df = table.read()
    with pytest.raises(ValueError):
        table.rewrite_partitions(
            table.partitions_of(existing_df), existing_df.limit(1), check=failing_check
        )
    assert table.is_finished()
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_only_skewed_partition_is_split_into_multiple_files(spark, folder):
    skewed_df = spark.range(60_000, numPartitions=32).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.when(F.col("id") % 100 > 0, "hot").otherwise("cold").alias("key"),
    )
    table = Table(
        spark, folder("table"), skewed_df.schema, ["key"], file_bytes=2**18
    ).replace(skewed_df)
    file_counts = {
        row.key: row.n_files for row in partition_file_stats(table).collect()
    }
    assert file_counts["hot"] >= 6
    assert file_counts["cold"] == 1


def test_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_materialize_writes_to_checkpoint_directory(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in file_path


def test_materialized_cleans_up_only_its_own_directory(spark):
    source_df = materialize(spark.range(3))
    with materialized(source_df) as temp_df:
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert temp_file.exists()
    assert not temp_file.exists()
    assert source_df.count() == 3


def test_shared_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
