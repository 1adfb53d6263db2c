"""Intermediate results stored in the cluster's shared checkpoint directory.

A result materialized here survives executor loss, truncates the lineage of iterative jobs, and
gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lauter.sources.folders import Folder


class ScratchFolder(Folder):
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")
        self.create()

    def discard(self) -> None:
        self.file_system.delete(self.hadoop_path(), True)

    def discard_at_exit(self) -> None:
        self.file_system.deleteOnExit(self.hadoop_path())


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lauter-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = ScratchFolder(spark, shared_root(spark), label)
    folder.discard_at_exit()
    # Use a subdirectory so that marker files stored next to a table are cleaned up too.
    subfolder = Folder(spark, f"{folder.path}/{label}")
    subfolder.create()
    return subfolder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table that is deleted when the application exits."""
    spark = df.sparkSession
    folder = ScratchFolder(spark, shared_root(spark), "rows")
    folder.discard_at_exit()
    return _round_trip_parquet(df, spark, folder.path)


@contextmanager
def materialized(
    df: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` for one ``with`` block, so that long-running streams do not leak files.

    If ``spark`` is given, the data is read back through that session and uses its settings.
    """
    spark = spark or df.sparkSession
    folder = ScratchFolder(spark, shared_root(spark), "rows")
    try:
        yield _round_trip_parquet(df, spark, folder.path)
    finally:
        folder.discard()


def _round_trip_parquet(
    df: DataFrame, spark: SparkSession, scratch_dir: str
) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/data")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/data")
