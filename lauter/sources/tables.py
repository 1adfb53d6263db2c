"""Path-based Parquet tables with restart-safe overwrites and updates.

Tables use Spark's standard ``key=value`` partition layout, so ``spark.read.parquet(path)`` can read
them. Existing rows are only removed through Spark's own table or partition overwrite. Concurrent
writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lauter.operators.joins import null_safe_join
from lauter.schema import LOCATION_KEY, SILVER_COLUMNS, schema_of
from lauter.session import limit_listing_parallelism, settings
from lauter.sources.folders import Folder
from lauter.sources.scratch import ScratchFolder, materialized

TARGET_FILE_BYTES = 128 * 2**20

# Adaptive execution sizes tasks by shuffle bytes, which are about twice the Parquet bytes.
_SHUFFLE_BYTES_PER_FILE_BYTE = 2

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_PER_TASK = 16

_SUCCESS = "_SUCCESS"
_STREAM_LOG = "_spark_metadata"
_UPDATES = "_updates"

# The version and commit metadata are stored twice, so an interrupted write leaves one copy intact.
_METADATA_FILES = ("_note.json", "_note_copy.json")

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = str | int | dict | None


class IncompleteTableError(RuntimeError):
    """The table is missing, or its last write did not complete."""


def target_file_size(
    spark: SparkSession, file_bytes: int = TARGET_FILE_BYTES, partitioned: bool = True
) -> AbstractContextManager[None]:
    """Temporarily configure rebalanced writes to target output files of ``file_bytes``."""
    task_bytes = file_bytes * _SHUFFLE_BYTES_PER_FILE_BYTE
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    if partitioned:
        # Each partition needs its own file anyway, so coalescing would only reduce parallelism.
        conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = 1024
    return settings(spark, conf)


def as_shuffled(rows: DataFrame) -> DataFrame:
    """No-op layout for rows already distributed and sized by an upstream shuffle or scan."""
    return rows


class Table:
    """A Parquet table with a fixed schema.

    Every write assigns a new ``version`` and can record a ``mark``: a small piece of commit
    metadata, such as the last merged date, that becomes visible with the rows it describes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_bytes: int = TARGET_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.file_bytes = file_bytes
        parent, _, name = self.folder.uri.rpartition("/")
        self._parent = Folder(spark, parent)
        self._replacing = f"_replacing_{name}.json"

    @property
    def version(self) -> str | None:
        return self._note().get("version")

    @property
    def mark(self) -> CommitMetadata:
        return self._note().get("mark")

    def is_finished(self) -> bool:
        committed = self.folder.has(_SUCCESS) or self.folder.has(_STREAM_LOG)
        return committed and not self._open_updates()

    def read(self) -> DataFrame:
        """Read with the declared schema, which keeps partition types and supports empty tables."""
        if not self.is_finished():
            raise IncompleteTableError(f"{self.path} is missing or only partly written")
        return self._scan(self.path).select(self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        mark: CommitMetadata = None,
        layout: Transform | None = None,
    ) -> Self:
        """Overwrite the whole table, dropping any partitions that are not in ``rows``.

        The overwrite clears the directory first. If it then fails, a marker file in the parent
        directory distinguishes the lost table from an empty one.
        """
        self._parent.write_note(self._replacing, {"begun": True})
        self._write(rows, "overwrite", "static", layout)
        self._leave_note(mark)
        self._parent.write_note(self._replacing, {})
        return self

    def append(self, rows: DataFrame, layout: Transform | None = None) -> Self:
        """Append rows as new files. Unlike the other writes, this is not idempotent."""
        self.prepare()._write(rows, "append", "static", layout)
        self._leave_note(self.mark)
        return self

    def prepare(self) -> Self:
        """Prepare for an update: create the table if missing, or finish an interrupted update."""
        if self.folder.has(_STREAM_LOG):
            raise ValueError(
                f"Only the stream that keeps the log of {self.path} may change it"
            )
        if not self.folder.has(_SUCCESS):
            if self.folder.names() or self._parent.read_note(self._replacing):
                raise IncompleteTableError(
                    f"{self.path} was only partly written and must be replaced"
                )
            self.folder.write_note(_SUCCESS, {})
        for update_name, plan in self._open_updates():
            self._apply(update_name, plan)
        return self

    def put_partitions(
        self,
        rows: DataFrame,
        mark: CommitMetadata = None,
        layout: Transform | None = None,
    ) -> Self:
        """Dynamically overwrite the partitions in ``rows``, which must be recomputable on restart."""
        self.prepare()._write(rows, "overwrite", "dynamic", layout)
        self._leave_note(mark)
        return self

    def rewrite_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        mark: CommitMetadata = None,
        check: Callable[[DataFrame], None] | None = None,
        layout: Transform | None = None,
    ) -> Self:
        """Overwrite only the partitions in ``rows``, and empty any others listed in ``partitions``.

        The rows may be derived from this table, so they are fully staged and validated with
        ``check`` before any existing file is overwritten. After a failure at any point, either the
        table is unchanged or ``prepare`` completes the update from the staged rows.
        """
        staging_dir = ScratchFolder(self.spark, f"{self.path}/{_UPDATES}", "update")
        try:
            rows.select(self.schema.names).write.parquet(f"{staging_dir.path}/rows")
            staged = self._scan(f"{staging_dir.path}/rows")
            if check:
                check(staged)
            plan = {
                "mark": mark,
                "emptied": sorted(set(partitions) - self.partitions_of(staged)),
            }
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.write_note("plan.json", plan)
        self._apply(staging_dir.name, plan, layout)
        staging_dir.discard()
        return self

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], mark: CommitMetadata = None
    ) -> Self:
        """Insert ``rows``, replacing all existing rows with the same key in any partition.

        Only the partitions that lose or gain a row are rewritten. ``rows`` is read several times,
        so it should be materialized.
        """
        existing = self.prepare().read()
        keys = rows.select(*key_columns)
        if self._has_no_partitions():
            return self.rewrite_partitions([], rows, mark)
        rows = rows.select(self.schema.names)
        affected_partitions = self.partitions_of(
            null_safe_join(existing, keys, key_columns, "semi").union(rows)
        )
        return self._exchange(existing, keys, rows, affected_partitions, mark)

    def merge(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        resolve: Transform,
        mark: CommitMetadata = None,
    ) -> Self:
        """Like ``upsert``, but combine each key's existing and new rows with ``resolve``.

        Partitions whose rows are unchanged are not rewritten.
        """
        existing = self.prepare().read()
        keys = rows.select(*key_columns)
        columns = self.schema.names
        if self._has_no_partitions():
            return self.rewrite_partitions([], resolve(rows.select(columns)), mark)
        with materialized(
            null_safe_join(existing, keys, key_columns, "semi")
        ) as matched:
            merged = resolve(matched.union(rows.select(columns))).select(columns)
            removed = matched.withColumn("_n", F.lit(-1))
            added = merged.withColumn("_n", F.lit(1))
            net_changes = (
                removed.union(added).groupBy(columns).agg(F.sum("_n").alias("_n"))
            )
            affected_partitions = self.partitions_of(
                net_changes.filter(F.col("_n") != 0)
            )
            return self._exchange(existing, keys, merged, affected_partitions, mark)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return a label (a JSON array of partition values) for each partition in ``rows``."""
        partition_values = rows.select(*self.partition_by).distinct()
        return {
            label
            for (label,) in partition_values.select(self._partition_label()).collect()
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a filter on partition columns only, so Spark can use it for partition pruning."""
        return self._partition_label().isin(sorted(partitions))

    def _exchange(
        self,
        existing: DataFrame,
        keys: DataFrame,
        rows: DataFrame,
        partitions: set[str],
        mark: CommitMetadata,
    ) -> Self:
        """Within ``partitions``, replace the existing rows that match ``keys`` with ``rows``."""
        if not partitions:
            self._leave_note(mark)
            return self
        partition_filter = self.in_partitions(partitions)
        unmatched = null_safe_join(
            existing.filter(partition_filter), keys, keys.columns, "anti"
        )
        return self.rewrite_partitions(
            partitions, unmatched.union(rows.filter(partition_filter)), mark
        )

    def _has_no_partitions(self) -> bool:
        return not any("=" in name for name in self.folder.names())

    def _partition_label(self) -> Column:
        return F.to_json(
            F.array(*(F.col(key).cast("string") for key in self.partition_by))
        )

    def _scan(self, path: str) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(path)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str,
        layout: Transform | None = None,
    ) -> None:
        if layout:
            rows = layout(rows)
        elif self.partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = (
            rows.select(self.schema.names)
            .write.mode(mode)
            .partitionBy(*self.partition_by)
        )
        writer.option("partitionOverwriteMode", overwrite_mode)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        with target_file_size(
            rows.sparkSession, self.file_bytes, bool(self.partition_by)
        ):
            writer.parquet(self.path)

    def _note(self) -> dict:
        return next(filter(None, map(self.folder.read_note, _METADATA_FILES)), {})

    def _leave_note(self, mark: CommitMetadata) -> None:
        metadata = {"version": uuid.uuid4().hex, "mark": mark}
        for name in _METADATA_FILES:
            self.folder.write_note(name, metadata)

    def _open_updates(self) -> list[tuple[str, dict]]:
        names = self.folder.names(_UPDATES)
        plans = [
            (name, self.folder.read_note(f"{_UPDATES}/{name}/plan.json"))
            for name in names
        ]
        return [(name, plan) for name, plan in plans if plan]

    def _apply(
        self, update_name: str, plan: dict, layout: Transform | None = None
    ) -> None:
        staged = self._scan(f"{self.path}/{_UPDATES}/{update_name}/rows")
        self._write(staged, "overwrite", "dynamic", layout)
        if plan["emptied"]:
            self._overwrite_with_nothing(plan["emptied"])
        self._leave_note(plan["mark"])
        self.folder.write_note(f"{_UPDATES}/{update_name}/plan.json", {})

    def _overwrite_with_nothing(self, partitions: Collection[str]) -> None:
        """Truncate each partition explicitly, as a dynamic overwrite skips those without new rows."""
        existing = self._scan(self.path)
        if existing.filter(self.in_partitions(partitions)).isEmpty():
            return
        view = f"table_{uuid.uuid4().hex}"
        partition_spec = ", ".join(f"`{key}` = ?" for key in self.partition_by)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        conf = {"spark.sql.sources.partitionOverwriteMode": "static"}
        existing.createTempView(view)
        try:
            with settings(self.spark, conf), limit_listing_parallelism(self.spark):
                for label in partitions:
                    self.spark.sql(statement, args=json.loads(label))
        finally:
            self.spark.catalog.dropTempView(view)


def open_silver_table(
    spark: SparkSession, path: str, **extra_columns: DataType
) -> Table:
    """Open a table of cleaned listings, partitioned by country and state."""
    return Table(spark, path, schema_of(*SILVER_COLUMNS, **extra_columns), LOCATION_KEY)


def open_existing_silver_table(spark: SparkSession, path: str) -> Table:
    """Open a silver table with any extra columns it already has, so a rewrite preserves them."""
    base_table = open_silver_table(spark, path).prepare()
    if base_table.read().isEmpty():
        return base_table
    stored_schema = spark.read.parquet(path).schema
    extra_columns = {
        field.name: field.dataType
        for field in stored_schema
        if field.name not in SILVER_COLUMNS
    }
    return open_silver_table(spark, path, **extra_columns)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return (
        Table(rows.sparkSession, path, rows.schema, partition_by).replace(rows).read()
    )


def store_unsorted(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like ``store``, but without shuffling, sorting or buffering. Suits large rows in few partitions.

    Each task keeps one file open per partition and writes rows as they arrive.
    """
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    with settings(
        table.spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    ):
        return table.replace(rows, layout=as_shuffled).read()
