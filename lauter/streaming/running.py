"""Start streaming jobs and replay static tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lauter.session import limit_listing_parallelism, settings
from lauter.sources.folders import Folder
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.tables import target_file_size


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, **trigger
) -> StreamingQuery:
    """Start a job, or resume it from ``checkpoint_dir``, which must be on shared storage.

    Without a ``trigger`` such as ``processingTime="1 minute"``, the query processes all available
    data and stops.
    """
    trigger = trigger or {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    # The query takes a copy of the session config when it starts.
    with limit_listing_parallelism(spark), target_file_size(spark):
        return writer.start()


def replay(
    rows: DataFrame, job: Callable[[DataFrame], DataStreamWriter], n_deliveries: int = 3
) -> None:
    """Stream a table through ``job`` in several deliveries, restarting the query before the last.

    Rows are assigned to deliveries regardless of their content, so they arrive out of order and
    duplicates are spread across batches.
    """
    spark = rows.sparkSession
    root = create_scratch_dir(spark, "stream")
    staging_dir = Folder(spark, f"{root}/outbox")
    source_dir = Folder(spark, f"{root}/inbox")
    delivery_id = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(n_deliveries))
    rows.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    delivery_dirs = [
        name for name in staging_dir.names() if name.startswith("delivery=")
    ]

    source_dir.create()
    files_per_batch = max(
        (len(staging_dir.names(name)) for name in delivery_dirs), default=1
    )
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    stream = (
        spark.readStream.schema(rows.schema).options(**options).parquet(source_dir.path)
    )
    # Spark never coalesces small state store partitions, so scale their number to the input.
    target_partitions = max(files_per_batch, spark.sparkContext.defaultParallelism)
    n_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for dirs_to_move in (delivery_dirs[:-1], delivery_dirs[-1:]):
        for name in dirs_to_move:
            if not source_dir.file_system.rename(
                staging_dir.hadoop_path(name), source_dir.hadoop_path(name)
            ):
                raise OSError(f"Could not deliver {name} to {source_dir.path}")
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            query = start(spark, job(stream), f"{root}/progress")
        query.awaitTermination()
