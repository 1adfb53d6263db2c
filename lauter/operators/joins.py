"""Skew-safe join and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``, treating nulls as equal.

    This is the skew-safe alternative to a window over the whole group. Adaptive query execution
    (AQE) splits a hot key across tasks only if both join sides read directly from a shuffle.
    Null-safe keys hash differently from a ``groupBy`` on the same columns, so that holds even when
    ``lookup_df`` is an aggregate of ``df`` or the result is grouped again.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that explodes rows or is expensive per row.

    Spark sizes tasks by input bytes, which would give such a step too little parallelism.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )
