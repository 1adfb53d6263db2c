"""Select the top-ranked rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark plans a row number with a literal bound as a partial group limit before the shuffle, so a
    hot group shuffles at most ``n`` rows from each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group."""
    return first_per_group(df, keys, [F.desc(name) for name in order_by])


def weighted_mode(value: Column | str, weight_col: str = "count") -> Column:
    """Aggregate pre-counted values to the most frequent non-null one, taking the smallest on ties."""
    sort_key = F.named_struct(
        F.lit("behind"), -F.col(weight_col), F.lit("value"), value
    )
    return F.min(F.when(F.isnotnull(value), sort_key))["value"]
