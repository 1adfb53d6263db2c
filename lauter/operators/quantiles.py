"""Exact quantiles per group. Spark's built-in ``percentile`` buffers a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.running import HOT_GROUP_ROWS, OrderedGroups, RunningAggregate


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    block_width: float,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative frequency reaches each percentile.

    ``histogram`` has one row per group and distinct ``value_col``, with its count in ``weight_col``.
    ``percentiles`` maps output column names to percentiles; 50 gives the median (the lower median
    for an even count). High-cardinality groups are processed in value ranges of ``block_width``.
    """
    groups = OrderedGroups(
        histogram, keys, value_col, F.floor(F.col(value_col) / block_width), hot_rows
    )
    running_totals = groups.scan(
        histogram,
        _below=RunningAggregate(F.sum, weight_col),
        _above=RunningAggregate(F.sum, weight_col, "after"),
    )
    cumulative_weight = F.coalesce("_below", F.lit(0)) + F.col(weight_col)
    total_weight = cumulative_weight + F.coalesce("_above", F.lit(0))
    return running_totals.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    cumulative_weight * 100 >= total_weight * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
