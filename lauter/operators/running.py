"""Skew-safe running aggregates over ordered groups, splitting hot groups across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join

HOT_GROUP_ROWS = 20_000

# Groups ranked beyond this limit by size hold under 0.01% of the rows each and use a plain window.
_MAX_HOT_GROUPS = 10_000


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Functions that merge two partial aggregates. Null represents an empty input.
_COMBINE = {F.min: F.least, F.max: F.greatest, F.sum: _null_safe_add}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.min``, ``F.max`` or ``F.sum`` of a column over all preceding or all following rows.

    The current row is excluded, so the result is null for a group's first or last row. The maximum
    of a struct whose first field is the ordering column gives the previous row, like ``lag``.
    """

    aggregate: Callable[[Column | str], Column]
    column: Column | str
    side: Literal["before", "after"] = "before"

    def over(self, column: Column | str, keys: Sequence[str], order_by: str) -> Column:
        sort_order = F.asc(order_by) if self.side == "before" else F.desc(order_by)
        window = Window.partitionBy(*keys).orderBy(sort_order)
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by a column that is unique within each group.

    Regular groups use a plain window. Hot groups, detected by counting rows per key in ``df``, are
    split into blocks. One window runs within each block, and a second window over the per-block
    aggregates carries results across blocks. ``block`` must be non-decreasing in ``order_by``, and
    should keep both the block size and the number of blocks per group small.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: str,
        block: Column,
        hot_rows: int = HOT_GROUP_ROWS,
    ):
        self.keys = list(keys)
        self.order = order_by
        self.block = block
        group_sizes = df.groupBy(F.xxhash64(*keys).alias("group")).count()
        hot_groups = group_sizes.filter(F.col("count") > hot_rows).orderBy(
            F.desc("count")
        )
        self.hot_groups = [
            row.group for row in hot_groups.limit(_MAX_HOT_GROUPS).collect()
        ]

    def scan(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one running aggregate column to ``df`` per measure."""
        if not self.hot_groups:
            return self._within(df, self.keys, measures)
        is_hot = F.xxhash64(*self.keys).isin(self.hot_groups)
        regular_df = self._within(df.filter(~is_hot), self.keys, measures)
        return regular_df.unionByName(self._in_blocks(df.filter(is_hot), measures))

    def _within(
        self, df: DataFrame, keys: list[str], measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        window_exprs = {
            name: measure.over(measure.column, keys, self.order)
            for name, measure in measures.items()
        }
        return df.withColumns(window_exprs)

    def _in_blocks(
        self, df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        block_aggs, carry_exprs, merged_exprs = [], [], {}
        for name, measure in measures.items():
            block_aggs.append(measure.aggregate(measure.column).alias(name))
            carry_exprs.append(measure.over(name, self.keys, "_block").alias(name))
            merged_exprs[name] = _COMBINE[measure.aggregate](
                F.col(name), F.col("_carried")[name]
            )

        block_keys = [*self.keys, "_block"]
        blocked = df.withColumn("_block", self.block)
        block_summaries = blocked.groupBy(block_keys).agg(*block_aggs)
        carry_values = block_summaries.select(
            *block_keys, F.struct(carry_exprs).alias("_carried")
        )
        partial_results = self._within(
            null_safe_join(blocked, carry_values, block_keys), block_keys, measures
        )
        return partial_results.withColumns(merged_exprs).drop("_block", "_carried")
