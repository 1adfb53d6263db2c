"""Find frequent values in bounded memory, regardless of cardinality.

The first pass finds candidates with Spark's frequent-items sketch, where each task emits a fixed
number of counters per column. The second pass computes exact counts for those candidates only.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch's error is less than this factor times (row count / number of tracked values).
_SKETCH_ERROR = 4


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float, error: float
) -> DataFrame:
    """Return (column_name, value, estimated_rows) for frequent non-null values of string columns.

    ``support`` and ``error`` are fractions of the total row count. Every value that meets
    ``support`` is reported with its exact count. ``error`` sizes the sketch and bounds how far below
    ``support`` a reported value can be.
    """
    n_candidates = math.ceil(1 / (support - error)) + 1
    n_tracked = max(math.ceil(_SKETCH_ERROR / error), n_candidates)
    top_k_exprs = (
        F.expr(f"approx_top_k(`{name}`, {n_candidates}, {n_tracked}).item").alias(name)
        for name in columns
    )
    top_values = df.agg(*top_k_exprs).unpivot(
        [], list(columns), "column_name", "values"
    )
    candidates = top_values.select("column_name", F.explode("values").alias("value"))
    unpivoted = df.unpivot([], list(columns), *candidates.columns)
    grouped = unpivoted.join(F.broadcast(candidates), candidates.columns).groupBy(
        candidates.columns
    )
    counts = grouped.agg(F.count("*").alias("estimated_rows"))
    return counts.filter(F.col("estimated_rows") >= (support - error) * df.count())
