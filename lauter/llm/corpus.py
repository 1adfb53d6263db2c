"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 8-byte values to broadcast (32 MB).
BROADCAST_VALUES = 4_000_000


def broadcast_if_small(
    stored: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it fits in ``BROADCAST_VALUES``.

    Runs a job to count the values. Broadcasting avoids shuffling the document text in a join;
    larger tables fall back to a shuffle join.
    """
    row_width = F.lit(len(stored.columns)) if values_per_row is None else values_per_row
    n_values = stored.agg(F.sum(row_width)).first()[0] or 0
    return F.broadcast(stored) if n_values <= BROADCAST_VALUES else stored


def balanced_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of (doc_id, text, label, n_labelled), roughly balanced by label.

    ``labels`` must have ``doc_id`` and ``label``; ``n_labelled`` is its row count per label.
    Sampling is deterministic by id, and only the sampled texts are shuffled. Rows with a null id,
    label or text are dropped, and the result is deduplicated by id.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").agg(F.count("*").alias("n_labelled"))
    expected_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40 * F.col("n_labelled")
    )
    sampled = (
        labels.join(label_counts, "label")
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
    deduplicated = texts.groupBy("doc_id").agg(
        F.min(F.struct("text", "label", "n_labelled")).alias("row")
    )
    return deduplicated.select("doc_id", "row.*")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def explode_salts(n_salts: Column | str) -> Column:
    """Generate one row per salt in ``[0, n_salts)`` for joining against a salted table."""
    return F.explode(F.sequence(F.lit(0), F.try_subtract(n_salts, F.lit(1))))
