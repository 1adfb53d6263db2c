"""Exact edit-distance self-join that avoids comparing all pairs.

Two lossless filters generate the candidates. The cheaper one splits each text into ``max_edits + 1``
segments, so at least one segment is left unedited (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
It is not selective for hot segments, such as a common suffix, so those texts are matched on their
deletion neighbourhoods instead (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007). In both cases, the cost per text depends on its length and its number of near
matches, not on the size of its block.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join, repartition_evenly
from lauter.sources.scratch import materialize

# (length difference, segment index in the shorter text, segment shift in the longer text)
Alignment = tuple[int, int, int]

_CANDIDATE_COLUMNS = ["block", "text_a", "text_b"]


def edit_distance_join(
    texts: DataFrame, max_edits: int, hot_key_factor: float = 0.25
) -> DataFrame:
    """Return (block, text_a, text_b, edits) for pairs of distinct texts within ``max_edits``.

    ``texts`` has columns (block, text). Only texts in the same block are paired, and the result may
    contain duplicates. An edit inserts, deletes or replaces one code point. A segment key is hot
    when the number of texts sharing it exceeds ``hot_key_factor`` times the number of deletion
    variants per text.
    """
    # Materialize so that the generated ids are stable.
    distinct_texts = texts.select("block", "text").distinct()
    entries = materialize(
        distinct_texts.withColumn("entry", F.monotonically_increasing_id())
    )
    identity_alignments = [
        (0, segment_index, 0) for segment_index in range(max_edits + 1)
    ]
    segments = _segment_keys(entries, max_edits, identity_alignments)
    probes = _segment_keys(
        repartition_evenly(entries), max_edits, _enumerate_alignments(max_edits)
    )

    n_variants = F.max(F.length("text")) ** max_edits / math.factorial(max_edits)
    is_hot = (F.count("*") > 1 + hot_key_factor * n_variants).alias("is_crowded")
    hot_keys = materialize(
        segments.groupBy("key").agg(is_hot).filter("is_crowded").select("key")
    )

    candidates = _pairs_by_segments(
        null_safe_join(segments, hot_keys, ["key"], "anti"), probes
    )
    if not hot_keys.isEmpty():
        hot_entries = (
            null_safe_join(probes, hot_keys, ["key"], "semi")
            .select(entries.columns)
            .distinct()
        )
        candidates = candidates.union(
            _pairs_by_deletions(materialize(hot_entries), max_edits)
        )
    scored = candidates.withColumn(
        "edits", F.levenshtein("text_a", "text_b", max_edits)
    )
    return scored.filter(F.col("edits") >= 0)


def _enumerate_alignments(max_edits: int) -> list[Alignment]:
    """List the alignments at which a text can contain a segment of a shorter or equal-length text.

    There is always an unedited segment with no more edits on each side than segments on that side.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _segment_keys(
    entries: DataFrame, max_edits: int, alignments: list[Alignment]
) -> DataFrame:
    """Return one row per entry and valid alignment, with the segment's join key in ``key``."""
    length_diff, segment_index, shift = (
        F.col("alignment")[index] for index in range(3)
    )
    length = F.length("text") - length_diff
    start, end = (
        F.floor(i * length / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    key = F.xxhash64(
        "block",
        length,
        segment_index,
        F.substring("text", start + shift + 1, end - start),
    )
    return (
        entries.withColumn(
            "alignment", F.explode(F.lit([list(alignment) for alignment in alignments]))
        )
        .filter((length >= 0) & (start + shift >= 0))
        .select(*entries.columns, key.alias("key"))
    )


def _pairs_by_segments(segments: DataFrame, probes: DataFrame) -> DataFrame:
    shorter = segments.select("key", "block", F.col("text").alias("text_a"))
    longer = probes.select("key", "block", F.col("text").alias("text_b"))
    # Exclude self-matches and mirrored pairs of equal-length texts.
    is_ordered = (F.length("text_a") < F.length("text_b")) | (
        F.col("text_a") < F.col("text_b")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    return (
        null_safe_join(longer, shorter.hint("merge"), ["key", "block"])
        .filter(is_ordered)
        .select(_CANDIDATE_COLUMNS)
    )


def _pairs_by_deletions(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pair texts that become equal after deleting up to ``max_edits`` code points from each."""
    variants = repartition_evenly(entries).withColumn("at", F.lit(0))
    for _ in range(max_edits):
        # Deletions are applied left to right; deleting past the end is a no-op.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("text")))
        )
        variants = variants.withColumn(
            "text", F.overlay("text", F.lit(""), F.col("at") + 1, 1)
        )

    # Nearly all variants are unique to one text. A single sort drops those and deduplicates the rest.
    variant_window = Window.partitionBy("key")
    previous_entry = F.lag("entry").over(variant_window.orderBy("entry"))
    shared_variants = materialize(
        variants.select(F.xxhash64("block", "text").alias("key"), "entry")
        .withColumn(
            "another", F.coalesce(previous_entry, F.max("entry").over(variant_window))
        )
        .filter(F.col("another") != F.col("entry"))
        .drop("another")
    )
    matches = null_safe_join(
        shared_variants.toDF("key", "a"), shared_variants.toDF("key", "b"), ["key"]
    )
    pairs = matches.filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    pairs = null_safe_join(pairs, entries.toDF("block", "text_a", "a"), ["a"])
    return null_safe_join(
        pairs, entries.toDF("block", "text_b", "b"), ["block", "b"]
    ).select(_CANDIDATE_COLUMNS)
