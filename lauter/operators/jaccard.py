"""Trigram Jaccard similarity self-join using MinHash LSH banding (Broder, 1997).

Banding alone degrades to an all-pairs comparison when texts collide on a band only because of shared
boilerplate. Two lossless filters address this. Prefix filtering splits large buckets: sufficiently
similar sets must share one of their rarest trigrams (Chaudhuri, Ganti and Kaushik, ICDE 2006). A
128-bit bitmap of each set then prunes most candidates before the texts are joined back (Sandes,
Teodoro and Melo, "Bitmap filter", 2020).

Each text hashes to dozens of buckets, most of them singletons. Band keys are therefore shuffled once
with only the entry id, and only rows in shared buckets are materialized and joined to their bitmaps.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.text import jaccard, trigrams
from lauter.operators.joins import null_safe_join, repartition_evenly
from lauter.session import scale_parallelism
from lauter.sources.scratch import materialize

HASHES_PER_BAND = 8
LARGE_BUCKET_THRESHOLD = 100


def find_similar_texts(
    texts: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.005,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (text_a, text_b, similarity) for pairs of ``text`` values at or above ``threshold``.

    Texts must have at least three code points. Each pair of distinct texts appears once, with its
    exact similarity. A pair exactly at the threshold is missed with probability
    ``false_negative_rate``. More similar pairs are missed far less often, and pairs with identical
    trigram sets are never missed.
    """
    band_match_prob = threshold**HASHES_PER_BAND
    n_bands = (
        1
        if band_match_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log(1 - band_match_prob))
    )
    with scale_parallelism(texts.sparkSession, texts.count() * n_bands):
        # Materialize so that the generated ids are stable.
        entries = materialize(
            repartition_evenly(texts.select("text").distinct())
            .withColumn("bitmap", _bitmap_column("text"))
            .withColumn("entry", F.monotonically_increasing_id())
        )
        members = _assign_lsh_buckets(entries, n_bands, threshold, crowded_bucket)
        pairs = _find_candidate_pairs(members, threshold)
        for side in ("a", "b"):
            pairs = null_safe_join(
                pairs,
                entries.select("entry", "text").toDF(side, f"text_{side}"),
                [side],
            )
        similarity = jaccard(trigrams("text_a"), trigrams("text_b"))
        # Materialize before filtering so Spark does not recompute the trigrams in a join condition.
        scored = materialize(
            pairs.select("text_a", "text_b", similarity.alias("similarity"))
        )
    return scored.filter(F.col("similarity") >= threshold)


def _assign_lsh_buckets(
    entries: DataFrame, n_bands: int, threshold: float, crowded_bucket: int
) -> DataFrame:
    """Return (entry, bucket, bitmap) rows for buckets with more than one entry."""
    shared_buckets = _drop_singleton_buckets(
        entries.select(
            "entry", F.explode(_band_keys_column("text", n_bands)).alias("bucket")
        )
    )
    is_large = F.col("count") > crowded_bucket
    members = shared_buckets.filter(~is_large)
    large_buckets = shared_buckets.filter(is_large)
    if not large_buckets.isEmpty():
        members = members.union(
            _drop_singleton_buckets(_split_by_prefix(large_buckets, entries, threshold))
        )
    return null_safe_join(
        members.drop("count"), entries.select("entry", "bitmap"), ["entry"]
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-entry buckets from (entry, bucket) rows and add the bucket size as ``count``."""
    counted = members.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    return materialize(counted.filter(F.col("count") > 1))


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the entry pairs (a, b) that share a bucket and pass the bitmap filter."""
    left = members.toDF("a", "bucket", "of_a")
    right = members.toDF("b", "bucket", "of_b")
    is_candidate = (F.col("a") < F.col("b")) & _passes_bitmap_filter(
        F.col("of_a"), F.col("of_b"), threshold
    )
    return (
        null_safe_join(left, right, ["bucket"])
        .filter(is_candidate)
        .select("a", "b")
        .distinct()
    )


def _passes_bitmap_filter(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two bitmaps are close enough for their texts to reach ``threshold``.

    Each differing bit implies a trigram that occurs in only one of the texts.
    """
    hamming_distance = sum(
        F.bit_count(left[half].bitwiseXOR(right[half])) for half in ("low", "high")
    )
    return hamming_distance <= F.ceil(
        (left["size"] + right["size"]) * (1 - threshold) / (1 + threshold)
    )


def _split_by_prefix(
    members: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Reassign each bucket member to one sub-bucket per trigram in its rarest-first prefix."""
    member_entries = entries.join(members, "entry", "semi")
    grams = member_entries.select("entry", F.explode(trigrams("text")).alias("gram"))
    gram_counts = null_safe_join(grams, grams.groupBy("gram").count(), ["gram"])
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    # The epsilon stops floating-point error from rounding up a product such as 0.8 * 35.
    prefix_length = (F.count("*") - F.ceil(F.count("*") * threshold - 1e-9) + 1).cast(
        "int"
    )
    prefixes = gram_counts.groupBy("entry").agg(
        F.slice(rarest_first, 1, prefix_length).alias("prefix")
    )
    exploded = members.join(prefixes, "entry").withColumn("gram", F.explode("prefix"))
    return exploded.select("entry", F.xxhash64("bucket", "gram").alias("bucket"))


def _band_keys_column(text: str, n_bands: int) -> Column:
    """Return an array column with one LSH key per band.

    NumPy vectorizes the hashing over a batch, whereas Spark would interpret each hash expression.
    """

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        grams, sizes = _hash_trigrams(texts.to_pylist())
        return _band_keys(grams, sizes.cumsum() - sizes, n_bands)

    return compute_band_keys(text)


def _bitmap_column(text: str) -> Column:
    """Return a struct of the two bitmap halves and the trigram count, including duplicates."""

    @F.arrow_udf("low bigint, high bigint, size bigint")
    def compute_bitmap(texts: pa.Array) -> pa.Array:
        grams, sizes = _hash_trigrams(texts.to_pylist())
        halves = _bitmap_halves(grams, sizes.cumsum() - sizes)
        return pa.StructArray.from_arrays([*halves, sizes], ["low", "high", "size"])

    return compute_bitmap(text)


def _band_keys(grams: np.ndarray, starts: np.ndarray, n_bands: int) -> pa.Array:
    """Compute each band key by combining several MinHash values.

    Multiplying by a random odd number permutes the 64-bit hashes.
    """
    rng = np.random.default_rng(0)
    keys = np.zeros((n_bands, len(starts)), dtype=np.uint64)
    for band in range(n_bands):
        for multiplier in rng.integers(0, 2**64, HASHES_PER_BAND, dtype=np.uint64) | 1:
            keys[band] = _mix64(
                keys[band] ^ np.minimum.reduceat(grams * multiplier, starts)
            )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * n_bands
    return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))


def _bitmap_halves(grams: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Build both bitmap halves, using the low seven bits of each trigram hash as its bit index."""
    bits = np.uint64(1) << (grams & 63)
    half = (grams >> 6) & 1
    return [
        np.bitwise_or.reduceat(bits * (half == i), starts).view(np.int64)
        for i in (0, 1)
    ]


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of trigram hashes and the trigram count of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(
        np.uint64
    )
    sizes = np.array([len(text) - 2 for text in texts])
    offsets = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(len(texts)), sizes)
    packed = (
        (code_points[offsets] << 42)
        | (code_points[offsets + 1] << 21)
        | code_points[offsets + 2]
    )
    return _mix64(packed), sizes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
