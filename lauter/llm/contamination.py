"""Detect benchmark items in a training corpus, including edited or paraphrased copies.

Each item's rare word n-grams are used as seeds. Rarity is estimated from corpus unigram frequencies
rather than the n-gram's own count, so an item that leaked into a million pages keeps its seeds. A
Bloom filter discards most documents during the scan. The rest are joined to items on their seeds,
and each candidate passage is aligned with its item using Smith-Waterman.

Items with identical word sequences are deduplicated into one variant (the ``wording`` column). A
seed matches every variant that contains it, with no cap on fan-out. Seeds also cover the whole
item, so any verbatim excerpt long enough to match contains one, even if all its words are common.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.llm.bloom import BloomFilter
from lauter.llm.corpus import broadcast_if_small, explode_salts
from lauter.llm.words import (
    Words,
    tokenize_lexical,
    make_list_array,
    map_texts,
    ngram_hashes,
    make_struct_array,
)
from lauter.operators.joins import null_safe_join, repartition_evenly
from lauter.operators.ranking import first_per_group
from lauter.sources.scratch import materialize, materialized

SEED_WORDS = 3

# An n-gram is rare if its probability under the corpus unigram model is at most this threshold.
# Each item also keeps its MIN_SEEDS rarest n-grams and the MIN_SEEDS shared by the fewest items.
MAX_SEED_PROBABILITY = 1e-7
MIN_SEEDS = 8

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# A passage matches if it reaches MIN_SCORE of the item's maximum alignment score, which allows a
# third of the words to be substituted, or the score of SUFFICIENT_MATCH_WORDS matching words, the
# overlap commonly treated as proof of contamination.
MIN_SCORE = 0.5
SUFFICIENT_MATCH_WORDS = 13

# Variants that share a seed are salted so that each join key holds about this many.
_VARIANTS_PER_SALT = 64

_HASHED_TEXT_SCHEMA = (
    "id bigint, words array<int>, grams array<struct<gram: bigint, place: bigint>>"
)
_MATCH_SCHEMA = "doc_id bigint, wording bigint, score double, start bigint, end bigint"


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best match per document and item as (doc_id, item_id, score, start, end).

    ``benchmark`` must have ``item_id`` and ``text``. Words are case-insensitive alphanumeric runs.
    The score is the alignment score divided by that of a verbatim copy. ``start`` and ``end`` are
    zero-based word offsets, with ``end`` exclusive. Ties go to the earliest passage.

    Rows with a null id or text, and items shorter than ``SEED_WORDS`` words, never match.
    Duplicate rows produce one match, and other columns are ignored. The result is materialized.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "text").dropna()
    items = benchmark.selectExpr("bigint(item_id) AS id", "text").dropna().distinct()

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_copies(batch, min_score) for batch in batches)

    with (
        materialized(
            _hash_texts(items).withColumn("wording", F.xxhash64("words"))
        ) as items,
        materialized(items.drop("id").dropDuplicates(["wording"])) as variants,
        materialized(_select_seeds(variants, texts, min_score)) as seeds,
        materialized(
            _hash_texts(texts, BloomFilter.of(seeds.select("gram")))
        ) as candidate_docs,
    ):
        variant_items = broadcast_if_small(items.selectExpr("wording", "id AS item_id"))
        matches = (
            repartition_evenly(
                _extract_candidate_passages(candidate_docs, variants, seeds)
            )
            .mapInArrow(align_batches, _MATCH_SCHEMA)
            .join(variant_items, "wording")
            .select("doc_id", "item_id", "score", "start", "end")
        )
        order = [F.desc("score"), "start", "end"]
        return materialize(first_per_group(matches, ["doc_id", "item_id"], order))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, score) for each row of ``docs``.

    ``item_id`` is the highest-scoring item, with ties broken by the smallest id. Documents with no
    match from ``find_benchmark_matches`` get a null ``item_id`` and a score of 0.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark).groupBy("doc_id")
    best_item = F.min_by("item_id", F.struct(-F.col("score"), "item_id")).alias(
        "item_id"
    )
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"), best_item, F.max("score").alias("score")
    )
    flagged = (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "score"])
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "item_id", "score")


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman alignment's raw score, and its start and end in ``passage``.

    Each cell packs its score and alignment start into one integer, so taking a maximum propagates
    both. The gap penalty is linear, so each row can be computed with a cumulative maximum.
    """
    scale = len(passage) + 1
    positions = np.arange(len(passage) + 1)
    gap_penalties = GAP * scale * positions
    row, best, end = positions, 0, 0
    for word in item:
        prev_row = row
        row = np.maximum(positions, row + GAP * scale)
        diagonal = prev_row[:-1] + np.where(
            passage == word, MATCH * scale, MISMATCH * scale
        )
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best_col = int((row // scale).argmax())
        if row[best_col] // scale > best // scale:
            best, end = int(row[best_col]), best_col
    return best // scale, best % scale, end


def _hash_vocabulary(words: Words) -> np.ndarray:
    return words.vocabulary_hashes().astype(np.int32)


def _hash_texts(texts: DataFrame, bloom_filter: BloomFilter | None = None) -> DataFrame:
    """Hash words and n-grams, keeping texts with an n-gram that passes the optional Bloom filter."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_lexical(batch["text"])
        word_hashes = _hash_vocabulary(words)[words.codes]
        text_indices = words.owners()
        ngrams = ngram_hashes(word_hashes.astype(np.uint64), SEED_WORDS).view(np.int64)
        hits = (
            bloom_filter.possible_hits(ngrams)
            if bloom_filter
            else np.arange(len(ngrams))
        )
        hits = hits[text_indices[hits] == text_indices[hits + SEED_WORDS - 1]]
        ngram_structs = make_struct_array(
            gram=ngrams[hits], place=hits - words.offsets[text_indices[hits]]
        )
        offsets = np.searchsorted(hits, words.offsets)
        columns = {
            "words": make_list_array(words.offsets, word_hashes),
            "grams": make_list_array(offsets, ngram_structs),
        }
        return pa.record_batch({"id": batch["id"], **columns}).filter(
            np.diff(offsets) > 0
        )

    return map_texts(texts, hash_batch, _HASHED_TEXT_SCHEMA)


def _count_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (word, count) for a superset of ``vocabulary``, plus a null-word row with the total."""
    # The Bloom filter needs all 64 key bits to vary, so use the 32-bit word hash in both halves.
    bloom_filter = BloomFilter.of(
        vocabulary.selectExpr("shiftleft(bigint(word), 32) ^ word")
    )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_lexical(batch["text"])
        word_hashes = _hash_vocabulary(words)
        hits = bloom_filter.possible_hits(
            word_hashes.astype(np.int64) << 32 ^ word_hashes
        )
        word_column = pa.concat_arrays(
            [pa.array(word_hashes[hits]), pa.nulls(1, pa.int32())]
        )
        counts = np.append(np.bincount(words.codes)[hits], len(words.codes))
        return pa.record_batch({"word": word_column, "count": counts})

    partial_counts = map_texts(
        texts.select("text"), count_batch, "word int, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_seeds(variants: DataFrame, texts: DataFrame, min_score: float) -> DataFrame:
    """Select each variant's seed n-grams as rows of (gram, wording, first, last, length).

    ``first`` and ``last`` are the seed's positions in a variant of ``length`` words. Variants that
    share an n-gram are salted into ``n_parts`` buckets, and ``part`` holds each row's salt.
    """
    # Item n-grams are unfiltered, so zipping pairs each one with its first word.
    pairs = F.arrays_zip(
        F.col("words").alias("word"), F.col("grams.gram").alias("gram")
    )
    words = variants.select(
        "wording",
        F.size("words").alias("length"),
        F.posexplode(pairs).alias("place", "at"),
    ).select("wording", "length", "place", "at.*")
    counts = materialize(_count_words(texts, words))
    n_words = counts.filter("word IS NULL").agg(F.sum("count")).first()[0] or 0
    frequency = (F.coalesce("count", F.lit(0)) + 1) / (n_words + 1)
    position_window = Window.partitionBy("wording").orderBy("place")
    ngrams = (
        words.join(broadcast_if_small(counts), "word", "left")
        .withColumn(
            "chance",
            F.product(frequency).over(position_window.rowsBetween(0, SEED_WORDS - 1)),
        )
        .filter(F.col("gram").isNotNull())
        .withColumn("covers", _is_rarest_in_block(min_score))
        .groupBy("gram", "wording", "length")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min("chance").alias("chance"),
            F.bool_or("covers").alias("covers"),
        )
    )
    ngram_stats = null_safe_join(
        ngrams, ngrams.groupBy("gram").agg(F.count("*").alias("n_items")), ["gram"]
    )
    variant_window = Window.partitionBy("wording")
    rank = F.least(
        F.row_number().over(variant_window.orderBy("chance", "gram")),
        F.row_number().over(variant_window.orderBy("n_items", "chance", "gram")),
    )
    return (
        ngram_stats.withColumn("rank", rank)
        .filter(
            (F.col("chance") <= MAX_SEED_PROBABILITY)
            | (F.col("rank") <= MIN_SEEDS)
            | F.col("covers")
        )
        .withColumn("n_parts", F.ceil(F.col("n_items") / _VARIANTS_PER_SALT))
        .withColumn("part", F.pmod("wording", "n_parts"))
        .select("gram", "wording", "first", "last", "length", "n_parts", "part")
    )


def _is_rarest_in_block(min_score: float) -> Column:
    """Flag the rarest n-gram in each full block of a variant.

    Blocks are sized so that the shortest excerpt that can match spans at least one.
    """
    min_match_words = F.ceil(
        F.least(min_score * F.col("length"), F.lit(SUFFICIENT_MATCH_WORDS))
    )
    block_size = F.greatest(F.ceil((min_match_words - SEED_WORDS + 1) / 2), F.lit(1))
    block = F.floor(F.col("place") / block_size)
    is_full_block = (block + 1) * block_size <= F.col("length") - SEED_WORDS + 1
    rank = F.row_number().over(
        Window.partitionBy("wording", block).orderBy("chance", "gram")
    )
    return is_full_block & (rank == 1)


def _extract_candidate_passages(
    candidate_docs: DataFrame, variants: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return (doc_id, wording, start, passage, item) for each span around a group of seed hits.

    Each span covers the item's expected position, padded by half the item's length on both sides
    to allow for insertions.
    """
    hot_keys = seeds.filter("n_parts > 1").select("gram", "n_parts").distinct()
    salt = explode_salts(F.coalesce("n_parts", F.lit(1))).alias("part")
    salted_ngrams = (
        candidate_docs.select(F.col("id").alias("doc_id"), F.inline("grams"))
        .join(broadcast_if_small(hot_keys), "gram", "left")
        .select("doc_id", "gram", "place", salt)
    )
    hits = salted_ngrams.join(
        broadcast_if_small(seeds.drop("n_parts")), ["gram", "part"]
    )
    spans = hits.groupBy("doc_id", "wording", F.expr("place DIV (2 * length)")).agg(
        F.expr("greatest(min(place - last - length DIV 2), 0) AS start"),
        F.expr("max(place - first + length + length DIV 2) AS end"),
    )
    passage = F.slice("words", F.col("start") + 1, F.col("end") - F.col("start")).alias(
        "passage"
    )
    spans_with_words = spans.join(
        candidate_docs.selectExpr("id AS doc_id", "words"), "doc_id"
    )
    items = variants.selectExpr("wording", "words AS item")
    return spans_with_words.select("doc_id", "wording", "start", passage).join(
        broadcast_if_small(items, 1 + F.size("item")), "wording"
    )


def _copies(passages: pa.RecordBatch, min_score: float) -> pa.RecordBatch:
    scores = np.zeros(passages.num_rows)
    spans = np.zeros((2, passages.num_rows), np.int64)
    pairs = zip(
        *(passages[name].to_numpy(zero_copy_only=False) for name in ("item", "passage"))
    )
    for row, (item, passage) in enumerate(pairs):
        threshold = MATCH * min(min_score * len(item), SUFFICIENT_MATCH_WORDS)
        # Word overlap is an upper bound on the score, so skip the alignment if it is too low.
        if (
            MATCH * sum(map(set(passage.tolist()).__contains__, item.tolist()))
            >= threshold
        ):
            raw_score, *span = local_alignment(item, passage)
            if raw_score >= threshold:
                scores[row], spans[:, row] = raw_score / (MATCH * len(item)), span
    start, end = spans + passages["start"].to_numpy()
    ids = {name: passages[name] for name in ("doc_id", "wording")}
    return pa.record_batch({**ids, "score": scores, "start": start, "end": end}).filter(
        scores > 0
    )
