"""An exact Jaccard similarity join of documents on word shingles, using R-trees of count vectors.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Block on signatures, which similar sets must share. Each connected component forms a candidate
   group (``neighbourhood``), and no match crosses groups. This only selects which sets to compare.
3. Split each group into tiles of bounded size. Each tile indexes its sets' count vectors in an
   R-tree, bounds overlaps by summed minima, and verifies the remaining pairs on their shingles.

When clustering, a tile skips pairs that are already connected and returns one edge per set. Sets
that connect to their group's smallest id within their own tile are not compared with each other
across tiles, so the cost of a large near-duplicate cluster is linear in its size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lauter.llm.corpus import broadcast_if_small, explode_salts
from lauter.llm.rtree import RTree, count_vectors
from lauter.llm.shingles import (
    ShingleSimilarity,
    signature_level,
    count_droppable_signatures,
)
from lauter.llm.words import lengths_to_offsets, map_text_column
from lauter.operators.components import connected_components
from lauter.operators.joins import null_safe_join
from lauter.session import settings
from lauter.sources.scratch import materialize, materialized

NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(words=5, percent=80)

# Target number of sets per tile side. Large sets count once per _SHINGLES_PER_SET shingles.
SETS_PER_TILE = 1024
_SHINGLES_PER_SET = 1024

_VERIFY_BATCH_SIZE = 32

# Every step materializes its output, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id) for each input row.

    The component id is the smallest ``doc_id`` reachable through similar texts, including the
    document's own. Null texts and texts without words never match. Rows with a null id are excluded
    from matching and get a null component. Duplicate rows get the same result. Other columns are
    ignored.
    """

    def cluster_tile(rows: pa.Table) -> pa.Table:
        return _Tile(rows, similarity.percent).forest()

    edge_schema = "doc_id bigint, leader bigint"
    canonical_ids = assign_canonical_ids(docs, similarity)
    with _build_candidate_groups(docs, canonical_ids, similarity, tile_sets) as sets:
        local_edges = broadcast_if_small(
            materialize(_self_join_tiles(sets).applyInArrow(cluster_tile, edge_schema))
        )
        multi_tile_sets = _remap_leaders(sets.filter("n_parts > 1"), local_edges)
        is_unresolved = F.col("leader") != F.col("neighbourhood")
        cross_edges = _cross_join_tiles(
            multi_tile_sets, is_unresolved, tile_sets
        ).applyInArrow(cluster_tile, edge_schema)
        components = connected_components(cross_edges).select("node", "component")
    grouped = _remap_leaders(
        _remap_leaders(
            canonical_ids.withColumnRenamed("original", "leader"), local_edges
        ),
        components,
    )
    return grouped.select("doc_id", "n_shingles", F.col("leader").alias("component_id"))


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY,
    tile_sets: int = SETS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and the mapping from ``assign_canonical_ids``.

    Pairs are rows of (id_a, id_b, similarity) with the smaller id first. Their number is quadratic
    in the size of a near-duplicate cluster, so prefer ``find_duplicate_groups``. Nulls, empty texts
    and duplicate rows are handled as described there.
    """

    def find_tile_pairs(rows: pa.Table) -> pa.Table:
        return _Tile(rows, similarity.percent).links()

    canonical_ids = assign_canonical_ids(docs, similarity)
    with _build_candidate_groups(docs, canonical_ids, similarity, tile_sets) as sets:
        tiles = _cross_join_tiles(sets, F.lit(True), tile_sets)
        pairs = tiles.applyInArrow(
            find_tile_pairs, "id_a bigint, id_b bigint, similarity double"
        )
        return materialize(pairs), canonical_ids


def assign_canonical_ids(
    docs: DataFrame, similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Map each document to the smallest id with the same non-empty shingle set.

    Returns materialized rows of (doc_id, n_shingles, original), with that id in ``original``.
    """
    summary = map_text_column(
        similarity.digests, "text", "n_shingles bigint, digest binary"
    )
    summaries = docs.select(F.col("doc_id").cast("bigint"), summary.alias("set"))
    with materialized(summaries.select("doc_id", "set.*")) as sets:
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        min_ids = sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
        canonical_id = (
            F.when(is_eligible, F.col("first"))
            .otherwise(F.col("doc_id"))
            .alias("original")
        )
        with_min_ids = null_safe_join(sets, min_ids, ["digest"])
        return materialize(with_min_ids.select("doc_id", "n_shingles", canonical_id))


@contextmanager
def _build_candidate_groups(
    docs: DataFrame,
    canonical_ids: DataFrame,
    similarity: ShingleSimilarity,
    tile_sets: int,
) -> Iterator[DataFrame]:
    """Yield canonical documents that may match, with their shingles, group and partition count."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    duplicate_ids = broadcast_if_small(
        canonical_ids.filter("doc_id != original").select("doc_id")
    )
    repeated = _find_repeated_signatures(texts, similarity).join(
        duplicate_ids, "doc_id", "anti"
    )
    with (
        settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONFIG),
        materialized(repeated) as signatures,
    ):
        components = connected_components(_build_star_edges(signatures))
    assignments = components.selectExpr("node AS doc_id", "component AS neighbourhood")
    with materialized(assignments) as assignments:
        candidates = texts.join(broadcast_if_small(assignments), "doc_id").distinct()
        shingles = map_text_column(similarity.packed_sets, "text", "binary")
        weight = F.greatest(F.length("shingles") / (8 * _SHINGLES_PER_SET), F.lit(1))
        sets = candidates.withColumn("shingles", shingles).withColumn(
            "weight", F.floor(weight)
        )
        with (
            materialized(sets.drop("text")) as sets,
            materialized(
                _partition_counts(sets, tile_sets, "n_parts").filter("n_parts > 1")
            ) as large_groups,
        ):
            # Large groups are few enough to broadcast, so shingles are shuffled only once, into tiles.
            sets = null_safe_join(
                sets, broadcast_if_small(large_groups), ["neighbourhood"], "left"
            )
            yield sets.fillna(1, ["n_parts"]).withColumn("leader", F.col("doc_id"))


def _find_repeated_signatures(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return (doc_id, signature) for signatures that occur more than once, using one shuffle.

    In-batch duplicates (``echo``) are known to repeat and are salted by ``doc_id`` to avoid skew,
    so even a hot signature sends only one row per batch to its unsalted window partition. Sorting
    ensures that a retried task sees the same batches as the failed attempt.
    """
    schema = "doc_id bigint, signature bigint, echo boolean"
    rows = texts.sortWithinPartitions("doc_id").mapInArrow(
        similarity.signature_rows, schema
    )
    salted_window = Window.partitionBy(
        "signature", F.when(F.col("echo"), F.col("doc_id"))
    )
    counted = rows.withColumn("n", F.count("*").over(salted_window))
    return counted.filter("n > 1 OR echo IS NOT NULL").select("doc_id", "signature")


def _build_star_edges(signatures: DataFrame) -> DataFrame:
    """Build edges from each document to the smallest id sharing each of its signatures.

    Each set drops its most frequent signatures, up to ``count_droppable_signatures`` per level, so
    that a shared header or passage does not connect unrelated documents.
    """
    signature = F.col("signature")
    signature_stats = signatures.groupBy(signature).agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("first")
    )
    shared = null_safe_join(
        signatures, signature_stats.filter("n_holders > 1"), ["signature"]
    )
    window = Window.partitionBy("doc_id", signature_level(signature)).orderBy(
        F.desc("n_holders"), signature
    )
    ranked = shared.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") > count_droppable_signatures(signature)).select(
        "doc_id", "first"
    )


def _partition_counts(sets: DataFrame, tile_sets: int, output_col: str) -> DataFrame:
    """Compute the number of partitions needed for each candidate group."""
    return sets.groupBy("neighbourhood").agg(
        F.ceil(F.sum("weight") / tile_sets).alias(output_col)
    )


def _hash_partition_id(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_partitions_col))


def _build_tile_rows(
    sets: DataFrame, is_query: bool, is_indexed: bool, *tile_keys: Column
) -> DataFrame:
    roles = F.lit(is_query).alias("asks"), F.lit(is_indexed).alias("indexed")
    return sets.select(
        "neighbourhood", *tile_keys, "doc_id", "leader", "loose", "shingles", *roles
    )


def _self_join_tiles(sets: DataFrame) -> GroupedData:
    """Pair each partition with itself, replicating a group's smallest id to all its partitions."""
    partition_ids = F.when(
        F.col("doc_id") == F.col("neighbourhood"),
        F.sequence(F.lit(0), F.col("n_parts") - 1),
    ).otherwise(F.array(_hash_partition_id("n_parts")))
    unresolved_sets = sets.withColumn("loose", F.lit(True))
    rows = _build_tile_rows(
        unresolved_sets, True, True, F.explode(partition_ids).alias("part")
    )
    return rows.groupBy("neighbourhood", "part")


def _cross_join_tiles(
    sets: DataFrame, is_unresolved: Column, tile_sets: int
) -> GroupedData:
    """Pair each partition of unresolved sets with every partition of their candidate group."""
    partition_counts = materialize(
        _partition_counts(sets.filter(is_unresolved), tile_sets, "n_loose_parts")
    )
    sets = null_safe_join(
        sets.withColumn("loose", is_unresolved),
        broadcast_if_small(partition_counts),
        ["neighbourhood"],
    )
    query_keys = _hash_partition_id("n_loose_parts").alias("row"), explode_salts(
        "n_parts"
    ).alias("column")
    index_keys = explode_salts("n_loose_parts").alias("row"), _hash_partition_id(
        "n_parts"
    ).alias("column")
    query_rows = _build_tile_rows(sets.filter("loose"), True, False, *query_keys)
    index_rows = _build_tile_rows(sets, False, True, *index_keys)
    return query_rows.union(index_rows).groupBy("neighbourhood", "row", "column")


def _remap_leaders(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Update each row's ``leader`` from the two-column ``mapping``, keeping unmapped values."""
    joined = null_safe_join(rows, mapping.toDF("leader", "next"), ["leader"], "left")
    return joined.withColumn("leader", F.coalesce("next", "leader")).drop("next")


class _Tile:
    """The sets compared in one task. Query sets probe an R-tree built from the indexed sets."""

    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.ids = rows["doc_id"].to_numpy()
        self.leaders = rows["leader"].to_numpy()
        self.loose = rows["loose"].to_numpy()
        self.asking = np.flatnonzero(rows["asks"].to_numpy())
        self.indexed = np.flatnonzero(rows["indexed"].to_numpy())
        self.sets = [
            np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()
        ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.points = count_vectors(self.sets)
        self.tree = RTree(self.points[self.indexed])

    def forest(self) -> pa.Table:
        """Return an edge from each merged leader to the smallest one connected to it in this tile."""
        leaders = self.leaders.copy()
        for query_idx in self.asking:
            pending = self._survivors(query_idx, leaders != leaders[query_idx])
            while len(pending):
                batch, pending = np.split(pending, [_VERIFY_BATCH_SIZE])
                matches, _ = self._verify(query_idx, batch)
                if len(matches):
                    merged_leaders = leaders[[query_idx, *matches]]
                    leaders[np.isin(leaders, merged_leaders)] = merged_leaders.min()
                    pending = pending[leaders[pending] != leaders[query_idx]]
        old_leaders, first_indices = np.unique(self.leaders, return_index=True)
        changed = old_leaders != leaders[first_indices]
        return pa.table(
            {"doc_id": old_leaders[changed], "leader": leaders[first_indices][changed]}
        )

    def links(self) -> pa.Table:
        tables = [
            pa.table(
                {"id_a": self.ids[:0], "id_b": self.ids[:0], "similarity": np.zeros(0)}
            )
        ]
        for query_idx in self.asking:
            if len(
                candidates := self._survivors(
                    query_idx, self.ids != self.ids[query_idx]
                )
            ):
                matches, scores = self._verify(query_idx, candidates)
                pair_ids = self.ids[matches], np.full(len(matches), self.ids[query_idx])
                tables.append(pa.table([*pair_ids, scores], tables[0].column_names))
        return pa.concat_tables(tables).combine_chunks()

    def _survivors(self, query_idx: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets within ``mask`` that pass the overlap bound.

        Two unresolved (``loose``) sets are compared only once, with the larger id as the query.
        """
        mask = mask & (~self.loose | (self.ids < self.ids[query_idx]))
        mask &= np.minimum(self.sizes, self.sizes[query_idx]) > 0
        hits = self.tree.search(
            self.points[query_idx], self.percent, mask[self.indexed]
        )
        return self.indexed[hits]

    def _verify(
        self, query_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold and their exact Jaccard similarities."""
        query_shingles = self.sets[query_idx]
        candidate_shingles = np.concatenate([self.sets[i] for i in candidates])
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union = len(query_shingles) + self.sizes[candidates] - overlap
        is_match = 100 * overlap >= self.percent * union
        return candidates[is_match], (overlap / union)[is_match]
