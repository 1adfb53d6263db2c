"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto the unit sphere, where maximum inner product is equivalent
to minimum distance. Buckets are hash-partitioned into shards, and each query is routed only to the
shards of the buckets it probes. Candidates in those buckets are scored exactly, and the top-k
results are merged across hash tables. Skewed shards are salted into blocks on both the query and
index sides, so task size does not depend on bucket size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lauter.llm.corpus import explode_salts
from lauter.llm.pstable import Hashing, tune_hashing
from lauter.llm.words import make_list_array, lengths_to_offsets, run_starts, mix64
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import first_per_group, top_n_per_group
from lauter.sources.scratch import materialize, materialized

N_TABLES = 4
TARGET_RECALL = 0.96

# Maximum number of queries (with their true neighbours) and indexed rows sampled for LSH tuning.
SAMPLE_QUERIES = 256
SAMPLE_ROWS = 2048

# Maximum bytes of vector data per task, for each of the query and index sides.
BLOCK_BYTES = 16 * 2**20

_SCORE_BATCH_SIZE = 2**19
_HASH_BATCH_SIZE = 1024
_MATCHES_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"

Batches = Iterable[pa.RecordBatch]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    n_tables: int = N_TABLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``count`` matches found for each query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, ties go to the smaller id, and a query never matches its own id.
    The LSH parameters are tuned to the target ``recall``. Queries with too few candidates fall back
    to exact search, so each gets ``count`` rows, or all available rows if there are fewer.

    Rows with a null id, a null or zero vector, or any non-finite element are dropped. Query and
    result ids are deduplicated. Shorter vectors are zero-padded.
    """
    # Among identical vectors, only the smallest ids can appear in the results.
    candidates = top_n_per_group(
        _filter_valid_vectors(vectors).distinct(), ["embedding"], ["vec_id"], count + 1
    )
    query_df = first_per_group(
        _filter_valid_vectors(queries), ["vec_id"], ["embedding"]
    )
    with materialized(candidates.drop("rank")) as vector_df, materialized(
        query_df
    ) as query_df:
        index = _Index.of(vector_df, query_df, count, block_bytes)
        matches = materialize(
            index.search(query_df, index.tuned(query_df, n_tables, recall))
        )
        matches = matches.filter(F.size("vec_ids") == count)
        fallback_df = query_df.join(
            matches, F.col("vec_id") == F.col("query_id"), "anti"
        )
        if not fallback_df.isEmpty():
            matches = matches.union(
                materialize(index.search(fallback_df, index.sphere.exact()))
            )
    ranked = matches.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def _l2_norm(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors with norm at most ``radius``, and queries of any norm, onto the unit sphere."""

    dimension: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        mask = (
            np.arange(self.dimension)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix = np.zeros(mask.shape)
        matrix[mask] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def rows(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = self.matrix(vectors) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = self.matrix(vectors)
        norms = np.hypot.reduce(matrix, axis=1, initial=0, keepdims=True)
        return np.pad(matrix / norms, [(0, 0), (0, 1)])

    def exact(self) -> Hashing:
        return Hashing.single_bucket(self.dimension + 1)


@dataclass(frozen=True)
class _Index:
    rows: DataFrame
    n_rows: int
    sphere: _UnitSphereTransform
    count: int
    block_rows: int

    @classmethod
    def of(
        cls, vectors: DataFrame, queries: DataFrame, count: int, block_bytes: int
    ) -> "_Index":
        max_size = F.max(F.size("embedding"))
        n_rows, radius, vector_dim = vectors.agg(
            F.count("*"), F.max(_l2_norm("embedding")), max_size
        ).first()
        dimension = max(vector_dim or 1, queries.agg(max_size).first()[0] or 1)
        block_rows = max(block_bytes // (8 * dimension), 1)
        return cls(
            vectors,
            n_rows,
            _UnitSphereTransform(dimension, radius or 1.0),
            count,
            block_rows,
        )

    def tuned(self, queries: DataFrame, n_tables: int, recall: float) -> Hashing:
        """Tune the LSH parameters by measuring recall against exact search on sampled queries."""
        query_sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES)
        ground_truth = self.search(query_sample, self.sphere.exact())
        pairs = ground_truth.select("query_id", F.explode("vec_ids").alias("vec_id"))
        pairs = pairs.join(
            F.broadcast(query_sample.toDF("query_id", "query")), "query_id"
        )
        pairs = self.rows.join(F.broadcast(pairs), "vec_id").toArrow()
        if not pairs.num_rows:
            return self.sphere.exact()
        pairs = pairs.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
        index_sample = (
            self.rows.orderBy(F.desc(F.xxhash64("vec_id"))).limit(SAMPLE_ROWS).toArrow()
        )
        return tune_hashing(
            self.sphere.queries(pairs["query"]),
            self.sphere.rows(pairs["embedding"]),
            self.sphere.rows(index_sample["embedding"]),
            self.n_rows,
            n_tables,
            recall,
        )

    def search(self, queries: DataFrame, hashing: Hashing) -> DataFrame:
        """Return one row of ranked top-k ids and scores for each query that has any candidates."""
        count = self.count

        def score_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return pa.table(
                _search_block(query_block, index_block, sphere, count).as_lists()
            )

        sphere = self.sphere
        n_shards = max(math.ceil(2 * self.n_rows / self.block_rows), 1)
        query_df = _route_to_shards(
            queries, lambda v: hashing.probes(sphere.queries(v)), n_shards
        )
        index_df = _route_to_shards(
            self.rows, lambda v: hashing.buckets(sphere.rows(v))[:, :, None], n_shards
        )
        block_counts = self._blocks(query_df, "down").join(
            self._blocks(index_df, "across"), "shard"
        )
        block_counts = materialize(block_counts)

        def hash_salt(n_blocks_col: str) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.col(n_blocks_col))

        def group_by_block(
            df: DataFrame, query_salt: Column, index_salt: Column
        ) -> GroupedData:
            salted = null_safe_join(df, block_counts, ["shard"]).select(
                *df.columns, query_salt.alias("down"), index_salt.alias("across")
            )
            return salted.groupBy("shard", "down", "across")

        cogrouped = group_by_block(
            query_df, hash_salt("down"), explode_salts("across")
        ).cogroup(group_by_block(index_df, explode_salts("down"), hash_salt("across")))
        by_query = cogrouped.applyInArrow(score_block, _MATCHES_SCHEMA).repartition(
            "query_id"
        )
        return by_query.sortWithinPartitions("query_id").mapInArrow(
            partial(_merge_top_k, count), _MATCHES_SCHEMA
        )

    def _blocks(self, routed: DataFrame, alias: str) -> DataFrame:
        return routed.groupBy("shard").agg(
            F.ceil(F.count("*") / self.block_rows).alias(alias)
        )


def _route_to_shards(
    df: DataFrame, key_fn: Callable[[pa.Array], np.ndarray], n_shards: int
) -> DataFrame:
    """Replicate each row to every ``shard`` of its ``buckets``. A shard serves one hash table."""

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = key_fn(batch["embedding"])
        row, table, _ = np.indices(keys.shape).reshape(3, -1)
        keys = keys.ravel()
        shard = table * n_shards + mix64(keys.view(np.uint64)).view(np.int64) % n_shards
        order = np.lexsort([shard, row])
        starts = np.flatnonzero(run_starts(row[order]) | run_starts(shard[order]))
        buckets = make_list_array(np.append(starts, len(keys)), keys[order])
        copies = batch.take(row[order][starts])
        return copies.append_column("shard", shard[order][starts]).append_column(
            "buckets", buckets
        )

    def route_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _HASH_BATCH_SIZE):
                yield route_batch(batch.slice(start, _HASH_BATCH_SIZE))

    return df.mapInArrow(
        route_partition, f"{df.schema.toDDL()}, shard bigint, buckets array<bigint>"
    )


class _Matches(NamedTuple):
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(cls, parts: list["_Matches"], count: int) -> "_Matches":
        """Return the top ``count`` distinct ids per query, sorted by query and descending score."""
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        matches = cls(*map(np.concatenate, zip(empty, *parts)))
        matches = matches.take(
            np.lexsort([-matches.scores, matches.ids, matches.queries])
        )
        matches = matches.take(run_starts(matches.queries) | run_starts(matches.ids))
        matches = matches.take(np.lexsort([-matches.scores, matches.queries]))
        return matches.take(matches.ranks() < count)

    def take(self, indexer: np.ndarray) -> "_Matches":
        return _Matches(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        return np.arange(len(self.queries)) - np.searchsorted(
            self.queries, self.queries
        )

    def as_lists(self) -> pa.RecordBatch:
        queries, sizes = np.unique(self.queries, return_counts=True)
        ids, scores = (
            make_list_array(lengths_to_offsets(sizes), column)
            for column in (self.ids, self.scores)
        )
        return pa.record_batch({"query_id": queries, "vec_ids": ids, "scores": scores})


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    sphere: _UnitSphereTransform,
    count: int,
) -> _Matches:
    """Score each query against the vectors in its probed buckets and keep the top ``count``."""
    queries = sphere.matrix(query_block["embedding"])
    query_ids = query_block["vec_id"].to_numpy()
    vectors = sphere.matrix(index_block["embedding"])
    ids = index_block["vec_id"].to_numpy()
    thresholds = np.full(len(queries), -np.inf)
    matches, n_new, buckets = [], 0, pc.list_flatten(index_block["buckets"]).to_numpy()
    for query_idx, vector_idx in _iter_bucket_batches(query_block["buckets"], buckets):
        # Unlike matmul, einsum gives identical vectors bitwise-identical scores.
        scores = np.einsum("qd,vd->qv", queries[query_idx], vectors[vector_idx])
        not_self = query_ids[query_idx, None] != ids[vector_idx]
        if len(vector_idx) >= count:
            kth_best = np.partition(
                np.where(not_self, scores, -np.inf), -count, axis=1
            )[:, -count]
            thresholds[query_idx] = np.maximum(thresholds[query_idx], kth_best)
        row, column = np.nonzero(not_self & (scores >= thresholds[query_idx, None]))
        matches.append(
            _Matches(query_idx[row], ids[vector_idx[column]], scores[row, column])
        )
        if (n_new := n_new + len(row)) > _SCORE_BATCH_SIZE:
            top_k = _Matches.best_of(matches, count)
            kth_best = top_k.take(top_k.ranks() == count - 1)
            matches, n_new, thresholds[kth_best.queries] = [top_k], 0, kth_best.scores
    with_query_ids = [
        part._replace(queries=query_ids[part.queries]) for part in matches
    ]
    return _Matches.best_of(with_query_ids, count)


def _iter_bucket_batches(
    probes: pa.ChunkedArray, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query and vector indices per probed bucket in bounded batches, largest bucket first."""
    probe_keys = pc.list_flatten(probes).to_numpy()
    query_idx = pc.list_parent_indices(probes).to_numpy()
    query_idx = query_idx[np.argsort(probe_keys)]
    probe_keys = np.sort(probe_keys)
    vector_idx = np.argsort(buckets)
    keys, starts, sizes = np.unique(
        buckets[vector_idx], return_index=True, return_counts=True
    )
    lo = np.searchsorted(probe_keys, keys, "left")
    hi = np.searchsorted(probe_keys, keys, "right")
    for bucket in np.argsort(-sizes):
        batch_size = max(_SCORE_BATCH_SIZE // sizes[bucket], 1)
        for offset in range(lo[bucket], hi[bucket], batch_size):
            query_batch = query_idx[offset : min(offset + batch_size, hi[bucket])]
            yield query_batch, vector_idx[
                starts[bucket] : starts[bucket] + sizes[bucket]
            ]


def _merge_top_k(count: int, batches: Batches) -> Batches:
    """Merge rows sorted by query into one top-k row per query, streaming one batch at a time."""
    pending = _Matches.best_of([], count)
    for batch in batches:
        queries = (
            batch["query_id"].take(pc.list_parent_indices(batch["vec_ids"])).to_numpy()
        )
        ids, scores = (
            batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
        )
        top_k = _Matches.best_of([pending, _Matches(queries, ids, scores)], count)
        pending = top_k.take(top_k.queries == queries[-1])
        yield top_k.take(top_k.queries != queries[-1]).as_lists()
    yield pending.as_lists()
