"""Exact k-nearest-neighbour search on the globe that is robust to spatial skew.

A single fixed grid would compare all pairs in a dense city. Instead, each position first gets a cheap
upper bound on the distance to its k-th neighbour, then searches a grid of matching resolution. Only a
few positions per cell can have a bound as large as the cell, so comparisons grow linearly.

This does not hold on the finest grid, because distances are rounded to whole metres and any number
of positions can tie. There, dense cells are subdivided recursively, and each child cell keeps only
the candidates that can still be among the k nearest for one of its positions.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    POSITION_COLUMNS,
    SEARCH_MARGIN_M,
    OTHER_POSITION_COLUMNS,
    to_cartesian,
    grid_cell_key,
    grid_cell_keys_within,
    distance_m,
    z_order,
)
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import top_n_per_group
from lauter.sources.scratch import materialize

# Ratio of cell sizes between consecutive grid levels.
_GRID_RATIO = 4

# A cell is subdivided while its position count and candidate count both exceed this.
MAX_CELL_ROWS = 32

# Precision of Cartesian distances in metres, and therefore the smallest useful cell size.
_PRECISION_M = 1e-6


def nearest_neighbours(points: DataFrame, count: int, max_distance_m: int) -> DataFrame:
    """Return each point's ``count`` nearest neighbours: (id, neighbour_rank, neighbour_id, distance_m).

    ``points`` has a unique ``id``, ``latitude`` and ``longitude``. Distances are whole metres, and
    ties are broken by the smaller id.
    """
    order_by = ["distance_m", "neighbour_id"]
    pairs = find_candidate_pairs(points, count, max_distance_m)
    distances = pairs.withColumn(
        "distance_m", distance_m(POSITION_COLUMNS, OTHER_POSITION_COLUMNS)
    )
    pairs_in_range = distances.filter("distance_m <= limit_m").select(
        *POSITION_COLUMNS, *order_by
    )
    neighbour_lists = (
        top_n_per_group(pairs_in_range, POSITION_COLUMNS, order_by, count + 1)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct(order_by))).alias("shortlist"))
    )
    neighbours = F.filter(
        "shortlist", lambda neighbour: neighbour["neighbour_id"] != F.col("id")
    )
    rank = (F.col("index") + 1).alias("neighbour_rank")
    return (
        null_safe_join(points, neighbour_lists, POSITION_COLUMNS)
        .select(
            "id", F.posexplode(F.slice(neighbours, 1, count)).alias("index", "near")
        )
        .select("id", rank, "near.neighbour_id", "near.distance_m")
    )


def find_candidate_pairs(
    points: DataFrame, count: int, max_distance_m: int
) -> DataFrame:
    """Pair each position and its search radius ``limit_m`` with every candidate ``neighbour_id``."""
    # Points at the same position share a neighbour list, with one extra slot for the point itself.
    # Only the smallest count + 1 ids at a position can therefore appear as neighbours.
    smallest_ids = top_n_per_group(points, POSITION_COLUMNS, ["id"], count + 1)
    positions = smallest_ids.groupBy(*POSITION_COLUMNS).agg(
        F.collect_list("id").alias("ids")
    )
    positions = materialize(_with_search_limit(positions, count, max_distance_m))

    limits = [max_distance_m]
    while limits[-1] >= _GRID_RATIO:
        limits.append(math.ceil(limits[-1] / _GRID_RATIO))
    cell_sizes = {limit: 2.0 * (limit + 1) for limit in reversed(limits)}
    search_radius = F.col("limit_m")
    cell_size = F.col("edge")
    min_cell_size = min(cell_sizes.values())
    query_cell_size = F.coalesce(
        *(F.when(search_radius <= limit, cell_sizes[limit]) for limit in cell_sizes)
    )
    search_cells = F.explode(
        grid_cell_keys_within(search_radius + SEARCH_MARGIN_M, cell_size)
    ).alias("cube")
    queries = (
        positions.drop("ids")
        .withColumn("edge", query_cell_size)
        .withColumn("cell", grid_cell_key(cell_size))
    )

    positions_by_level = positions.withColumn(
        "edge", F.explode(F.lit(list(cell_sizes.values())))
    )
    targets = positions_by_level.select(
        grid_cell_key(cell_size), *POSITION_COLUMNS, F.explode("ids")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    targets = targets.toDF("cube", *OTHER_POSITION_COLUMNS, "neighbour_id").hint(
        "merge"
    )

    dense_cells = materialize(
        _find_dense_cells(queries.filter(cell_size == min_cell_size))
    )
    sparse_queries = queries.join(dense_cells, "cell", "anti")
    dense_queries = queries.join(dense_cells, "cell")
    candidates = null_safe_join(
        dense_queries.select("cell", search_cells).distinct(), targets, ["cube"]
    ).drop("cube")
    pair_dfs = [
        null_safe_join(
            sparse_queries.select(search_cells, *POSITION_COLUMNS, search_radius),
            targets,
            ["cube"],
        ),
        *_subdivide_cells(dense_queries, candidates, min_cell_size, count + 1),
    ]
    columns = [
        *POSITION_COLUMNS,
        search_radius,
        *OTHER_POSITION_COLUMNS,
        "neighbour_id",
    ]
    return reduce(DataFrame.union, (pairs.select(columns) for pairs in pair_dfs))


def _with_search_limit(
    positions: DataFrame, count: int, max_distance_m: int
) -> DataFrame:
    """Add ``limit_m``, the distance to the ``count``-th nearest of the nearby rows in Z-order.

    Any subset of rows gives a valid upper bound, so partition and batch boundaries do not affect
    correctness.
    """
    max_offset = 4 * count
    diameter = 2.0 * EARTH_RADIUS_M

    def add_upper_bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xyz = np.column_stack([batch[axis].to_numpy() for axis in AXES])
            lag_distances, lead_distances = np.full((2, max_offset, len(xyz)), diameter)
            for offset in range(1, min(max_offset + 1, len(xyz))):
                distances = np.linalg.norm(xyz[offset:] - xyz[:-offset], axis=1)
                lag_distances[offset - 1, offset:] = lead_distances[
                    offset - 1, :-offset
                ] = distances
            chord = np.sort(np.vstack([lag_distances, lead_distances]), axis=0)[
                count - 1
            ]
            arc = np.ceil(diameter * np.arcsin(np.minimum(chord / diameter, 1)))
            yield batch.append_column(
                "limit_m", pa.array(np.minimum(arc, max_distance_m))
            )

    cartesian_positions = positions.withColumns(to_cartesian())
    return (
        cartesian_positions.withColumn("curve", z_order())
        .repartitionByRange("curve")
        .sortWithinPartitions("curve")
        .drop("curve")
        .mapInArrow(
            add_upper_bound,
            cartesian_positions.withColumn("limit_m", F.lit(0.0)).schema,
        )
    )


def _subdivide_cells(
    queries: DataFrame, candidates: DataFrame, cell_size: float, k: int
) -> Iterator[DataFrame]:
    """Subdivide dense cells, yielding positions paired with their cell's possible top-k candidates."""
    while not queries.isEmpty():
        candidates = materialize(_prune_candidates(queries, candidates, k))
        cells_to_split = (
            _find_dense_cells(queries)
            .join(_find_dense_cells(candidates), "cell")
            .filter(F.lit(cell_size > _PRECISION_M))
        )
        dense_cells = materialize(cells_to_split)
        yield null_safe_join(
            queries.join(dense_cells, "cell", "anti"), candidates, ["cell"]
        )

        cell_size /= _GRID_RATIO
        subdivided = queries.join(dense_cells, "cell").withColumnRenamed(
            "cell", "parent"
        )
        subdivided = materialize(
            subdivided.withColumn("cell", grid_cell_key(cell_size))
        )
        child_cells = subdivided.select("parent", "cell").distinct()
        child_candidates = null_safe_join(
            candidates.withColumnRenamed("cell", "parent"), child_cells, ["parent"]
        )
        queries = subdivided.drop("parent")
        candidates = child_candidates.drop("parent")


def _find_dense_cells(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("cell").count().filter(F.col("count") > MAX_CELL_ROWS).select("cell")
    )


def _prune_candidates(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Drop candidates that ``k`` others outrank throughout the bounding box of a cell's queries."""
    ranges = (F.array(F.min(axis), F.max(axis)).alias(axis) for axis in AXES)
    bounding_boxes = queries.groupBy("cell").agg(*ranges)
    gaps = [
        (F.col(axis)[0] - coord, coord - F.col(axis)[1])
        for axis, coord in to_cartesian(OTHER_POSITION_COLUMNS).items()
    ]
    min_distance = (
        F.sqrt(sum(F.greatest(*axis_gaps, F.lit(0)) ** 2 for axis_gaps in gaps))
        - _PRECISION_M
    )
    max_distance = (
        F.sqrt(sum(F.least(*axis_gaps) ** 2 for axis_gaps in gaps)) + _PRECISION_M
    )
    bounds = {
        name: F.struct(F.floor(metres + 0.5).alias("metres"), "neighbour_id")
        for name, metres in {"best": min_distance, "worst": max_distance}.items()
    }
    with_bounds = null_safe_join(candidates, bounding_boxes, ["cell"]).withColumns(
        bounds
    )
    cutoffs = top_n_per_group(with_bounds, ["cell"], ["worst"], k).filter(
        F.col("rank") == k
    )
    with_cutoff = null_safe_join(
        with_bounds, cutoffs.selectExpr("cell", "worst AS bar"), ["cell"], "left"
    )
    return with_cutoff.filter("bar IS NULL OR best <= bar").select(candidates.columns)
