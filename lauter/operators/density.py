"""Exact geospatial DBSCAN clustering that avoids enumerating point pairs in dense areas.

Based on Gan and Tao, "DBSCAN revisited" (SIGMOD 2015): space is divided into grid cells small
enough that all points in a cell are neighbours. A cell with enough points is dense; its points are
all core points and form a single node. Only points in sparse cells need their own neighbour search.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import (
    AXES,
    POSITION_COLUMNS,
    SEARCH_MARGIN_M,
    OTHER_POSITION_COLUMNS,
    to_cartesian,
    cube,
    grid_cell_key,
    grid_cell_keys_within,
    distance_m,
)
from lauter.operators.components import connected_components
from lauter.operators.joins import null_safe_join
from lauter.sources.scratch import materialize

# Two cells are compared by brute force only if one of them has at most this many points.
BRUTE_FORCE_MAX_POINTS = 32

# Cells this small effectively contain a single position and are not subdivided further.
_MIN_CELL_EDGE_M = 1e-4

_LINK_COLUMNS = ["node", "other"]


def density_clusters(
    points: DataFrame,
    radius_m: int,
    min_neighbours: int,
    brute_force_limit: int = BRUTE_FORCE_MAX_POINTS,
) -> DataFrame:
    """Return (id, role, cluster) per row of ``points``, which needs a unique ``id`` and a position.

    A ``core`` point has at least ``min_neighbours`` others within ``radius_m`` whole metres.
    Connected core points form a cluster, identified by its smallest core id. A ``border`` point
    takes the smallest cluster id among its core neighbours. All other points are noise (``alone``).
    """
    cell_size = 0.99 * radius_m / math.sqrt(3)
    with_cells = points.withColumns(to_cartesian()).withColumn("cell", cube(cell_size))
    cells = with_cells.groupBy("cell").agg(F.min("id").alias("node"), _cell_summary())
    dense_cells = materialize(cells.filter(F.col("summary.n") > min_neighbours))
    node_columns = {
        "is_dense": F.col("node").isNotNull(),
        "node": F.coalesce("node", "id"),
    }
    with_nodes = null_safe_join(
        with_cells, dense_cells.drop("summary"), ["cell"], "left"
    ).withColumns(node_columns)
    with_nodes = materialize(with_nodes)

    sparse_nodes = materialize(
        _find_sparse_neighbours(
            with_nodes.filter(~F.col("is_dense")), with_nodes, radius_m
        )
    )
    is_core = F.col("n_neighbours") >= min_neighbours
    core_nodes = dense_cells.select("node").union(
        sparse_nodes.filter(is_core).select("node")
    )
    neighbour_pairs = sparse_nodes.withColumn("other", F.explode("others"))

    sparse_links = null_safe_join(
        neighbour_pairs.filter(is_core), core_nodes.toDF("other"), ["other"], "semi"
    ).select(_LINK_COLUMNS)
    dense_links = _link_dense_cells(
        dense_cells,
        with_nodes.filter("is_dense"),
        radius_m,
        cell_size,
        brute_force_limit,
    )
    components = connected_components(sparse_links.union(dense_links))

    roles = _assign_cluster_roles(
        core_nodes, neighbour_pairs.filter(~is_core), components
    )
    labelled = null_safe_join(with_nodes, roles, ["node"], "left")
    return labelled.select(
        "id", F.coalesce("role", F.lit("alone")).alias("role"), "cluster"
    )


def _cell_summary() -> Column:
    """Aggregate a ``cell`` into its count ``n``, a ``sample`` and bounding box ``low``/``high``."""
    return F.struct(
        "cell",
        F.count("*").alias("n"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("sample"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    ).alias("summary")


def _find_sparse_neighbours(
    sparse_points: DataFrame, all_points: DataFrame, radius_m: int
) -> DataFrame:
    """Return each sparse point's ``node``, ``n_neighbours`` and neighbouring nodes (``others``).

    Few cells are in range and each has few nodes, so ``others`` stays small at any density.
    """
    cell_size = 2.0 * (radius_m + 1)
    cell_keys = grid_cell_keys_within(radius_m + SEARCH_MARGIN_M, cell_size)
    probes = sparse_points.select(
        F.explode(cell_keys).alias("cube"), "node", *POSITION_COLUMNS
    )
    targets = all_points.select(
        grid_cell_key(cell_size), "node", *POSITION_COLUMNS
    ).toDF("cube", "other", *OTHER_POSITION_COLUMNS)
    return (
        null_safe_join(probes, targets, ["cube"])
        .filter(
            (F.col("node") != F.col("other"))
            & (distance_m(POSITION_COLUMNS, OTHER_POSITION_COLUMNS) <= radius_m)
        )
        .groupBy("node")
        .agg(F.count("*").alias("n_neighbours"), F.collect_set("other").alias("others"))
    )


def _assign_cluster_roles(
    core_nodes: DataFrame, neighbour_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign a ``cluster`` and ``role`` to each core node and each of its non-core neighbours."""
    cluster = F.coalesce("component", "node").alias("cluster")
    clusters = materialize(
        core_nodes.join(components, "node", "left").select("node", cluster)
    )
    border_nodes = (
        null_safe_join(neighbour_pairs, clusters.toDF("other", "cluster"), ["other"])
        .groupBy("node")
        .agg(F.min("cluster"), F.lit("border"))
    )
    return clusters.withColumn("role", F.lit("core")).union(border_nodes)


def _link_dense_cells(
    dense_cells: DataFrame,
    points: DataFrame,
    radius_m: int,
    cell_size: float,
    brute_force_limit: int,
) -> DataFrame:
    """Return the links (node, other) between dense cells that have a pair of neighbouring points.

    Each cell pair has the summaries ``a`` and ``b``. It is linked if its sample points are within
    the radius, and pruned if its bounding boxes are not. An unresolved pair with many points on
    both sides is replaced by the pairs of its subcells.
    """
    sample_columns = [
        tuple(f"{side}.sample.{name}" for name in POSITION_COLUMNS)
        for side in ("a", "b")
    ]
    pairs = _find_adjacent_cells(
        dense_cells, reach=math.ceil((radius_m + SEARCH_MARGIN_M) / cell_size)
    )
    sample_links, brute_force_links = [], []
    while True:
        pairs = materialize(
            pairs.filter(_bounding_box_distance() <= radius_m + SEARCH_MARGIN_M)
        )
        sample_links.append(
            pairs.filter(distance_m(*sample_columns) <= radius_m).select(_LINK_COLUMNS)
        )
        is_small = (F.least("a.n", "b.n") <= brute_force_limit) | F.lit(
            cell_size < _MIN_CELL_EDGE_M
        )
        pair_columns = {
            "in_a": F.col("a.cell"),
            "in_b": F.col("b.cell"),
            "is_small": is_small,
        }
        unresolved = null_safe_join(
            pairs, sample_links[-1], _LINK_COLUMNS, "anti"
        ).withColumns(pair_columns)
        unresolved = unresolved.select(*_LINK_COLUMNS, *pair_columns)
        brute_force_links.append(
            _compare_points(unresolved.filter("is_small"), points, radius_m)
        )

        large_pairs = unresolved.filter(~F.col("is_small"))
        if large_pairs.isEmpty():
            break
        large_pairs = materialize(
            _drop_transitively_linked_pairs(
                large_pairs, reduce(DataFrame.union, sample_links)
            )
        )
        if large_pairs.isEmpty():
            break
        cell_size /= 4
        points = _subdivide_cells(points, large_pairs, cell_size)
        subcells = points.groupBy("parent", "cell").agg(_cell_summary()).drop("cell")
        pairs = null_safe_join(large_pairs, subcells.toDF("in_a", "a"), ["in_a"])
        pairs = null_safe_join(pairs, subcells.toDF("in_b", "b"), ["in_b"])
    return reduce(DataFrame.union, sample_links + brute_force_links)


def _drop_transitively_linked_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Drop pairs already connected through a third cell, which is common in dense areas."""
    symmetric_links = links.union(links.select("other", "node")).distinct()
    first_hops = (
        pairs.select(_LINK_COLUMNS)
        .distinct()
        .join(symmetric_links.toDF("node", "third"), "node")
    )
    connected_pairs = first_hops.join(
        symmetric_links.toDF("other", "third"), ["other", "third"], "semi"
    )
    return pairs.join(connected_pairs, _LINK_COLUMNS, "anti")


def _find_adjacent_cells(dense_cells: DataFrame, reach: int) -> DataFrame:
    """Return a superset of the dense cell pairs at most ``reach`` cells apart on every axis."""
    index_columns = [f"cell.{axis}" for axis in AXES]
    bucket_size = 2.0 * reach + 1
    probes = dense_cells.select(
        F.explode(grid_cell_keys_within(reach, bucket_size, index_columns)),
        "node",
        "summary",
    )
    targets = dense_cells.select(
        grid_cell_key(bucket_size, index_columns), "node", "summary"
    )
    pairs = probes.toDF("cube", "node", "a").join(
        targets.toDF("cube", "other", "b"), "cube"
    )
    return pairs.filter(F.col("node") < F.col("other"))


def _bounding_box_distance() -> Column:
    def axis_gap(axis: str) -> Column:
        a_beyond_b = F.col(f"a.low.{axis}") - F.col(f"b.high.{axis}")
        b_beyond_a = F.col(f"b.low.{axis}") - F.col(f"a.high.{axis}")
        return F.greatest(a_beyond_b, b_beyond_a, F.lit(0.0))

    return F.sqrt(sum(axis_gap(axis) ** 2 for axis in AXES))


def _compare_points(pairs: DataFrame, points: DataFrame, radius_m: int) -> DataFrame:
    positions = points.select("cell", *POSITION_COLUMNS).distinct()
    pairs = null_safe_join(pairs, positions.toDF("in_a", *POSITION_COLUMNS), ["in_a"])
    pairs = null_safe_join(
        pairs, positions.toDF("in_b", *OTHER_POSITION_COLUMNS), ["in_b"]
    )
    return pairs.filter(
        distance_m(POSITION_COLUMNS, OTHER_POSITION_COLUMNS) <= radius_m
    ).select(_LINK_COLUMNS)


def _subdivide_cells(
    points: DataFrame, pairs: DataFrame, cell_size: float
) -> DataFrame:
    """Assign distinct positions in the cells of ``pairs`` to subcells; ``parent`` is the old cell."""
    parent_cells = pairs.select(
        F.explode(F.array("in_a", "in_b")).alias("parent")
    ).distinct()
    positions = points.select(F.col("cell").alias("parent"), *POSITION_COLUMNS, *AXES)
    positions = null_safe_join(positions, parent_cells, ["parent"], "semi").distinct()
    return materialize(positions.withColumn("cell", cube(cell_size)))
