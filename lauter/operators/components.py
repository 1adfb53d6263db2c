"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node is assigned to the node with the smallest hash among itself and its neighbours. Each iteration
shrinks the graph by a constant factor regardless of its shape, so long chains take a logarithmic
number of iterations. An iteration needs only an aggregation and lookup joins, so high-degree nodes
are not a bottleneck.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join
from lauter.sources.scratch import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node linked to another in the two-column ``edges``.

    A component's ID is its smallest node.
    """
    with ExitStack() as leader_stack, ExitStack() as edge_stack:
        edges = edge_stack.enter_context(materialized(_deduplicate_edges(edges)))
        leader_tables = []
        while not edges.isEmpty():
            leader_tables.append(
                leader_stack.enter_context(
                    materialized(_select_leaders(edges, len(leader_tables)))
                )
            )
            for endpoint in ("a", "b"):
                edges = null_safe_join(
                    edges,
                    leader_tables[-1].toDF(endpoint, f"new_{endpoint}"),
                    [endpoint],
                )
            contracted = _deduplicate_edges(edges.select("new_a", "new_b"))
            # Drop the previous iteration's edges as soon as the new ones are materialized.
            with edge_stack.pop_all():
                edges = edge_stack.enter_context(materialized(contracted))
        if not leader_tables:
            return edges.limit(0).selectExpr(
                "a AS node", "a AS component", "0L AS size"
            )

        labels = leader_tables.pop()
        for leaders in reversed(leader_tables):
            resolved = null_safe_join(
                leaders, labels.toDF("leader", "final"), ["leader"], "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return null_safe_join(labels, components, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    a = F.least(*edges.columns)
    b = F.greatest(*edges.columns)
    return edges.filter(a != b).select(a.alias("a"), b.alias("b")).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's ``leader``: the first of itself and its neighbours in this iteration's order.

    The first iteration orders nodes by value instead of by hash, which immediately collapses any
    star centred on its smallest node.
    """

    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)
        return F.struct(rank.alias("place"), F.col(endpoint).alias("node"))

    candidate = F.least(sort_key("a"), sort_key("b")).alias("offer")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), candidate)
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
