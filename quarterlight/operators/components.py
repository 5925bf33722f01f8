"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in component size and the number of edges never grows. Each step is a pre-aggregated minimum per node and an
equi-join that adaptive query execution can split, so no task has to hold all neighbours of a high-degree node.
Converged components are removed from the loop, so a long chain costs only its own size per iteration.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.operators.joins import union_all, with_group_aggregates
from quarterlight.sources.workspace import materialize_checkpoint, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs for the undirected edges ``(a, b)``. Nodes can be of any orderable type.

    The root is the smallest node in the component. Roots, including isolated nodes, have no output row.
    """
    active_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    active_edges = materialize_checkpoint(active_edges.distinct())
    converged = []
    with ExitStack() as stack:
        while not (
            unconverged_roots := _find_unconverged_roots(active_edges)
        ).isEmpty():
            converged.append(active_edges.join(unconverged_roots, "root", "left_anti"))
            active_edges = materialize_checkpoint(
                active_edges.join(unconverged_roots, "root", "left_semi")
            )
            # Unlike a checkpoint, a table resets Spark's size estimate, which each join squares until planning stalls.
            active_edges = stack.enter_context(
                staged(_small_star(materialize_checkpoint(_large_star(active_edges))))
            )
        return (
            materialize_checkpoint(union_all([active_edges, *converged]))
            if converged
            else active_edges
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize_checkpoint(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    ).withColumnRenamed("node", "root")
    return (
        edges.join(min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(edges, ["node"], F.min("root").alias("lowest"))
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _find_unconverged_roots(edges: DataFrame) -> DataFrame:
    """Return the roots of stars in which some node still has a smaller neighbour and a degree above one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    unconverged = materialize_checkpoint(
        degrees.filter("is_larger AND degree > 1").select("node")
    )
    return materialize_checkpoint(
        edges.join(unconverged, "node", "left_semi")
        .select("root")
        .union(unconverged)
        .distinct()
    )
