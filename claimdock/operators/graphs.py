"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is staged to truncate the lineage, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage_with_counts


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve `(node, target)` edges, at most one per node, to `(node, root, depth)`.

    A root has no outgoing edge. Nodes that lead into a cycle are omitted. Pointer jumping doubles
    the distance covered in each iteration. If an iteration resolves no path, none of the remaining
    paths can reach a root, because the shortest of them would have.
    """
    paths = edges.selectExpr("node", "target", "1L as depth", "false as finished")
    resolved_batches = []
    while True:
        next_hops = union_all([paths, *resolved_batches[:-1]]).selectExpr(
            "node as target", "struct(target, depth, finished) as hop"
        )
        joined = salted_join(
            paths.filter("not finished"), next_hops, ["target"], "left", ["node"]
        )
        paths, n_resolved, n_unresolved = stage_with_counts(
            joined.selectExpr(
                "node",
                "coalesce(hop.target, target) as target",
                "depth + coalesce(hop.depth, 0) as depth",
                "coalesce(hop.finished, true) as finished",
            ),
            "finished",
            "not finished",
        )
        resolved_batches.append(paths.filter("finished"))
        if n_resolved == 0 or n_unresolved == 0:
            return union_all(resolved_batches).selectExpr(
                "node", "target as root", "depth"
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, ["high as low"], "min(low) as lowest")
    return salted_join(edges, min_neighbours, ["low"], "left", ["high"]).selectExpr(
        "high", "coalesce(lowest, low) as low", "lowest is not null as moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate(edges, ["high"], "min(low) as lowest")
    relinked = salted_join(
        edges, min_neighbours, ["high"], "inner", ["low"]
    ).selectExpr(
        "if(low = lowest, high, low) as high",
        "lowest as low",
        "moved or low != lowest as moved",
    )
    return aggregate(relinked, ["high", "low"], "bool_or(moved) as moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map `(high, low)` edges to `(node, leader)`, where `leader` is the component's minimum node.

    Leaders themselves have no row. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never grow the edge count.
    """
    edges, n_changed = stage_with_counts(edges.distinct())
    while n_changed:
        edges, n_changed = stage_with_counts(_small_star(_large_star(edges)), "moved")
    return edges.selectExpr("high as node", "low as leader")
