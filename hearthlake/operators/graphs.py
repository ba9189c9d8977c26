"""Finding tree roots and connected components in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import is_broadcastable, union_all
from hearthlake.operators.joins import SkewProfile, join_to_one
from hearthlake.sources.scratch import materialize


def find_roots(forest: DataFrame, weights: Sequence[str] = ()) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by pointer jumping over ``parent`` links.

    A root has a null parent or no row of its own. Each column in ``weights`` becomes the sum over
    the node and its descendants. Each iteration at least doubles the distance covered, so a chain
    of a million links takes twenty, and advances only the nodes that have not reached their root.
    The input must be acyclic.
    """
    depth = F.col("depth")
    state = materialize(
        forest.withColumns(
            {
                "root": F.coalesce("parent", "node"),
                "depth": F.col("parent").isNotNull().cast("bigint"),
            }
        ).drop("parent")
    )
    hop_size, finished = 1, []
    while not (active := state.filter(depth == hop_size)).isEmpty():
        ancestors = union_all([*finished, state]).filter(depth > 0)
        ancestors = ancestors.selectExpr(
            "node AS root", "root AS _next", "depth AS _further"
        )
        finished.append(state.filter(~depth.eqNullSafe(hop_size)))
        # Fixed overhead dominates for a small forest, so take more hops per iteration.
        hops, skew = range(1, 8 if is_broadcastable(ancestors) else 2), SkewProfile(
            active, "root"
        )
        for hop in hops:
            visited = F.when(depth == hop * hop_size, F.col("root"))
            active = join_to_one(
                active, ancestors, "root", skewed_like=skew
            ).withColumns(
                {
                    f"_passed_{hop}": visited,
                    "root": F.coalesce("_next", "root"),
                    "depth": F.expr("depth + coalesce(_further, 0)"),
                }
            )
            active = active.drop("_next", "_further")
        next_state = active.select(*state.columns)
        if weights:
            # A row with a null depth holds a weight propagated to an already finished node.
            ancestor = F.explode(F.array(*(f"_passed_{hop}" for hop in hops))).alias(
                "node"
            )
            propagated = active.select(ancestor, *weights).filter(
                F.col("node").isNotNull()
            )
            next_state = _sum_weights(union_all([next_state, propagated]), weights)
        state = materialize(next_state)
        hop_size = hop_size * hops.stop
    nodes = union_all([*finished, state])
    if weights and finished:
        return materialize(_sum_weights(nodes, weights).filter(depth.isNotNull()))
    return nodes


def _sum_weights(rows: DataFrame, weights: Sequence[str]) -> DataFrame:
    return rows.groupBy("node").agg(
        *(
            (F.sum(name) if name in weights else F.first(name, ignorenulls=True)).alias(
                name
            )
            for name in rows.drop("node").columns
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the lowest node in its component.

    Roots have no row of their own. Each iteration links every node to its lowest smaller neighbor
    and contracts the resulting trees, at least halving the remaining nodes every two iterations.
    """
    edges = _deduplicate_edges(edges)
    parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
    if edges.isEmpty():
        return parents.toDF("node", "root")
    roots = find_roots(parents).select("node", "root")
    components = connected_components(
        _replace_with_roots(
            _replace_with_roots(edges, "a", roots, edges), "b", roots, edges
        )
    )
    return materialize(
        components.unionByName(_replace_with_roots(roots, "root", components, roots))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a`` > ``b``, dropping duplicates and self-loops."""
    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(oriented.filter(F.col("a") != F.col("b")).distinct())


def _replace_with_roots(
    rows: DataFrame, column: str, roots: DataFrame, source: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots.

    ``source`` is the materialized DataFrame that ``rows`` derives from, used to estimate skew.
    """
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = join_to_one(rows, root_lookup, column, skewed_like=source)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
