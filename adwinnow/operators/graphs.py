"""Root resolution and connected components, in a logarithmic number of iterations.

Neither algorithm builds the transitive closure or collects adjacency lists, so long chains and
nodes with millions of neighbours are both safe. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from adwinnow.functions.measures import sums
from adwinnow.functions.sql_text import columns
from adwinnow.operators.joins import join_lookup
from adwinnow.sources.workspace import materialize_with_sum


def resolve_roots(nodes: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Resolve each ``node`` to its root by pointer doubling over the ``parent`` links.

    Adds ``root`` and ``depth``, which are null where ``in_loop`` flags a path into a cycle. A
    parent without a row is a root. Any ``measures``, which must be non-null, are replaced by their
    subtree sums, and ``height``, the distance to the deepest descendant, is added with them.
    """
    depth = col("depth")
    initial = {
        "root": coalesce("parent", "node"),
        "depth": isnotnull("parent").cast("long"),
    }
    if measures:
        initial["height"] = lit(0).cast("long")

    # ``root`` is the ancestor ``span`` levels up, or the true root if that is nearer. Depths are
    # contiguous, so once an iteration resolves no new node, all pending nodes lead into cycles.
    span, prev_pending = 1, None
    state, pending = materialize_with_sum(nodes.withColumns(initial), depth == span)
    while pending not in (0, prev_pending):
        summed = _add_descendant_sums(state, span, measures) if measures else state
        doubled = _double_pointers(summed, state, span)
        span, prev_pending = span * 2, pending
        state, pending = materialize_with_sum(doubled, depth == span)

    is_resolved = depth < span
    resolved_cols = {name: when(is_resolved, col(name)) for name in ("root", "depth")}
    return state.withColumns({**resolved_cols, "in_loop": ~is_resolved})


def _double_pointers(nodes: DataFrame, pointers: DataFrame, span: int) -> DataFrame:
    next_hops = pointers.selectExpr(
        "node AS via", "root AS next_root", "depth AS steps"
    )
    # Resolved nodes join on their own id, so their root does not become a hot key.
    join_key = expr(f"if(depth = {span}, root, node)")
    joined = join_lookup(
        nodes.withColumn("via", join_key),
        next_hops,
        ["via"],
        spread_by=["node"],
        count_from=pointers.withColumn("via", join_key),
    )
    updates = {
        "root": "coalesce(next_root, root)",
        "depth": f"if(depth = {span}, depth + coalesce(steps, 0), depth)",
    }
    return joined.withColumns(columns(updates)).drop("via", "next_root", "steps")


def _add_descendant_sums(
    state: DataFrame, span: int, measures: Sequence[str]
) -> DataFrame:
    """Add to each partial sum over ``span`` levels those of the nodes exactly ``span`` below."""
    descendant_sums = (
        state.filter(f"depth = {span}")
        .groupBy(expr("root AS node"))
        .agg(struct(expr("max(height) AS height"), *sums(*measures)).alias("below"))
    )
    totals = {
        name: f"cast({name} + coalesce(below.{name}, 0) AS {dtype})"
        for name, dtype in state.dtypes
        if name in measures
    }
    totals["height"] = f"greatest(height, below.height + {span})"
    return (
        state.join(descendant_sums, "node", "left")
        .withColumns(columns(totals))
        .drop("below")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(high, low)`` with ``high > low``.

    A component is labelled by its smallest node, which gets no row itself. Each iteration rewires
    edges to smaller nodes while preserving connectivity, until every component is a star. It
    performs both steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    from one aggregation.
    """
    edges, num_changed = materialize_with_sum(
        edges.select("high", "low").distinct(), lit(1)
    )
    while num_changed:
        edges, num_changed = materialize_with_sum(_contract_edges(edges), col("moved"))
    return edges.selectExpr("high AS node", "low AS component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    # Reconnect each node's smaller neighbours to its minimum neighbour.
    rewired = join_lookup(
        edges, min_neighbours, ["high"], spread_by=["low"]
    ).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low <> smallest AS moved",
    )
    # Then jump to that node's own minimum neighbour, which halves long chains.
    next_hops = min_neighbours.withColumnRenamed("high", "low")
    compressed = join_lookup(
        rewired, next_hops, ["low"], spread_by=["high"]
    ).selectExpr(
        "high",
        "coalesce(smallest, low) AS low",
        "moved OR smallest IS NOT NULL AS moved",
    )
    return compressed.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
