"""Graph traversal to any depth, in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    struct,
    when,
)

from adresar.operators.joins import lookup, union_by_name
from adresar.sources.scratch import materialize

COMPLETE = "complete"
BROKEN = "broken"
CYCLIC = "cyclic"

_WALK_STATE_COLUMNS = ("status", "target", "last", "steps", "trail")


def _extend_walks(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each walk with the walk that starts at its `target` (one pointer-doubling step)."""
    state_columns = [name for name in _WALK_STATE_COLUMNS if name in walks.columns]
    next_walks = all_walks.select(
        col("node").alias("target"), struct(*state_columns).alias("onward")
    )
    referenced_walks = next_walks.join(
        walks.select("target").distinct(), "target", "left_semi"
    )
    updates = {
        "status": when(isnull("onward"), BROKEN).otherwise(col("onward.status")),
        "target": col("onward.target"),
        "last": coalesce("onward.last", "last"),
        "steps": col("steps") + coalesce(col("onward.steps") + 1, lit(0)),
        "trail": coalesce(concat("onward.trail", "trail"), "trail"),
    }
    joined = lookup(walks, referenced_walks, "target")
    return joined.withColumns({name: updates[name] for name in state_columns}).drop(
        "onward"
    )


def follow_links(
    links: DataFrame, last: str = "node", trail: bool = False
) -> DataFrame:
    """Follow `target` links from each unique `node` to the end of its chain by pointer doubling.

    Adds `status`: complete if the walk reaches a null target, broken if a target is not a known
    node, or cyclic if it never ends. For non-cyclic walks, `steps` is the number of links followed,
    `last` is the named column's value at the final node, and `trail`, if requested, lists the
    nodes from the final node back to the start.
    """
    initial_state = {
        "status": when(isnull("target"), COMPLETE),
        "last": col(last),
        "steps": lit(0),
    }
    if trail:
        initial_state["trail"] = array("node")
    walks = materialize(links.withColumns(initial_state))
    finished_walks, previous_active_count = [], None
    while True:
        finished_walks.append(walks.filter("status IS NOT NULL"))
        walks = walks.filter("status IS NULL")
        active_count = walks.count()
        # Each iteration finishes at least one non-cyclic walk, so no progress means all are cyclic.
        if active_count in (0, previous_active_count):
            break
        previous_active_count = active_count
        walks = materialize(
            _extend_walks(walks, union_by_name([*finished_walks, walks]))
        )
    cyclic_walks = walks.drop("last", "steps", "trail").withColumn(
        "status", lit(CYCLIC)
    )
    return union_by_name([*finished_walks, cyclic_walks]).drop("target")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `least`, the minimum neighbour of each edge's `endpoint`, or null if none is smaller."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return lookup(edges, min_neighbours, endpoint)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("leaf"), count("*").alias("degree")
    )
    return node_stats.filter("leaf AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edges (a, b), labelling each component by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014). Self-loops are ignored.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        small_star = _with_min_neighbour(large_star, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges = materialize(small_star.distinct())
    members = edges.selectExpr("explode(array(high, low)) AS node", "low AS component")
    return members.distinct()
