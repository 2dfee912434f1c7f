"""Iterative graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is checkpointed to the shared scratch directory, which truncates the query plan
and allows recovery from executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from millspark.operators.joins import lookup_join
from millspark.sources.files import IterationCheckpointer, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` pointers to each node's root and return `node`, `root` and `depth`.

    `edges` has one row per node. A parent with no row of its own is treated as a root. Nodes that
    are in a cycle, or lead into one, get a null root and depth.

    Uses pointer jumping. If any unresolved path can still reach a root, the shortest such path
    resolves in the next iteration, so an iteration without progress means that all remaining
    paths are cyclic.
    """
    paths = materialize(
        edges.select(
            "node",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("long").alias("depth"),
            col("parent").isNull().alias("ended"),
        )
    )
    # Most nodes are usually roots. They can be skipped, since a parent with no row is a root.
    roots = paths.filter("ended")
    paths = paths.filter(~col("ended"))
    checkpointer = IterationCheckpointer(edges.sparkSession)
    pending_count = paths.count()
    prev_count = None
    while pending_count not in (0, prev_count):
        next_hops = paths.select(
            col("node").alias("root"), struct("root", "depth", "ended").alias("ahead")
        )
        extended_paths = (
            paths.filter(~col("ended"))
            .join(next_hops, "root", "left")
            .select(
                "node",
                coalesce("ahead.root", "root").alias("root"),
                (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
                coalesce("ahead.ended", lit(True)).alias("ended"),
            )
        )
        paths = checkpointer.keep(paths.filter("ended").unionByName(extended_paths))
        pending_count, prev_count = paths.filter(~col("ended")).count(), pending_count
    return roots.unionByName(paths).select(
        "node",
        when(col("ended"), col("root")).alias("root"),
        when(col("ended"), col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with the minimum node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step only aggregates a node's minimum neighbour, so no task
    collects the adjacency list of a high-degree node. Self-loops are ignored.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    oriented_edges = checkpointer.keep(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.keep(_small_star(_large_star(oriented_edges)))
    members = oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    is_smallest = col("low") == col("smallest")
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .select(
            when(is_smallest, col("high")).otherwise(col("low")).alias("high"),
            col("smallest").alias("low"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("links_down").alias("down")
    )
    return nodes.filter((col("down") == 1) & (col("degree") > 1)).isEmpty()
