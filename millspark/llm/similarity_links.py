"""Verify LSH forest candidate pairs exactly, without materializing a row per pair.

A leader's neighbourhood is the set of nodes assigned to it in any tree. Each neighbourhood is
partitioned into blocks, and a task compares one pair of blocks (a tile) at a time. A candidate pair
is counted only in the neighbourhood of the first tree that generates it. The output has one row per
node and tile, with the node's link count in that tile and one edge that preserves connectivity.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from millspark.llm.lsh_forest import LshForest
from millspark.llm.shingles import ShingleSets, meets_jaccard_threshold
from millspark.operators.joins import lookup_join

# A text uses one slot in a block, plus one more for every this many shingles.
_SHINGLES_PER_SLOT = 600


def threshold_as_fraction(forest: LshForest) -> Fraction:
    return Fraction(forest.threshold).limit_denominator(1_000_000)


def places() -> Column:
    return 1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to every tile (`leader`, `low`, `high`) that includes its `block`.

    Blocks in the neighbourhood's largest core have negative IDs and are not paired with each other.
    """
    members = nodes.withColumn("leader", explode(array_distinct("leaders")))
    largest_core = F.max(when(col("core").isNotNull(), struct("places", "core")))
    core_slots = coalesce(largest_core["places"], lit(0))
    layouts = (
        members.groupBy("leader", "core")
        .agg(F.sum(places()).alias("places"), count("*").alias("n_nodes"))
        .groupBy("leader")
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            largest_core["core"].alias("main_core"),
            ceil(core_slots / block_size).alias("n_core_blocks"),
            ceil((F.sum("places") - core_slots) / block_size).alias("n_blocks"),
        )
        .filter((col("n_nodes") > 1) & (col("n_blocks") > 0))
    )
    in_core = col("core") == col("main_core")
    node_hash = F.hash("node")
    core_block = -1 - pmod(node_hash, "n_core_blocks")
    block = when(in_core, core_block).otherwise(pmod(node_hash, "n_blocks"))
    first_partner = when(in_core, 0).otherwise(-col("n_core_blocks"))
    return (
        lookup_join(members, layouts, ["leader"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(first_partner, col("n_blocks") - 1)))
        .select(
            "leader",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "block",
            *nodes.columns,
        )
    )


def _owned_pair_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of candidates first generated under this leader, excluding same-core pairs."""
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    same_leader = leaders[left, None] == leaders[right]
    first_leader = leaders[left[:, None], same_leader.argmax(axis=2)]
    core = tile["core"].fill_null(-1).to_numpy()
    no_shared_core = (core[left, None] != core[right]) | (core[right] < 0)
    return (
        same_leader.any(axis=2)
        & (first_leader == tile["leader"][0].as_py())
        & no_shared_core
    )


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def verify_links(nodes: DataFrame, forest: LshForest, block_size: int) -> DataFrame:
    """Return each linked `node`, its similar-row count `n_links` and component `root`, per tile.

    `nodes` must have `node`, `n_rows`, `n_shingles`, `text`, `leaders` and `core`. Pairs within a
    core are already resolved and are skipped.
    """
    threshold = threshold_as_fraction(forest)

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node, n_rows, block = (
            tile[name].to_numpy() for name in ("node", "n_rows", "block")
        )
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        linked = _owned_pair_mask(tile, left, right)
        if tile["low"][0] == tile["high"][0]:
            linked = np.triu(linked, 1)
        if linked.any():
            shingles = ShingleSets.exact(
                tile["text"].combine_chunks(), forest.shingle_words
            )
            total_size = shingles.sizes[left, None] + shingles.sizes[right]
            linked &= meets_jaccard_threshold(
                shingles.shared_between(left, right), total_size, threshold
            )
        rows, columns = np.nonzero(linked)
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += linked @ n_rows[right]
        n_links[right] += n_rows[left] @ linked
        roots = node[_component_roots(len(tile), left[rows], right[columns])]
        return pa.table({"node": node, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    tiles = _assign_tiles(nodes, block_size).groupBy("leader", "low", "high")
    return tiles.applyInArrow(verify_tile, "node long, n_links long, root long")
