"""Exact, linear-time pruning of most candidate pairs in large groups of similar texts.

Two kinds of group would otherwise need all-pairs comparison. Edited copies of one original form a
core, in which all members are linked. Texts that add enough unique content to a shared template are
outliers, no two of which are linked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millspark.llm.arrays import rebatch_by_size
from millspark.llm.lsh_forest import LshForest
from millspark.llm.shingles import (
    ShingleSets,
    meets_jaccard_threshold,
    find_unique_shingle_owners,
)
from millspark.llm.similarity_links import places, threshold_as_fraction
from millspark.llm.workspace import Batches, map_batches, prepare_session
from millspark.operators.joins import lookup_join

# Members sampled to vote on a group's centroid. The centroid affects speed, not correctness.
_NUM_VOTERS = 9
# Up to this many blocks, all-pairs comparison is cheaper than counting shingles.
_LARGE_BUCKET_BLOCKS = 4


def _assign_blocks_with_voters(nodes: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each large group into blocks, replicating its voters (`votes`) to every block.

    Nodes are grouped by their smallest leader, which is stored in `core`.
    """
    node = col("node")
    voter_slot = pmod(xxhash64("node"), lit(_NUM_VOTERS))
    members = nodes.withColumn("core", array_min("leaders"))
    voters = array(
        *(F.min(when(voter_slot == slot, node)) for slot in range(_NUM_VOTERS))
    )
    groups = members.groupBy("core").agg(
        ceil(F.sum(places()) / block_size).alias("n_blocks"),
        array_compact(voters).alias("voters"),
    )
    primary_block = pmod(F.hash(node), "n_blocks")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    return (
        lookup_join(members, groups.filter(col("n_blocks") > 1), ["core"], "inner")
        .withColumn("votes", array_contains("voters", node))
        .withColumn(
            "block",
            explode(when(col("votes"), all_blocks).otherwise(array(primary_block))),
        )
        .withColumn("at_home", col("block") == primary_block)
        .select("core", "block", "votes", "at_home", "node", "n_rows", "text")
    )


def find_group_cores(
    nodes: DataFrame, forest: LshForest, block_size: int, mutual: bool
) -> DataFrame:
    """Return `node`, `n_rows` and `core` for the nodes near the centroid of a large group.

    The centroid is the set of shingles found in a majority of voters, which reconstructs the
    original of edited copies even if it is not in the corpus. Jaccard distance is a metric, so all
    texts within half the maximum distance of the centroid are linked to one another. If `mutual` is
    false, the core expands to every node linked to the voter nearest the centroid.
    """
    threshold = threshold_as_fraction(forest)
    min_similarity = (1 + threshold) / 2 if mutual else threshold

    def select_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        shingle_sets = ShingleSets.exact(
            block["text"].combine_chunks(), forest.shingle_words
        )
        is_voter = block["votes"].to_numpy()
        overlap, total_size = shingle_sets.overlap_with_majority(is_voter)
        if not mutual:
            nearest_voter = np.argmax(np.where(is_voter, overlap / total_size, -1))
            overlap, total_size = shingle_sets.overlap_with_majority(
                np.arange(len(block)) == nearest_voter
            )
        is_member = (
            meets_jaccard_threshold(overlap, total_size, min_similarity)
            & block["at_home"].to_numpy()
        )
        return block.select(["node", "n_rows", "core"]).filter(is_member)

    prepare_session(nodes.sparkSession)
    blocks = _assign_blocks_with_voters(nodes, block_size).groupBy("core", "block")
    return blocks.applyInArrow(select_core_members, "node long, n_rows long, core long")


def _select_large_bucket_nodes(nodes: DataFrame, block_size: int) -> DataFrame:
    """Return `node` and `text` for the nodes that fall in a large bucket in any LSH tree."""
    leader = explode(array_distinct("leaders")).alias("leader")
    members = nodes.select("node", "n_shingles", leader)
    bucket_sizes = members.groupBy("leader").agg(F.sum(places()).alias("places"))
    large_buckets = bucket_sizes.filter(
        col("places") > _LARGE_BUCKET_BLOCKS * block_size
    )
    node_ids = (
        lookup_join(members, large_buckets, ["leader"], "left_semi")
        .select("node")
        .distinct()
    )
    return nodes.join(node_ids, "node", "left_semi").select("node", "text")


def find_outlier_nodes(
    nodes: DataFrame, forest: LshForest, block_size: int
) -> DataFrame:
    """Return each large-bucket `node` with too many unique shingles to link to another outlier.

    Shingles unique to one text add to every union and to no intersection. An outlier has over half
    as many as the Jaccard threshold allows for a pair. Hash collisions only undercount unique
    shingles, so they never cause a missed link.
    """
    threshold = threshold_as_fraction(forest)

    def emit_shingle_owners(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            sizes = pa.array(
                ShingleSets.exact(batch["text"], forest.shingle_words).sizes
            )
            hashes, owner_indices = find_unique_shingle_owners(
                batch["text"], forest.shingle_words
            )
            columns = (
                hashes,
                batch["node"].take(owner_indices),
                sizes.take(owner_indices),
            )
            yield pa.record_batch(list(columns), ["shingle", "node", "size"])

    candidates = _select_large_bucket_nodes(nodes, block_size)
    n_unique = col("count")
    scaled_limit = (threshold.denominator - threshold.numerator) * (
        col("size") - n_unique
    )
    return (
        map_batches(
            candidates, emit_shingle_owners, "shingle long, node long, size long"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("n_slabs"),
            *(F.min(name).alias(name) for name in ("node", "size"))
        )
        .filter((col("n_slabs") == 1) & col("node").isNotNull())
        .groupBy("node", "size")
        .count()
        .filter(2 * threshold.numerator * n_unique > scaled_limit)
        .select("node")
    )
