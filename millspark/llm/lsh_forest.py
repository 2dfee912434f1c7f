"""Candidate search with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a subset of its min-hashes. The sorted labels form an implicit prefix
trie in which each subtree is a contiguous range. Each text's prefix is shortened, across all trees
at once, until its least similar match would share that prefix in at least one tree with the target
probability. This avoids having to tune an LSH band width to the threshold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from millspark.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    batch_slices,
    rebatch_by_size,
)
from millspark.llm.shingles import ShingleSets
from millspark.llm.workspace import Batches, map_batches, materialize
from millspark.operators.joins import lookup_join
from millspark.sources.files import WorkFolder

# A label is a sequence of 16-bit symbols: the tree index, followed by one symbol per min-hash.
_SYMBOL_DTYPE = np.dtype(">u2")
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """Finds pairs at `threshold` with probability `recall`, and more similar pairs more often."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32
    height: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                "need a threshold in (0, 1], a recall in (0, 1) and a shingle length"
            )
        if (1 - self.threshold) ** self.n_trees > 1 - self.recall:
            raise ValueError("too few trees to reach this recall at this threshold")

    def min_hashes(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return min-hashes of shape (texts, trees, levels). Texts without shingles get zeros."""
        shape = (2, self.n_trees * self.height)
        multipliers, addends = np.random.RandomState(0).randint(
            0, 1 << 32, shape, np.uint32
        )
        nonempty = np.flatnonzero(shingle_sets.sizes)
        offsets = lengths_to_offsets(shingle_sets.sizes[nonempty])
        minima = np.zeros((shape[1], len(nonempty)), np.uint32)
        for rows in batch_slices(shingle_sets.sizes[nonempty], _CACHED_SHINGLES):
            shingles = shingle_sets.shingle[offsets[rows.start] : offsets[rows.stop]]
            starts = offsets[rows] - offsets[rows.start]
            permuted = np.empty_like(shingles)
            for multiplier, addend, hash_minima in zip(
                multipliers | 1, addends, minima
            ):
                np.multiply(shingles, multiplier, out=permuted)
                permuted += addend
                np.minimum.reduceat(permuted, starts, out=hash_minima[rows])
        signatures = np.zeros((len(shingle_sets.sizes), shape[1]), np.uint32)
        signatures[nonempty] = minima.T
        return signatures.reshape(-1, self.n_trees, self.height)

    def prefix_lengths(self, min_hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the longest prefix length that meets the target recall for each text.

        A text's prefix must cover matches with at least as many shingles. A match shares a min-hash
        if it contains that shingle and none of its extra shingles has a lower hash. This is less
        likely when the text's min-hashes are high, so those texts need shorter prefixes.
        """
        cumulative_hazard = (
            np.cumsum(-np.log1p(min_hashes / -(2.0**32)), axis=2) * sizes[:, None, None]
        )
        overlap = np.linspace(2 * self.threshold / (1 + self.threshold), 1, 5)[
            :, None, None
        ]
        lengths = np.full(len(sizes), self.height, np.int32)
        below_recall = np.arange(len(sizes))
        for length in range(self.height, 1, -1):
            lower_hash_rate = (overlap / self.threshold - 1) * cumulative_hazard[
                below_recall, :, length - 1
            ]
            miss_prob = (
                (1 - overlap**length * np.exp(-lower_hash_rate))
                .prod(axis=2)
                .max(axis=0)
            )
            below_recall = below_recall[miss_prob > 1 - self.recall]
            lengths[below_recall] -= 1
        return lengths

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with its signature: `n_shingles`, `prefix_length` and packed `labels`."""

        def compute_signatures(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches):
                shingle_sets = ShingleSets.hashed(batch["text"], self.shingle_words)
                min_hashes = self.min_hashes(shingle_sets)
                labels = np.empty(
                    (len(batch), self.n_trees, 1 + self.height), _SYMBOL_DTYPE
                )
                labels[..., 0], labels[..., 1:] = np.arange(self.n_trees), min_hashes
                offsets = np.arange(len(batch) + 1) * labels[0].nbytes
                yield (
                    batch.drop_columns("text")
                    .append_column("n_shingles", shingle_sets.sizes)
                    .append_column(
                        "prefix_length",
                        self.prefix_lengths(min_hashes, shingle_sets.sizes),
                    )
                    .append_column(
                        "labels", to_binary_array(labels.view(np.uint8), offsets)
                    )
                )

        signature_schema = "n_shingles long, prefix_length int, labels binary"
        passthrough_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
        )
        return map_batches(
            texts, compute_signatures, f"{passthrough_schema}, {signature_schema}"
        )

    def _branching_leaves(self, nodes: DataFrame, min_length: int) -> DataFrame:
        """Sort the tries and keep leaves sharing at least `min_length` prefix symbols with another.

        A leaf's longest common prefix (`matched`) is always with a neighbour in sorted order. The
        tries are range-partitioned evenly regardless of skew, and a leaf at a batch boundary is
        assumed to match fully.
        """
        label_bytes = _SYMBOL_DTYPE.itemsize * (1 + self.height)

        def filter_by_common_prefix(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                labels = (
                    flatten_to_bytes(batch["label"])[0]
                    .view(_SYMBOL_DTYPE)
                    .reshape(len(batch), -1)
                )
                common_lengths = np.logical_and.accumulate(
                    labels[1:] == labels[:-1], axis=1
                ).sum(axis=1)
                common_lengths = np.pad(
                    common_lengths - 1, 1, constant_values=self.height
                ).astype(np.int32)
                matched = np.maximum(common_lengths[1:], common_lengths[:-1])
                yield batch.append_column("matched", matched).filter(
                    matched >= min_length
                )

        label = substring("labels", col("tree") * label_bytes + 1, label_bytes).alias(
            "label"
        )
        tries = (
            nodes.withColumn("tree", explode(sequence(lit(0), lit(self.n_trees - 1))))
            .select(label, "node", "prefix_length")
            .repartitionByRange("label", "node")
            .sortWithinPartitions("label")
        )
        schema = "label binary, node long, prefix_length int, matched int"
        return map_batches(tries, filter_by_common_prefix, schema)

    def leaders(self, nodes: DataFrame, scratch: WorkFolder) -> DataFrame:
        """Return `node` and its `leaders`, one per tree, for each node with a candidate match.

        In each tree, a leaf is bucketed under its highest ancestor that is some text's prefix. The
        smallest node id in that subtree is the leader. Two nodes are candidates if and only if they
        share a leader in some tree, so candidate pairs never need to be materialised.
        """
        length_bounds = coalesce(F.min("prefix_length"), lit(1)), F.max("prefix_length")
        min_length, max_length = nodes.agg(*length_bounds).first()
        levels = sequence(lit(min_length), least("matched", lit(max_length)))
        prefixes = (
            materialize(self._branching_leaves(nodes, min_length), scratch)
            .withColumn("level", explode(levels))
            .withColumn(
                "prefix",
                substring("label", 1, _SYMBOL_DTYPE.itemsize * (1 + col("level"))),
            )
        )
        is_bucket = (count("*") > 1) & bool_or(col("prefix_length") == col("level"))
        subtrees = prefixes.groupBy("prefix").agg(
            when(is_bucket, F.min("node")).alias("leader")
        )
        tree = conv(F.hex(substring("prefix", 1, _SYMBOL_DTYPE.itemsize)), 16, 10).cast(
            "int"
        )
        trees = sequence(lit(0), lit(self.n_trees - 1))
        leader_by_tree = col("led")
        return (
            lookup_join(prefixes, subtrees.dropna(), ["prefix"], "inner")
            .repartition("node")
            .groupBy("node", tree.alias("tree"))
            .agg(F.min("leader").alias("leader"))
            .groupBy("node")
            .agg(map_from_entries(collect_list(struct("tree", "leader"))).alias("led"))
            .withColumn(
                "leaders",
                transform(trees, lambda t: coalesce(leader_by_tree[t], "node")),
            )
            .drop("led")
        )
