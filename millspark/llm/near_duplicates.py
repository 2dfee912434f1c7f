"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed into one node. An LSH forest generates candidates (`lsh_forest.py`),
which are verified on their exact shingles (`crowds.py` for large groups, then
`similarity_links.py`). The connected components of the links are the near-duplicate classes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from millspark.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    explode_repeats,
    read_table,
    dedup_order,
)
from millspark.llm.crowds import find_group_cores, find_outlier_nodes
from millspark.llm.lsh_forest import LshForest
from millspark.llm.similarity_links import verify_links
from millspark.llm.survivors import select_retained_rows
from millspark.llm.workspace import materialize
from millspark.operators.graphs import connected_components
from millspark.operators.joins import lookup_join, null_safe_join
from millspark.sources.files import WorkFolder, scratch_folder

_BLOCK_SIZE = 512
# Outliers need no comparison with each other, so they share a sentinel core id no node can have.
_OUTLIER_CORE_ID = 2**63 - 1


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Assign a `node` id and a canonical document to each distinct text that contains words."""
    signature_columns = ("n_shingles", "prefix_length", "labels")
    return (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest", *signature_columns)
        .agg(count("*").alias("n_rows"), F.min(dedup_order()).alias("senior"))
        .withColumn("node", monotonically_increasing_id())
    )


def _select_candidates(
    texts: DataFrame, nodes: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Return the nodes that have candidate matches, joined with their leaders and text."""
    candidate_nodes = nodes.select("senior.*", "node", "n_rows", "n_shingles").join(
        leaders, "node"
    )
    return (
        null_safe_join(texts, candidate_nodes, DOCUMENT_KEY, "inner")
        .drop("unnamed", *DOCUMENT_KEY)
        .distinct()
    )


def _compute_links(
    candidates: DataFrame,
    forest: LshForest,
    counted: bool,
    block_size: int,
    scratch: WorkFolder,
) -> DataFrame:
    """Return `node`, `n_links` and `root` for the links both within and outside cores.

    If `counted` is false, `n_links` is not meaningful and only `root` should be used.
    """
    core_members = materialize(
        find_group_cores(candidates, forest, block_size, mutual=counted), scratch
    )
    aggregates = F.sum("n_rows").alias("total"), F.min("node").alias("root")
    core_totals = materialize(core_members.groupBy("core").agg(*aggregates), scratch)
    core_links = lookup_join(core_members, core_totals, ["core"]).select(
        "node", (col("total") - col("n_rows")).alias("n_links"), "root"
    )
    non_core_nodes = candidates.join(core_members, "node", "left_anti")
    outliers = materialize(
        find_outlier_nodes(non_core_nodes, forest, block_size), scratch
    ).withColumn("core", lit(_OUTLIER_CORE_ID))
    with_cores = candidates.join(
        core_members.drop("n_rows").unionByName(outliers), "node", "left"
    )
    remaining_links = verify_links(with_cores, forest, block_size)
    return materialize(core_links.unionByName(remaining_links), scratch)


def _assign_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `digest` with its link count and the canonical document and size of its class."""
    edges = links.select(col("node").alias("a"), col("root").alias("b"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_components = (
        nodes.join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("n_rows") - 1)
    )
    classes = node_components.groupBy("component").agg(
        F.min("senior").alias("keeper"), F.sum("n_rows").alias("class_size")
    )
    classified = lookup_join(node_components, classes, ["component"])
    return classified.select("digest", "keeper", "class_size", "n_links")


def _find_near_duplicates(
    documents: DataFrame, forest: LshForest, block_size: int, counted: bool
) -> DataFrame:
    texts = select_keyed_texts(documents)
    with scratch_folder(documents.sparkSession) as scratch:
        signatures = forest.sign(texts.withColumn("digest", unhex(sha2("text", 256))))
        signatures = materialize(signatures, scratch)
        nodes = materialize(_build_nodes(signatures), scratch)
        leaders = materialize(forest.leaders(nodes, scratch), scratch)
        candidates = materialize(_select_candidates(texts, nodes, leaders), scratch)
        classes = _assign_classes(
            nodes, _compute_links(candidates, forest, counted, block_size, scratch)
        )
        row_counts = signatures.groupBy(*DOCUMENT_KEY, "digest").agg(
            count("*").alias("n_rows")
        )
        classified = materialize(
            lookup_join(row_counts, classes, ["digest"]).drop("digest")
        )
    canonical_doc = coalesce("keeper", dedup_order())
    return explode_repeats(classified).select(
        "doc_id",
        canonical_doc["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        ((dedup_order() == canonical_doc) & (col("repeat") == 0)).alias("kept"),
        "text_hash",
    )


def jaccard_join(
    documents: DataFrame, forest: LshForest = LshForest(), block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Link rows whose word shingle sets have a Jaccard similarity of at least `forest.threshold`.

    Returns one row per input row, with `doc_id`, `class_id` (the smallest id in its connected
    component), `n_links` (the number of other rows directly similar to it), `class_size`, `kept`
    (whether it is the retained row of its class) and `text_hash`. There are no false positives, and
    each true link is found with probability at least `forest.recall`.

    Null, empty and blank texts have no shingles, so each forms a singleton class. Identical rows
    are treated like any other duplicates, and only one is kept. Null ids sort last. `block_size`
    bounds memory per task; pairs that `crowds.py` leaves unresolved in a large group add compute
    time but no extra rows.
    """
    return _find_near_duplicates(documents, forest, block_size, counted=True)


def find_near_duplicate_classes(
    documents: DataFrame, forest: LshForest = LshForest(), block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return `doc_id` and `class_id` as in `jaccard_join`, without the cost of counting links."""
    classified = _find_near_duplicates(documents, forest, block_size, counted=False)
    return classified.select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest(), block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return the rows that `jaccard_join` marks as `kept`, with all their columns.

    Links are not counted, so more texts in a large group are resolved with one comparison each.
    """
    return select_retained_rows(
        documents, _find_near_duplicates(documents, forest, block_size, counted=False)
    )


def run_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return jaccard_join(read_table(spark, source, "documents")).drop("text_hash")
