"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized before the next one starts, so
results are neither recomputed nor lost on executor failure. Every stage except the last only
filters rows and preserves any extra columns. Null text is treated as empty, null ids sort last
during deduplication, identical rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from millspark.llm.corpus import read_table
from millspark.llm.decontamination import drop_contaminated
from millspark.llm.exact_duplicates import drop_exact_duplicates
from millspark.llm.near_duplicates import drop_near_duplicates
from millspark.llm.packing import split_into_pieces, pack_pieces
from millspark.llm.toxicity import ToxicityModel, drop_toxic, load_toxicity_labels
from millspark.llm.workspace import materialize
from millspark.sources.files import WorkFolder, scratch_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents under `sf_dir`."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, ToxicityModel.fit(training_docs, load_toxicity_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, 0.8 similarity cutoff)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each a position in a 2048-token sequence.

    Each piece keeps its token `ids` for `assemble_sequences` to concatenate, plus their checksum.
    """
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents under `sf_dir`, storing at most two stage outputs at once."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = WorkFolder(spark, scratch_root(spark))
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
