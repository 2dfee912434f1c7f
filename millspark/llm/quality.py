"""Score document quality with a factorisation machine over word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asinh,
    col,
    lit,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from millspark.llm.arrays import (
    Words,
    hash_strings,
    lengths_to_offsets,
    rebatch_by_size,
)
from millspark.llm.boosting import sigmoid
from millspark.llm.corpus import read_table, sanitize_text
from millspark.llm.factorisation import FactorisationMachine, SparseRows
from millspark.llm.labelled import is_held_out, sample_training_data
from millspark.llm.workspace import Batches, map_batches, materialize
from millspark.sources.files import scratch_folder

QUALITY_THRESHOLD = 0.5

# The fraction of words matching each pattern is used as a structural feature.
_WORD_PATTERNS = {
    "short": r"^\pL{1,3}$",
    "long": r"^.{15}",
    "ends_sentence": r"\pL[.?!]$",
    "ends_clause": r"\pL[,;:]$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "numeric": r"[0-9]",
    "no_letters": r"^\PL+$",
    "symbol_run": r"[[:punct:]]{2}",
}
# Feature index layout: hashed words, then hashed metadata, then structural statistics.
_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_STATISTICS_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_N_FEATURES = _STATISTICS_OFFSET + len(_WORD_PATTERNS) + 8
# Scale up the statistics, which range from 0 to about 1, so that the model learns them first.
_STATISTIC_SCALE = 3.0


def _hash_metadata(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to a feature bucket, binning numbers by order of magnitude."""

    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(F.hash(lit(name), value), lit(_METADATA_BUCKETS))

    return array_distinct(array(*map(hash_column, metadata)).cast("array<int>")).alias(
        "metadata"
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, text_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text.

    `text_idx` and `counts` have one entry per distinct (text, hashed word) pair.
    """
    n_words = np.maximum(words.counts, 1)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.text_of[1:] == words.text_of[:-1]
    )
    ratios = [
        *(words.mean(words.matching(pattern)) for pattern in _WORD_PATTERNS.values()),
        np.bincount(words.text_of[1:], repeats_previous, words.n_texts) / n_words,
        np.bincount(text_idx, counts - 1, words.n_texts) / n_words,
        np.bincount(text_idx, counts * (counts - 1.0), words.n_texts) / n_words**2,
        np.minimum(pc.count_substring(texts, "\n").to_numpy() / n_words, 1),
    ]
    mean_word_length = words.mean(pc.utf8_length(words.spellings).to_numpy())
    length_features = np.tanh(
        [np.log1p(words.counts) / 10, np.log1p(mean_word_length) / 4]
    )
    return np.column_stack(
        [*ratios, *length_features, np.ones(words.n_texts), words.counts == 0]
    )


def extract_quality_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build one sparse feature row per text.

    Word features are the square roots of relative term frequencies, so they have unit L2 norm.
    """
    words = Words.of(texts)
    buckets = (hash_strings(pc.utf8_lower(words.spellings)) % _WORD_BUCKETS).astype(
        np.int64
    )
    text_bucket_keys = words.text_of * _WORD_BUCKETS + buckets[words.codes]
    unique_keys, counts = np.unique(text_bucket_keys, return_counts=True)
    text_idx, bucket_idx = np.divmod(unique_keys, _WORD_BUCKETS)
    statistics = _STATISTIC_SCALE * _compute_text_statistics(
        texts, words, text_idx, counts
    )
    stat_rows, stat_cols = np.nonzero(statistics)
    metadata_buckets = metadata.flatten().to_numpy()
    feature_blocks = (
        (text_idx, bucket_idx, np.sqrt(counts / words.counts[text_idx])),
        (
            pc.list_parent_indices(metadata).to_numpy(),
            _WORD_BUCKETS + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
        (stat_rows, _STATISTICS_OFFSET + stat_cols, statistics[stat_rows, stat_cols]),
    )
    rows, features, values = map(np.concatenate, zip(*feature_blocks))
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(
        offsets, features[order].astype(np.int32), values[order].astype(np.float32)
    )


def _featurize_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        rows = extract_quality_features(batch["text"], batch["metadata"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": pa.ListArray.from_arrays(rows.offsets, rows.features),
                "values": pa.ListArray.from_arrays(rows.offsets, rows.values),
            }
        )


def _collect_training_data(
    sample: DataFrame, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and labels to the driver, up to `max_entries` feature values."""
    schema = "doc_id long, label int, features array<int>, values array<float>"
    doc_hash = xxhash64("doc_id")
    with scratch_folder(sample.sparkSession) as scratch:
        featurized = materialize(
            map_batches(sample, _featurize_batches, schema), scratch
        )
        sizes = sorted(featurized.select(doc_hash, F.size("features")).collect())
        n_rows = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_entries, "right"
        )
        if n_rows < len(sizes):
            featurized = featurized.filter(doc_hash < sizes[n_rows][0])
        table = featurized.toArrow().sort_by("doc_id")
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return rows, table["label"].to_numpy()


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = 12_000,
        max_entries: int = 6_000_000,
    ) -> "QualityModel":
        """Train on the documents that have a row in `labels` (`doc_id`, `label`).

        The sample has at most `max_rows` whole documents and `max_entries` feature values. With no
        labels, every score is 0.5.
        """
        hashed_metadata = _hash_metadata(documents, metadata)
        sample = sample_training_data(documents, labels, max_rows, [hashed_metadata])
        rows, targets = _collect_training_data(sample, max_entries)
        return cls(
            FactorisationMachine.fit(rows, targets, _N_FEATURES), tuple(metadata)
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, in linear time and without a shuffle.

    Scores depend only on the full text and the model's metadata columns. Null text is treated as
    empty, and null metadata is hashed like any other value. Null ids and duplicate rows are
    preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model.machine)

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            margins = broadcast_model.value.margins(
                extract_quality_features(batch["text"], batch["metadata"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": sigmoid(margins)}
            )

    inputs = documents.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        _hash_metadata(documents, model.metadata),
    )
    return map_batches(inputs, score_batches, "doc_id long, score double")


def run_quality_scores(
    spark: SparkSession, source: str, max_rows: int = 12_000
) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    documents = read_table(spark, source, "documents")
    held_out = is_held_out(parts=3, part=1)
    labels = read_table(spark, source, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    metadata = [name for name in ("n_chars",) if name in documents.columns]
    model = QualityModel.fit(documents, labels, metadata, max_rows)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
