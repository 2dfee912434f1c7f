"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when

from millspark.llm.arrays import (
    MAX_BATCH_BYTES,
    Words,
    batch_slices,
    rebatch_by_size,
    sorted_distinct,
)
from millspark.llm.boosting import BoostedTrees, Calibration, out_of_fold_margins
from millspark.llm.corpus import read_table, sanitize_text
from millspark.llm.labelled import is_held_out, sample_training_data
from millspark.llm.lexicon import Lexicon, StemOccurrences, normalize_spellings
from millspark.llm.near_duplicates import find_near_duplicate_classes
from millspark.llm.workspace import Batches, map_batches, apply_batch_udf, materialize
from millspark.sources.files import scratch_folder

TOXICITY_THRESHOLD = 0.3

# Common English insults. Other words and languages are learned from the labels.
_INSULT_LEXICON = Lexicon.of_words(
    """asshole bastard bitch clown creep cretin disgusting dumb dumbass filth fool freak fuck
    fucking idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit
    slut stupid trash ugly vermin whore worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_WORDS = pa.array(
    """you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre
    tú te ti usted ustedes vosotros""".split()
)
_PROXIMITY_WINDOW = 4
_HIGH_CONFIDENCE_STRENGTH = 0.85
_NUM_FOLDS = 5

FEATURE_NAMES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("listed", "learned", "sure")
        for measure in ("distinct", "density")
    ),
    "strongest",
    "second_person_density",
    "second_person_closeness",
    "aimed_abuse",
    "shouted_words",
    "capitalised_words",
    "exclamations",
    "punctuation_runs",
    "disguised_words",
    "disguised_abuse",
)


def _extract_lexicon_features(words: Words, strength: np.ndarray) -> list[np.ndarray]:
    """Return each text's total strength over distinct words and its mean strength per word."""
    hits = np.flatnonzero((strength > 0)[words.codes])
    pairs = sorted_distinct(words.text_of[hits] << 32 | words.codes[hits])
    distinct_strength = np.bincount(
        pairs >> 32, strength[pairs & 0xFFFFFFFF], words.n_texts
    )
    return [distinct_strength, words.mean(strength)]


def _proximity_scores(
    words: Words, hits: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest target word in its text, or 0 if none."""
    targets = np.flatnonzero(is_target[words.codes])
    if not len(targets):
        return np.zeros(len(hits))
    neighbours = targets.take(np.searchsorted(targets, hits) - [[1], [0]], mode="clip")
    same_text = words.text_of[neighbours] == words.text_of[hits]
    return (same_text / np.maximum(abs(neighbours - hits), 1)).max(axis=0)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature vector per text, in `FEATURE_NAMES` order, using all of its words."""
    words = Words.of(texts)
    normalized, is_obfuscated = normalize_spellings(words.spellings)
    builtin = _INSULT_LEXICON.strength_of(normalized)
    learned = lexicon.strength_of(normalized)
    strength = np.maximum(builtin, learned)
    is_second_person = pc.is_in(normalized, _SECOND_PERSON_WORDS).to_numpy(
        zero_copy_only=False
    )
    hits = np.flatnonzero((strength > 0)[words.codes])
    proximity = _proximity_scores(words, hits, is_second_person)

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        result = np.zeros(words.n_texts)
        np.maximum.at(result, words.text_of[hits], hit_values)
        return result

    return np.column_stack(
        [
            *_extract_lexicon_features(words, builtin),
            *_extract_lexicon_features(words, learned),
            *_extract_lexicon_features(words, strength >= _HIGH_CONFIDENCE_STRENGTH),
            max_per_text(strength[words.codes[hits]]),
            words.mean(is_second_person),
            max_per_text(proximity),
            np.bincount(
                words.text_of[hits], proximity >= 1 / _PROXIMITY_WINDOW, words.n_texts
            ),
            words.mean(words.matching(r"\p{Lu}{3}")),
            words.mean(words.matching(r"^\p{Lu}")),
            words.mean(words.matching("!")),
            words.mean(words.matching(r"[[:punct:]]{2}")),
            words.mean(is_obfuscated),
            words.total(is_obfuscated & (strength > 0)),
        ]
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the row with the smallest ID per label in each `group` of exact or near duplicates.

    Both labels in a group are kept because two texts may differ by only a few abusive words.
    Texts with no words form a single group.
    """
    group = when(col("text").rlike(r"(?U)\S"), col("class_id")).alias("group")
    representatives = (
        sample.join(broadcast(find_near_duplicate_classes(sample)), "doc_id")
        .groupBy(group, "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return sample.join(broadcast(representatives.drop("label")), "doc_id")


def _collect_training_features(
    sample: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and folds, using each fold's own lexicon."""

    def extract_features(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            for fold, lexicon in enumerate(lexicons):
                rows = batch.filter(pc.equal(batch["fold"], fold))
                features = list(extract_toxicity_features(rows["text"], lexicon))
                column = pa.array(features, pa.list_(pa.float64()))
                yield rows.select(["doc_id", "label", "fold"]).append_column(
                    "features", column
                )

    schema = "doc_id long, label int, fold int, features array<double>"
    table = map_batches(sample, extract_features, schema).toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return features, table["label"].to_numpy(), table["fold"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees on `FEATURE_NAMES` and a calibration (a few KB in total)."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> "ToxicityModel":
        """Train on at most `max_rows` documents that appear in `labels` (`doc_id`, `label`).

        A lexicon performs better on its training texts than on unseen ones. To avoid target
        leakage, the trees are trained on features from out-of-fold lexicons, and the calibration
        is fitted on out-of-fold margins. With no labels, every score is 0.

        Duplicates add no information, so each group of exact or near duplicates in the sample
        counts once per distinct label.
        """
        fold = pmod(F.hash("group"), lit(_NUM_FOLDS))
        with scratch_folder(documents.sparkSession) as scratch:
            sample = materialize(
                sample_training_data(documents, labels, max_rows), scratch
            )
            sample = materialize(
                _deduplicate_sample(sample).withColumn("fold", fold), scratch
            )
            stems = StemOccurrences.gather(sample)
            x, y, folds = _collect_training_features(
                sample, [stems.lexicon(k) for k in range(_NUM_FOLDS)]
            )
        calibration = Calibration.fit(out_of_fold_margins(x, y, folds), y)
        return cls(stems.lexicon(), BoostedTrees.fit(x, y), calibration)

    def scores(self, texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for rows in batch_slices(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES):
            margins[rows] = self.trees.margins(
                extract_toxicity_features(texts[rows], self.lexicon)
            )
        return pa.array(self.calibration(margins))

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column with the toxicity probability of each row's full `text`."""
        return apply_batch_udf(spark, sanitize_text(), self.scores, "double")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, without a shuffle.

    The score depends only on the row's text. Null texts are scored as empty strings. Null IDs and
    duplicate rows pass through unchanged.
    """
    score = model.score_column(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), score.alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns."""
    return documents.filter(model.score_column(documents.sparkSession) < threshold)


def load_toxicity_labels(spark: SparkSession, source: str) -> DataFrame:
    """Load the corpus's toxicity labels, excluding the 25% held out for evaluation."""
    labels = read_table(spark, source, "labels").filter(~_holdout_condition())
    return labels.select("doc_id", col("toxic").alias("label"))


def _holdout_condition() -> Column:
    return is_held_out(parts=4, part=2)


def run_toxicity_scores(
    spark: SparkSession, source: str, max_rows: int = 20_000
) -> DataFrame:
    """Train a model and return each document's toxicity score, prediction and holdout flag."""
    documents = read_table(spark, source, "documents")
    model = ToxicityModel.fit(documents, load_toxicity_labels(spark, source), max_rows)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        _holdout_condition().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
