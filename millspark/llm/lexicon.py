"""Lexicons of abusive word stems: deobfuscation, matching, and training on labelled data."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, log, struct

from millspark.llm.arrays import (
    Words,
    lengths_to_offsets,
    rebatch_by_size,
    sorted_distinct,
)
from millspark.llm.workspace import Batches, map_batches

# Stems are prefixes of a space-terminated word, so a stem ending in a space matches a whole word.
_STEM_LENGTHS = range(4, 10)
# Each distinct word with a given stem counts as one occurrence, up to this limit per text.
_MAX_OCCURRENCES_PER_TEXT = 4
_MIN_ODDS_RATIO = 8.0
# Evidence is the gain in label log-likelihood. When many stems are tested, a few reach the lower
# threshold by chance, but none reach the higher one.
_MIN_EVIDENCE = 6.5
_HIGH_CONFIDENCE_EVIDENCE = 16.0

_EDGE_PUNCTUATION = string.punctuation + "«»“”‘’…¡¿"
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[\W_]", "", word.translate(_LEETSPEAK_TABLE))
    )


def normalize_spellings(spellings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return normalised lowercase words and a mask of those that were obfuscated, e.g. "1d.i0t"."""
    trimmed = pc.utf8_trim(pc.utf8_lower(spellings), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(
        trimmed, rf"[a-z][0-9@$!*._]|[0-9][a-z]|{REPEATED_LETTER_PATTERN}"
    )
    deobfuscated = pa.array(
        map(_deobfuscate, trimmed.filter(is_obfuscated).to_pylist()), trimmed.type
    )
    return pc.replace_with_mask(
        trimmed, is_obfuscated, deobfuscated
    ), is_obfuscated.to_numpy(zero_copy_only=False)


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    padded = pc.binary_join_element_wise(words.cast(pa.string()), " ", "")
    return [pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS]


@dataclass(frozen=True)
class Lexicon:
    """A mapping from stems to strength scores between 0 and 1."""

    strengths: dict[str, float]

    @classmethod
    def of_words(cls, words: list[str]) -> "Lexicon":
        return cls({f"{word} "[: _STEM_LENGTHS[-1]]: 1.0 for word in words})

    def strength_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum stem strength for each word, or 0 if no stem matches."""
        known_stems = pa.array(self.strengths, pa.string())
        strengths = np.array([*self.strengths.values(), 0.0])
        indices_by_length = (
            pc.index_in(stems, known_stems).fill_null(len(known_stems))
            for stems in _extract_stems(words)
        )
        return np.max(
            [strengths[indices.to_numpy()] for indices in indices_by_length], axis=0
        )


def _find_stem_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct stems and each occurrence's text and stem index, sorted by text."""
    words = Words.of(texts)
    encoded_words = normalize_spellings(words.spellings)[0].dictionary_encode()
    text_word_keys = sorted_distinct(
        words.text_of << 32 | encoded_words.indices.to_numpy()[words.codes]
    )
    encoded_stems = pa.concat_arrays(
        _extract_stems(encoded_words.dictionary)
    ).dictionary_encode()
    ids_by_length = encoded_stems.indices.to_numpy().reshape(
        len(_STEM_LENGTHS), len(encoded_words.dictionary)
    )
    stem_ids = ids_by_length[:, text_word_keys & 0xFFFFFFFF]
    occurrences = np.sort(
        (text_word_keys >> 32 << 32 | stem_ids)[
            np.diff(stem_ids, axis=0, prepend=-1) != 0
        ]
    )
    occurrences = occurrences[
        np.arange(len(occurrences)) - np.searchsorted(occurrences, occurrences)
        < _MAX_OCCURRENCES_PER_TEXT
    ]
    return encoded_stems.dictionary, occurrences >> 32, occurrences & 0xFFFFFFFF


def _count_stems(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        stems, text_ids, stem_ids = _find_stem_occurrences(batch["text"])
        folds, fold_indices = np.unique(batch["fold"].to_numpy(), return_inverse=True)
        keys = stem_ids * len(folds) + fold_indices[text_ids]
        n_uses = np.bincount(keys)
        n_toxic = np.bincount(
            keys[batch["label"].to_numpy()[text_ids] == 1], minlength=len(n_uses)
        )
        observed_keys = np.flatnonzero(n_uses)
        yield pa.record_batch(
            {
                "stem": stems.take(observed_keys // len(folds)),
                "fold": folds[observed_keys % len(folds)],
                "n_uses": n_uses[observed_keys],
                "n_toxic": n_toxic[observed_keys],
            }
        )


def _select_predictive_stems(
    sample: DataFrame,
) -> dict[int | None, list[tuple[float, str, float]]]:
    """Return (evidence, stem, smoothed toxic rate) for stems with enough evidence and odds ratio.

    Each stem is evaluated once per held-out fold, and once on the full sample under the key `None`.
    """
    fold_counts = sample.groupBy("fold").agg(count("*"), F.sum("label")).collect()
    stems_by_fold = {fold: [] for fold in (None, *(row.fold for row in fold_counts))}

    def aggregate_counts(held_out_fold: int | None) -> Column:
        n_texts = sum(n for fold, n, _ in fold_counts if fold != held_out_fold)
        n_toxic_texts = sum(n for fold, _, n in fold_counts if fold != held_out_fold)
        is_training = (~col("fold").eqNullSafe(held_out_fold)).cast("long")
        return struct(
            lit(held_out_fold).cast("int").alias("without_fold"),
            lit((n_toxic_texts + 0.5) / (n_texts + 1)).alias("base"),
            *(
                F.sum(is_training * col(name)).alias(name)
                for name in ("n_uses", "n_toxic")
            ),
        )

    base_rate = col("base")
    n_uses = col("n_uses")
    n_toxic = col("n_toxic")
    toxic_rate = (n_toxic + base_rate) / (n_uses + 1)
    toxic_lift = toxic_rate / base_rate
    nontoxic_lift = (1 - toxic_rate) / (1 - base_rate)
    evidence = n_toxic * log(toxic_lift) + (n_uses - n_toxic) * log(nontoxic_lift)
    predictive_stems = (
        map_batches(
            sample, _count_stems, "stem string, fold int, n_uses long, n_toxic long"
        )
        .groupBy("stem")
        .agg(array(*map(aggregate_counts, stems_by_fold)).alias("totals"))
        .select("stem", inline("totals"))
        .filter(
            (toxic_lift >= _MIN_ODDS_RATIO * nontoxic_lift)
            & (evidence >= _MIN_EVIDENCE)
        )
        .select(
            "without_fold",
            evidence.alias("evidence"),
            "stem",
            toxic_rate.alias("share"),
        )
    )
    for row in predictive_stems.collect():
        stems_by_fold[row.without_fold].append((row.evidence, row.stem, row.share))
    return stems_by_fold


@dataclass(frozen=True)
class StemOccurrences:
    """A training sample's predictive stems, stem-to-text inverted index, and labels."""

    telling: dict[int | None, list[tuple[float, str, float]]]
    texts_with: dict[str, np.ndarray]
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def gather(cls, sample: DataFrame) -> "StemOccurrences":
        """Collect stem occurrences, but no raw text, from a bounded `text`, `label`, `fold` table.

        Each row counts as independent evidence, so deduplicate `sample` first.
        """
        stems_by_fold = _select_predictive_stems(sample)
        distinct_stems = {
            stem for scored in stems_by_fold.values() for _, stem, _ in scored
        }
        candidates = pa.array(sorted(distinct_stems), pa.string())

        def match_candidates(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches):
                stems, text_ids, stem_ids = _find_stem_occurrences(batch["text"])
                candidate_ids = (
                    pc.index_in(stems, candidates).fill_null(-1).to_numpy()[stem_ids]
                )
                offsets = lengths_to_offsets(
                    np.bincount(text_ids[candidate_ids >= 0], minlength=len(batch))
                )
                matches = pa.ListArray.from_arrays(
                    offsets, candidate_ids[candidate_ids >= 0].astype(np.int32)
                )
                yield batch.select(["label", "fold"]).append_column("found", matches)

        table = map_batches(
            sample, match_candidates, "label int, fold int, found array<int>"
        )
        table = table.toArrow()
        matches = table["found"].combine_chunks()
        candidate_ids = matches.flatten().to_numpy()
        text_ids = pc.list_parent_indices(matches).to_numpy()
        end_offsets = np.cumsum(np.bincount(candidate_ids, minlength=len(candidates)))
        texts_by_stem = zip(
            candidates.to_pylist(),
            np.split(text_ids[np.argsort(candidate_ids)], end_offsets),
        )
        return cls(
            stems_by_fold,
            dict(texts_by_stem),
            table["label"].to_numpy(),
            table["fold"].to_numpy(),
        )

    def lexicon(self, held_out_fold: int | None = None) -> Lexicon:
        """Build a lexicon from the predictive stems needed to cover the toxic texts.

        Benign words in a passage shared by several toxic texts also correlate with toxicity. To
        exclude them, stems are selected greedily by descending evidence. Each one halves the
        residual weight of its texts, and stems whose texts are already covered are skipped.
        """
        predictive_stems = self.telling.get(held_out_fold, self.telling[None])
        is_toxic = (self.folds != held_out_fold) & (self.labels == 1)
        residuals = is_toxic.astype(float)
        strengths: dict[str, float] = {}
        for evidence, stem, toxic_rate in sorted(predictive_stems, reverse=True):
            text_ids = self.texts_with[stem][is_toxic[self.texts_with[stem]]]
            if any(stem[:length] in strengths for length in _STEM_LENGTHS):
                strengths[stem] = toxic_rate
            elif evidence * residuals[text_ids].mean() >= _MIN_EVIDENCE or (
                evidence >= _HIGH_CONFIDENCE_EVIDENCE
                and residuals[text_ids].sum() >= 0.5
            ):
                strengths[stem] = toxic_rate
                residuals[text_ids] /= 2
        return Lexicon(strengths)
