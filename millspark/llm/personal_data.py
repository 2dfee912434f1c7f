"""Detect and redact PII using regex candidate generators and a boosted tree classifier.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
redacted. All other candidates are classified by format and context. The trees are compiled to a SQL
expression, so a corpus is redacted in one pass using built-in Spark functions, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    expr,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from millspark.llm.array_expressions import (
    paged_substring,
    let,
    split_into_pages,
    running,
)
from millspark.llm.boosting import BoostedTrees, Calibration, out_of_fold_margins
from millspark.llm.corpus import select_keyed_texts, read_table, sanitize_text
from millspark.llm.personal_candidates import PII_TYPES, find_candidate_spans
from millspark.llm.personal_examples import generate_synthetic_examples

_NUM_FOLDS = 3
# A threshold that no probability reaches.
_UNREACHABLE_THRESHOLD = 2.0


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision."""
    thresholds = np.unique(np.append(probabilities[probabilities >= 0.5], 0.5))
    for threshold in thresholds:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


@dataclass(frozen=True)
class PersonalDataModel:
    """A calibrated boosted tree classifier for candidate spans, with a threshold per PII type."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, precision: float = 0.98, max_rows: int = 50_000
    ) -> "PersonalDataModel":
        """Train on at most `max_rows` candidates from texts annotated with ground-truth `spans`.

        A candidate is positive if it lies within a span (`kind`, `start`, `end`) of the same kind.
        Calibration and thresholds are fitted on out-of-fold margins, with folds grouped by text.
        """

        def contains_candidate(span: Column) -> Column:
            candidate = col("candidate")
            is_contained = (span["start"] <= candidate["start"]) & (
                candidate["end"] <= span["end"]
            )
            return is_contained & (span["kind"] == candidate["kind"])

        candidates = (
            annotated.select(sanitize_text().alias("text"), "spans")
            .select("*", explode(find_candidate_spans(col("text"))).alias("candidate"))
            .filter(~col("candidate.certain"))
            .select(
                xxhash64("text").alias("draw"),
                "candidate.kind",
                "candidate.features",
                coalesce(exists("spans", contains_candidate), lit(False)).alias(
                    "label"
                ),
            )
        )
        sample = candidates.orderBy(candidates.columns).take(max_rows)
        if not sample:
            raise ValueError("the annotated texts hold no proposal to learn from")
        text_hashes, kinds, x, labels = map(np.array, zip(*sample))
        margins = out_of_fold_margins(x, labels, text_hashes % _NUM_FOLDS)
        calibration = Calibration.fit(margins, labels)
        thresholds = {
            kind: _threshold_for_precision(
                calibration(margins[mask]), labels[mask], precision
            )
            for kind, mask in ((kind, kinds == kind) for kind in PII_TYPES)
        }
        return cls(BoostedTrees.fit(x, labels), calibration, thresholds)

    def probabilities(self, candidates_col: str) -> Column:
        """Return each candidate's calibrated probability in the named array column; 1 if certain."""
        features = [
            f"c.features[{index}]" for index in range(self.trees.features.max() + 1)
        ]
        margin = f"if(c.certain, null, {self.trees.margin_sql(features)})"
        probability = f"if(m is null, 1d, {self.calibration.sql('m')})"
        return expr(
            f"transform(transform({candidates_col}, c -> {margin}), m -> {probability})"
        )

    def selects(self, span: Column) -> Column:
        threshold = coalesce(
            *(when(span["kind"] == k, t) for k, t in self.thresholds.items())
        )
        return span["certain"] | (span["probability"] >= threshold)


def _with_probability(candidate: Column, probability: Column) -> Column:
    fields = (
        candidate[name].alias(name) for name in ("kind", "start", "end", "certain")
    )
    return struct(*fields, probability.alias("probability"))


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, breaking ties by longest first, then `certain` first."""

    def with_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["certain"], span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return running(array_prepend(spans["end"], 0), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop uncertain spans that are contained in another span."""
    return let(
        _running_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(pages: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = paged_substring(pages, max_ends[i], span["start"])
            return when(span["end"] > max_ends[i], concat(prefix, placeholder))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    redacted = let(
        split_into_pages(text),
        lambda pages: let(_running_max_ends(spans), lambda ends: redact(pages, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return `doc_id`, the detected PII `spans` and the `redacted` text for every row.

    A span has `kind`, `start`, `end` (code points, exclusive), `certain` and `probability`. Spans
    marked `certain` are always kept, even if they overlap; others are dropped if contained in a
    kept span. Null text is treated as empty and has no spans. Null ids and duplicate rows are
    preserved.
    """
    scored = zip_with(
        "candidates", model.probabilities("candidates"), _with_probability
    )
    selected = _sort_spans(F.filter(scored, lambda span: model.selects(span)))
    return (
        select_keyed_texts(documents)
        .withColumn("candidates", find_candidate_spans(col("text")))
        .withColumn("spans", let(selected, _drop_nested_spans))
        .select(
            "doc_id",
            "spans",
            _redact_spans(col("text"), col("spans")).alias("redacted"),
        )
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated "kind:start:end" entries, ordered by kind and then start."""

    def format_kind(kind: str) -> Column:
        kind_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return transform(
            kind_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return concat_ws(",", *map(format_kind, PII_TYPES))


def run_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts of well-formed PII by type, and all spans to redact."""
    model = PersonalDataModel.fit(generate_synthetic_examples(spark))
    redacted = redact_personal_data(read_table(spark, source, "documents"), model)

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return redacted.withColumn(
        "base", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(_format_spans(col("base")), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
