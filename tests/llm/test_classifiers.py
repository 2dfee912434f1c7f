import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from millspark.llm.boosting import BoostedTrees, Calibration
from millspark.llm.factorisation import FactorisationMachine, SparseRows
from millspark.llm.lexicon import Lexicon, StemOccurrences
from millspark.llm.quality import QualityModel, run_quality_scores, score_quality
from millspark.llm.toxicity import (
    FEATURE_NAMES,
    ToxicityModel,
    drop_toxic,
    run_toxicity_scores,
    score_toxicity,
    extract_toxicity_features,
)
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
)

# Labels that must be ignored: null, out of range, conflicting, or without a matching document.
EDGE_CASE_LABELS = [(901, None), (902, 7), (905, 0), (905, 1), (None, 1), (777_777, 1)]
CLASSIFIERS = {
    "toxicity": (ToxicityModel, score_toxicity, 0.0),
    "quality": (QualityModel, score_quality, 0.5),
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_boosted_trees_learn_interaction_and_sql_scores_match(spark):
    x = np.random.default_rng(0).random((1500, 3))
    labels = (x[:, 0] > 0.3) & (x[:, 1] < 0.6) | (x[:, 2] > 0.9)
    trees = BoostedTrees.fit(x[:1000], labels[:1000])
    margins = trees.margins(x[1000:])
    assert ((margins > 0) == labels[1000:]).mean() > 0.97
    calibration = Calibration.fit(margins, labels[1000:])
    features_df = spark.createDataFrame(
        x[1000:].tolist(), "a double, b double, c double"
    )
    scores = features_df.selectExpr(f"{trees.margin_sql('abc')} AS m").selectExpr(
        calibration.sql("m")
    )
    assert [score for (score,) in scores.collect()] == pytest.approx(
        calibration(margins)
    )


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(np.arange(5.0), np.array([0, 1, 0, 1, 1]))
    assert calibration(np.array([-9, 0, 0.5, 1, 2, 3, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_factorisation_machine_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 9))
    features = np.array([1, 4, 7, 8])
    values = rng.random(4)
    terms = (weights[:, features] * values).T
    expected = (
        0.5 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    rows = SparseRows(np.array([0, 4]), features, values)
    assert FactorisationMachine(0.5, weights).margins(rows) == pytest.approx([expected])


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    model = FactorisationMachine.fit(rows, np.array([0, 1, 1, 0]), 4)
    assert (model.margins(rows) > 0).tolist() == [False, True, True, False]


def test_toxicity_features_detect_obfuscation_and_respect_document_boundaries():
    # The toxic text is synthetic test data.
    texts = ["YOU are an 1d.i0t!!", "what a stuuupid rule", "you", ""]
    rows = [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_toxicity_features(pa.array(texts), Lexicon({}))
    ]
    assert [row["listed_density"] for row in rows] == [0.25, 0.25, 0, 0]
    assert [row["disguised_abuse"] for row in rows] == [1, 1, 0, 0]
    assert [row["second_person_closeness"] for row in rows] == [1 / 3, 0, 0, 0]
    assert [rows[0][name] for name in ("shouted_words", "exclamations")] == [0.25, 0.25]


def test_learns_unknown_insults_and_detects_them_at_end_of_long_text(spark):
    rng = random.Random(0)

    def generate_insults():
        return "".join(" grxq" + "".join(rng.sample("bcdfghjk", 4)) for _ in range(3))

    rows = [
        (i, generate_text(i, 60) + (generate_insults() if i % 6 == 0 else ""))
        for i in range(400)
    ]
    labels = create_labels_df(
        spark, [(i, int(i % 6 == 0)) for i in range(300)] + EDGE_CASE_LABELS
    )
    documents = corpus(
        spark,
        [
            *rows,
            (600, generate_text(600, 20_000) + generate_insults()),
            *make_edge_case_rows(),
        ],
    )
    clean_df = drop_toxic(documents, ToxicityModel.fit(documents, labels))
    assert clean_df.dtypes == documents.dtypes
    expected = [i for i in range(400) if i % 6] + [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert to_multiset(clean_df, "doc_id") == Counter(zip(expected))


@pytest.mark.parametrize("n_edits", [0, 20])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark, n_edits):
    # The toxic text is synthetic test data.
    rows = [
        (i, generate_text(i, 60) + " grxqul vrzhak" * (i % 6 == 0)) for i in range(420)
    ]
    original = generate_text(1000, 8000) + " you stupid worthless idiot"
    duplicates = [(i, edited(original, i, n_edits)) for i in range(1000, 1150)]
    labels = [(i, int(i % 6 == 0)) for i in range(300)] + [
        (i, 1) for i, _ in duplicates
    ]
    model = ToxicityModel.fit(
        corpus(spark, rows + duplicates), create_labels_df(spark, labels)
    )
    clean_df = drop_toxic(corpus(spark, rows[300:]), model)
    assert to_multiset(clean_df, "doc_id") == Counter(
        zip(i for i in range(300, 420) if i % 6)
    )


def test_collects_all_predictive_stems_without_truncation(spark):
    # The toxic text is synthetic test data.
    words = [
        "grxq" + "".join(suffix)
        for suffix in combinations("abcdefghijklmnopqrstuvw", 5)
    ]
    rows = [(" ".join(words), 1, i % 5) for i in range(10)]
    rows += [(generate_text(i, 20), 0, i % 5) for i in range(90)]
    stems = StemOccurrences.gather(
        spark.createDataFrame(rows, "text string, label int, fold int")
    )
    assert Counter(len(stems.texts_with.get(word, ())) for word in words) == {
        10: len(words)
    }


def test_training_keeps_near_duplicates_with_different_labels(spark):
    # The toxic text is synthetic test data.
    rows = [(i, generate_text(i // 2, 200) + " grxqul" * (i % 2)) for i in range(160)]
    labels = create_labels_df(spark, [(i, i % 2) for i in range(120)])
    model = ToxicityModel.fit(corpus(spark, rows), labels)
    clean_df = drop_toxic(corpus(spark, rows[120:]), model)
    assert to_multiset(clean_df, "doc_id") == Counter(zip(range(120, 160, 2)))


def test_quality_model_learns_from_metadata_within_sample_limits(spark):
    site = when(col("doc_id") % 2 == 1, "edited")
    documents = corpus(
        spark, [(i, generate_text(i % 5, 50)) for i in range(300)]
    ).withColumn("site", site)
    labels = create_labels_df(spark, [(i, i % 2) for i in range(200)])
    model = QualityModel.fit(
        documents, labels, ["site"], max_rows=150, max_entries=5000
    )
    scores = score_quality(documents, model).collect()
    assert all(round(row.score) == row.doc_id % 2 for row in scores)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fits_and_scores_edge_case_rows(spark, name):
    model_cls, score_fn, _ = CLASSIFIERS[name]
    documents = corpus(spark, make_edge_case_rows())
    model = model_cls.fit(
        documents,
        create_labels_df(spark, [(903, 0), (904, 1), (906, 1), *EDGE_CASE_LABELS]),
    )
    scores = score_fn(documents, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[901] == dict(scores)[902]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_empty_input_returns_constant_model_and_no_rows(spark, name):
    model_cls, score_fn, default_score = CLASSIFIERS[name]
    model = model_cls.fit(corpus(spark, []), create_labels_df(spark, []))
    assert score_fn(corpus(spark, []), model).count() == 0
    assert {
        row.score
        for row in score_fn(corpus(spark, make_edge_case_rows()), model).collect()
    } == {default_score}


@pytest.mark.parametrize(
    ("job", "label", "parts", "part", "least_f1"),
    [
        (run_toxicity_scores, "toxic", 4, 2, 0.9),
        (run_quality_scores, "quality", 3, 1, 0.99),
    ],
)
def test_job_meets_min_f1_without_leaking_held_out_labels(
    spark, data_dir, tmp_path, job, label, parts, part, least_f1
):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % parts == part
    }
    flipped_labels = [
        row | {label: row[label] ^ (row["doc_id"] in ground_truth)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )
    scored = [
        row for row in job(spark, str(tmp_path)).collect() if row.doc_id in ground_truth
    ]
    assert all(row.held_out for row in scored)
    true_positives = sum(row.predicted & ground_truth[row.doc_id] for row in scored)
    assert (
        2
        * true_positives
        / sum(row.predicted + ground_truth[row.doc_id] for row in scored)
        >= least_f1
    )
