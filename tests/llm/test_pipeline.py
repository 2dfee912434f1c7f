import zlib
from collections import Counter

import pytest

import corpus_pipeline
from millspark.llm.packing import assemble_sequences, split_into_pieces
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(5000, 30)
# The toxic text is synthetic test data.
TOXIC_SUFFIX = " you stupid worthless idiot"
LABELLED_ROWS = [
    (i, generate_text(i, 80) + TOXIC_SUFFIX * (i % 5 == 0)) for i in range(100)
]
INJECTED_ROWS = [
    (200, generate_text(200, 300) + TOXIC_SUFFIX),
    (201, generate_text(200, 300)),
    (202, generate_text(1, 80).replace(" ", "\n")),
    (203, edited(generate_text(200, 300), 1, 2)),
    (204, f"{generate_text(204, 50)} {BENCHMARK_ITEM}"),
]


def write_source(spark, source_dir, rows, items, labels):
    corpus(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    corpus(spark, items, "item_id").write.parquet(f"{source_dir}/benchmark.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rows = LABELLED_ROWS + INJECTED_ROWS + make_edge_case_rows()
    labels = [(i, int(i % 5 == 0)) for i, _ in LABELLED_ROWS]
    return write_source(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, BENCHMARK_ITEM)], labels
    )


def test_each_stage_removes_expected_documents(spark, source, tmp_path):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    removed_by_stage = {}
    for name, stage in filter_stages:
        stage(spark, docs, source).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.dtypes == docs.dtypes
        removed_by_stage[name], docs = (
            to_multiset(docs, "doc_id") - to_multiset(filtered_df, "doc_id"),
            filtered_df,
        )
    assert removed_by_stage == {
        "toxicity": Counter(zip([*range(0, 100, 5), 200])),
        "exact_dedup": Counter(zip([202, 902, 905, 905, None, None])),
        "near_dedup": Counter(zip([203])),
        "decontamination": Counter(zip([204])),
    }
    assert to_multiset(
        pack(spark, docs, source).filter("piece = 0"), "doc_id"
    ) == to_multiset(docs, "doc_id")
    end_to_end_df = corpus_pipeline.run(spark, source)
    assert to_multiset(end_to_end_df.filter("piece = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_pack_stage_preserves_token_ids_for_sequence_assembly(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    packed = corpus_pipeline.pack(spark, docs, source)
    columns = "doc_id", "piece", "ids"
    assert to_multiset(packed, *columns) == to_multiset(
        split_into_pieces(docs), *columns
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [], [])).count()
        == 0
    )
