import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from millspark.llm.encoder import resolve_tokenizer_path
from millspark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    run_packed_pieces,
)
from millspark.llm.packing_plan import (
    PackingPlan,
    pack_best_fit,
    find_exact_patterns,
    fit_repeats,
    plan_patterns,
)
from tests.llm.corpora import to_multiset, corpus, make_edge_case_rows


def tokenize_and_chunk(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_valid_sequences(placements, capacity):
    """Count sequences, asserting `(sequence_id, offset, length)` placements are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_exact_patterns_fill_capacity_and_fit_recovers_repeat_counts():
    histogram = np.bincount([7] * 5 + [3] * 5 + [4] * 4 + [2] * 2, minlength=11)
    patterns = find_exact_patterns(histogram)
    repeat_counts = dict(
        zip(map(tuple, patterns.tolist()), fit_repeats(patterns, histogram).round())
    )
    assert repeat_counts == {(7, 3, 0): 5, (4, 4, 2): 2, (4, 3, 3): 0}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_plan_places_every_piece_without_overlap(lengths):
    plan = PackingPlan.fit(np.bincount(np.array(lengths, int), minlength=21))
    count_valid_sequences(
        zip(*plan.place(np.arange(len(lengths))), sorted(lengths)), 20
    )


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_uses_mostly_fitted_patterns_and_is_near_optimal(scale):
    lengths = np.random.default_rng(0).lognormal(5.2, 0.8, 20_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513) * scale
    n_fitted, n_residual = (
        sum(p.repeats for p in patterns) for patterns in plan_patterns(histogram)
    )
    assert n_fitted > 20 * n_residual
    assert n_fitted + n_residual <= 1.001 * scale * lengths.sum() / 512


def test_best_fit_chooses_smallest_sufficient_gap():
    histogram = np.bincount([7, 6, 3, 2], minlength=11).tolist()
    assert {p.parts for p in pack_best_fit(histogram)} == {
        ((7, 1), (3, 1)),
        ((6, 1), (2, 1)),
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_packed_sequences_preserve_document_tokens(spark, rows):
    packed = pack_pieces(split_into_pieces(corpus(spark, rows), 100), 100)
    assert to_multiset(packed, "doc_id", "piece", "start", "length", "ids") == Counter(
        tokenize_and_chunk(rows, 100)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed_rows = packed.collect()
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in packed_rows
    )
    count_valid_sequences(
        ((p.sequence_id, p.offset, p.length) for p in packed_rows), 100
    )


def test_packs_duplicate_rows_with_skewed_length_across_buckets(spark):
    conflicting_columns = {
        name: lit("x") for name in ("row", "serial", "lot", "number", "place", "offset")
    }
    pieces = (
        spark.range(250_000)
        .select(lit(3).alias("length"))
        .withColumns(conflicting_columns)
    )
    packed = pack_pieces(pieces, 10).select("sequence_id", "offset", "length").toArrow()
    assert count_valid_sequences(zip(*packed.to_pydict().values()), 10) == 83_334


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(spark.range(9, 12).toDF("length"), 10)


def test_job_packs_sample_data_near_optimally(spark, sample_plant):
    documents = pq.read_table(f"{sample_plant}/documents.parquet").to_pylist()
    pieces = list(
        tokenize_and_chunk([(row["doc_id"], row["text"]) for row in documents], 2048)
    )
    packed_rows = run_packed_pieces(spark, sample_plant).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    n_sequences = count_valid_sequences(
        ((p.sequence_id, p.offset, p.length) for p in packed_rows), 2048
    )
    assert n_sequences <= sum(p.length for p in packed_rows) / 2048 + 2
