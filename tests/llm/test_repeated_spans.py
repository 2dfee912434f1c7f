import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millspark.llm.arrays import flatten_to_bytes
from millspark.llm.collection_bwt import CollectionBwt
from millspark.llm.repeated_spans import remove_repeated_spans, run_repeated_spans
from millspark.llm.segments import segment_bounds
from tests.llm.corpora import to_multiset, corpus, make_edge_case_rows, generate_text


def remove_spans_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                is_repeated[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~is_repeated].tobytes()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), remaining_bytes


def remove_spans_by_suffix_sorting(spark, rows, window, **options):
    for row in remove_repeated_spans(corpus(spark, rows), window, **options).collect():
        yield row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=9), min_size=1, max_size=6))
def test_bwt_matches_naive_suffix_sort(strings):
    index = CollectionBwt.begin(*flatten_to_bytes(pa.array(strings)))
    for count in (1, 3, 20):
        index.insert_columns(count)
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix((a[0], b[0]))) for a, b in zip(suffixes, suffixes[1:])
    ]
    rows = sorted((n, i, row) for row, (suffix, n, i) in enumerate(suffixes) if suffix)
    assert index.lcp.tolist() == [0, *lcp_lengths, 0]
    assert index.suffix_rows().tolist() == [row for _, _, row in rows]
    assert index.symbols.tolist() == [
        ord(strings[n][i - 1]) if i else 255 for _, n, i in suffixes
    ]


@pytest.mark.parametrize("anchor", [3, 7, 12])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(anchor):
    rng, window = random.Random(anchor), 12
    texts = ["".join(rng.choices("ab", k=n)) for n in (0, 11, 12, 13, 70_000, 0, 500)]
    data, offsets = flatten_to_bytes(pa.array(texts))
    raw = data.tobytes()
    starts = []
    anchor_offsets = {}
    for _, start, end, anchor_pos in zip(
        *segment_bounds(data, offsets, window, anchor)
    ):
        for i in range(start, end - window + 1):
            starts.append(i)
            assert (
                anchor_offsets.setdefault(raw[i : i + window], anchor_pos - i)
                == anchor_pos - i
            )
    assert starts == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - window + 1)
    ]


def test_window_boundaries_and_edge_case_rows_match_brute_force(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=1200))
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[400:799]}>"),
        (4, f"[{passage[400:799]}]"),
        (5, passage[800:1000]),
        (6, passage[1000:]),
        (7, passage[800:]),
        (8, "y" * 400),
        (9, "z" * 401),
        (10, "é" + generate_text(1, 100) + "é"),
        (11, "©" + generate_text(1, 100) + "è"),
        *make_edge_case_rows(),
    ]
    actual = Counter(remove_spans_by_suffix_sorting(spark, rows, 400))
    assert actual == Counter(remove_spans_brute_force(rows, 400))
    spans = {doc_id: removed for doc_id, removed, _ in actual}
    assert [spans[i] for i in (1, 3, 7, 8, 9)] == [((1, 401),), (), (), (), ((0, 401),)]


def test_splitting_skewed_anchor_groups_preserves_result(spark):
    rng = random.Random(1)
    shared_text = generate_text(2, 40)[:39]
    affixes = ("".join(rng.choices("abc", k=6)) for _ in range(400))
    rows = [(i, next(affixes) + shared_text + next(affixes)) for i in range(200)]
    actual = remove_spans_by_suffix_sorting(
        spark, rows, 44, max_group=2, columns_per_pass=40
    )
    assert Counter(actual) == Counter(remove_spans_brute_force(rows, 44))


def test_empty_input_returns_no_rows(spark):
    assert not list(remove_spans_by_suffix_sorting(spark, [], 400))


def test_job_matches_brute_force_on_sample_data(spark, tiny_plant):
    documents = pq.read_table(f"{tiny_plant}/documents.parquet").to_pylist()
    expected = Counter()
    for doc_id, spans, remaining_bytes in remove_spans_brute_force(
        [(r["doc_id"], r["text"]) for r in documents], 400
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected[
            doc_id, len(remaining_bytes) + n_removed, n_removed, len(spans), digest
        ] += 1
    assert to_multiset(run_repeated_spans(spark, tiny_plant), "*") == expected
