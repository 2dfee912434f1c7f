from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millspark.llm.crowds import find_group_cores, find_outlier_nodes
from millspark.llm.lsh_forest import LshForest
from millspark.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    run_near_duplicates,
)
from millspark.llm.shingles import ShingleSets
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
)

COLUMNS = "doc_id", "class_id", "n_links", "class_size", "kept"


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def find_near_duplicates_brute_force(rows):
    shingle_sets = []
    for words in ((text or "").lower().split() for _, text in rows):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees.update((i, j))
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for i, members in enumerate(components):
        representative = min(members, key=lambda m: (rows[m][0] is None, rows[m][0], m))
        yield rows[i][0], rows[representative][0], degrees[i], len(
            members
        ), i == representative


def make_near_duplicate_cluster():
    """Build a large cluster with a dense core, near-threshold texts and exact duplicates of both."""
    texts = [
        edited(generate_text(7, 400), i, [1, 1, 1, 2, 4, 7, 9][i % 7])
        for i in range(140)
    ]
    return list(enumerate(texts + texts[:20], 1000))


def make_templated_texts(unique_counts):
    """Build one text per count, with 96 shared shingles plus that many unique shingles."""
    template = make_numbered_words("t", 0, 100)
    return [
        f"{template} {make_numbered_words(f'own{i}x', 0, count)}"
        for i, count in enumerate(unique_counts)
    ]


def create_single_group_df(spark, texts):
    rows = [
        (node, 1, len(text.split()) - 4, text, [0]) for node, text in enumerate(texts)
    ]
    schema = "node long, n_rows long, n_shingles long, text string, leaders array<long>"
    return spark.createDataFrame(rows, schema)


def test_edge_counts_and_components_match_brute_force(spark):
    rows = [
        (1, make_numbered_words("a", 0, 104)),
        (2, make_numbered_words("a", 0, 84)),
        (3, make_numbered_words("b", 0, 104)),
        (4, make_numbered_words("b", 0, 83)),
        *(
            (10 + step, make_numbered_words("c", 10 * step, 104 + 10 * step))
            for step in range(9)
        ),
        (30, "Two words"),
        (31, " two\nWORDS "),
        (32, "two words more"),
        *make_edge_case_rows(),
    ]
    actual = to_multiset(jaccard_join(corpus(spark, rows)), *COLUMNS)
    assert actual == Counter(find_near_duplicates_brute_force(rows))
    component_ids = {row[0]: row[1] for row in actual}
    assert [component_ids[i] for i in (2, 4, 18, 31, 32, 902)] == [
        1,
        4,
        10,
        30,
        32,
        902,
    ]


def test_counts_each_edge_once_across_blocks(spark):
    result_df = jaccard_join(
        corpus(spark, make_near_duplicate_cluster()), block_size=16
    )
    assert to_multiset(result_df, *COLUMNS) == Counter(
        find_near_duplicates_brute_force(make_near_duplicate_cluster())
    )


def test_outliers_still_match_texts_with_fewer_unique_shingles(spark):
    rows = list(
        enumerate(
            make_templated_texts([0, 3, 11, 12, 12, *[13, 14, 21, 22, 24, 25, 40] * 12])
        )
    )
    result_df = jaccard_join(corpus(spark, rows), block_size=4)
    assert to_multiset(result_df, *COLUMNS) == Counter(
        find_near_duplicates_brute_force(rows)
    )


def test_flags_outliers_only_when_pairwise_similarity_is_below_threshold(spark):
    # Two texts with 12 unique shingles each have Jaccard similarity 96 / 120, which is a match.
    nodes = create_single_group_df(spark, make_templated_texts([12, 13] * 10))
    assert to_multiset(
        find_outlier_nodes(nodes, LshForest(), block_size=4), "node"
    ) == Counter(zip(range(1, 20, 2)))


@pytest.mark.parametrize("mutual", [True, False])
def test_near_duplicates_form_one_core_when_original_is_absent(spark, mutual):
    original = make_numbered_words("w", 0, 120)
    texts = [
        edited(original, 0, 9),
        *(edited(original, seed, 1) for seed in range(1, 60)),
    ]
    members = find_group_cores(
        create_single_group_df(spark, texts), LshForest(), block_size=8, mutual=mutual
    )
    assert to_multiset(members, "node") == Counter(zip(range(1, 60)))


def test_deduplication_preserves_schema_and_keeps_one_row_per_component(spark):
    rows = make_near_duplicate_cluster() + make_edge_case_rows()
    documents = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(documents, block_size=16)
    assert deduplicated_df.dtypes == documents.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in find_near_duplicates_brute_force(rows) if row[4]
    )


@pytest.mark.parametrize("smaller", [(0, 84), (11, 115)], ids=["contained", "shifted"])
@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_prefix_lengths_meet_target_recall_at_similarity_threshold(smaller, recall):
    forest = LshForest(recall=recall, n_trees=8)
    n_pairs = 1500
    texts = [
        make_numbered_words(f"t{i}w", *span)
        for span in (smaller, (0, 104))
        for i in range(n_pairs)
    ]
    shingle_sets = ShingleSets.hashed(pa.array(texts), 5)
    left_signatures, right_signatures = np.split(forest.min_hashes(shingle_sets), 2)
    prefix_lengths = forest.prefix_lengths(
        left_signatures, shingle_sets.sizes[:n_pairs]
    )
    match_lengths = (
        np.logical_and.accumulate(left_signatures == right_signatures, axis=2)
        .sum(axis=2)
        .max(axis=1)
    )
    assert len(set(prefix_lengths)) > 1
    assert (
        (match_lengths >= prefix_lengths).mean()
        >= recall
        > (match_lengths >= prefix_lengths + 2).mean()
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="too few trees"):
        LshForest(threshold=0.1, n_trees=4)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, sample_plant):
    documents = pq.read_table(f"{sample_plant}/documents.parquet").to_pylist()
    expected = Counter(
        find_near_duplicates_brute_force(
            [(row["doc_id"], row["text"]) for row in documents]
        )
    )
    assert to_multiset(run_near_duplicates(spark, sample_plant), "*") == expected
