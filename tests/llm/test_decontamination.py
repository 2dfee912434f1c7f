import random
import re
from collections import Counter

import pytest

from millspark.llm import sql
from millspark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    run_benchmark_contamination,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (10, "Été short item"),
    (2, "lonely"),
    (3, None),
    (4, "?!"),
    (None, "an item that has no id at all here"),
    (5, generate_text(905, 90)),
]
ROWS = [
    (1, "Before: ONE, two; three-four five six seven eight nine ten. After"),
    (2, "one two three four five six seven eight nine"),
    (3, "two three four five six seven eight nine ten eleven twelve"),
    (4, "Été SHORT item and lonely"),
    (5, "été short item"),
    (6, "so an item that has no id at all here"),
    *make_edge_case_rows(),
]


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def find_contamination_brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, item_tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                item_tokens[start : start + window], set()
            ).add(item_id)
    for doc_id, doc_tokens in ((doc_id, words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_tokens) - size + 1):
                if doc_tokens[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[doc_tokens[start : start + size]]
        yield doc_id, len(doc_tokens), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(matched_ids - {None}))


def find_contamination_by_winnowing(spark, rows, items, window, **options):
    results = find_contamination(
        corpus(spark, rows), corpus(spark, items, "item_id"), window, **options
    ).collect()
    assert all(row.contaminated == (row.n_hit > 0) for row in results)
    for row in results:
        hit_positions = tuple(
            position for start, end in row.spans for position in range(start, end)
        )
        yield row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row["items"])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handcrafted_cases_match_brute_force(spark, broadcast_bytes):
    actual = Counter(
        find_contamination_by_winnowing(
            spark, ROWS, BENCHMARK_ITEMS, 10, broadcast_bytes=broadcast_bytes
        )
    )
    assert actual == Counter(find_contamination_brute_force(ROWS, BENCHMARK_ITEMS, 10))
    hit_counts = {row[0]: row[2] for row in actual}
    assert [hit_counts[doc_id] for doc_id in range(1, 7)] == [10, 0, 11, 4, 0, 9]


@pytest.mark.parametrize("window", [1, 6, 10, 13])
def test_finds_all_shared_ngrams_with_tied_hashes(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(70)))) for i in range(150)]
    items = [
        (i, " ".join(rng.choices("ab", k=rng.randrange(7, 25)))) for i in range(12)
    ]
    actual = find_contamination_by_winnowing(spark, rows, items, window)
    assert Counter(actual) == Counter(
        find_contamination_brute_force(rows, items, window)
    )


def test_drop_contaminated_preserves_schema_and_clean_rows(spark):
    documents = corpus(spark, ROWS)
    clean_df = drop_contaminated(documents, corpus(spark, BENCHMARK_ITEMS, "item_id"))
    assert clean_df.dtypes == documents.dtypes
    expected = Counter(
        (row[0],)
        for row in find_contamination_brute_force(ROWS, BENCHMARK_ITEMS, 10)
        if not row[2]
    )
    assert to_multiset(clean_df, "doc_id") == expected


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (ROWS, [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    actual = find_contamination_by_winnowing(spark, rows, items, 10)
    assert Counter(actual) == Counter(find_contamination_brute_force(rows, items, 10))


def test_job_matches_reference_sql_and_scans_documents_once(spark, sample_plant):
    result_df = run_benchmark_contamination(spark, sample_plant)
    plan = get_physical_plan(result_df)
    assert plan.count("documents.parquet") == 1
    assert not re.search("Python|Pandas|Arrow", plan)
    assert_same_rows(result_df, run_sql(sql.BENCHMARK_CONTAMINATION, sample_plant))
