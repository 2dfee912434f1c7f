import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from millspark.llm import sql
from millspark.llm.exact_duplicates import (
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
    run_exact_duplicates,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

LONG_TEXT = generate_text(1, 4000)
ROWS = [
    (5, LONG_TEXT),
    (3, LONG_TEXT.replace(" ", " \r\n\t")),
    (4, LONG_TEXT + " "),
    (6, LONG_TEXT[2000:] + LONG_TEXT[:2000]),
    (7, "a\x0bb\x0c c"),
    (8, "a b c"),
    (9, "a\u00a0b c"),
    (10, "A b c"),
    (11, "so. " * 500),
    (12, "so. " * 501),
    *make_edge_case_rows(),
]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def find_exact_duplicates_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize_whitespace(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda chunk: length(chunk) % 2],
    ids=["sound", "clashing"],
)
def test_groups_match_brute_force_regardless_of_hash_collisions(spark, fingerprint):
    result_df = find_exact_duplicates(corpus(spark, ROWS), 4, fingerprint).drop(
        "text_hash"
    )
    assert to_multiset(result_df, "*") == Counter(
        find_exact_duplicates_brute_force(ROWS)
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    texts = {1: LONG_TEXT, 2: "Something new. " + LONG_TEXT}
    chunks_df = chunk_texts(corpus(spark, texts.items()))
    chunks = defaultdict(list)
    for row in chunks_df.orderBy("position").collect():
        chunks[row.doc_id].append(row.chunk)
    assert {doc_id: "".join(parts) for doc_id, parts in chunks.items()} == texts
    assert len(chunks[1]) > 10
    assert len(set(chunks[1]) - set(chunks[2])) <= 2
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(chunks_df))


def test_deduplication_preserves_schema_and_keeps_one_row_per_text(spark):
    documents = corpus(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in find_exact_duplicates_brute_force(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(corpus(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_plant):
    expected = run_sql(sql.EXACT_DUPLICATES, sample_plant)
    assert_same_rows(run_exact_duplicates(spark, sample_plant), expected)
