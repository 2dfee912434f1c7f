import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from millspark import cli
from millspark.llm.encoder import Encoder, Vocabulary, resolve_tokenizer_path
from millspark.llm.token_counts import count_tokens, run_token_counts
from tests.llm.corpora import to_multiset, corpus, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *"aZé1 \t\n\r.'<|>\x00\x1c\x85\u00a0\u1680\u2003\u2028\u202f\u205f\u3000\u0301日🙂",
    *["'s", "'ll", " the", "  ", "<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.prove())


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    column = pa.array(["left out", *texts], pa.string())[1:]
    ids, offsets = encoder.encode(column)
    expected = [library(text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(column).tolist() == [len(ids) for ids in expected]


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(tmp_path):
    token_to_id = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.prove(str(tmp_path / "tiny.json"))
    assert set(token_to_id) - set(vocabulary.whole_tokens) == {"abc"}
    assert Encoder(vocabulary).count(pa.array(["abc", "bc"])).tolist() == [2, 1]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.prove(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_counts_bytes_and_tokens_for_every_row(spark, library, rows):
    expected = Counter(
        (i, len((text or "").encode()), len(library(text))) for i, text in rows
    )
    assert to_multiset(count_tokens(corpus(spark, rows)), "*") == expected


def test_job_flags_documents_over_token_limit(spark, library, tiny_plant):
    documents = pq.read_table(f"{tiny_plant}/documents.parquet").to_pylist()
    counts = {row["doc_id"]: len(library(row["text"])) for row in documents}
    actual = to_multiset(
        run_token_counts(spark, tiny_plant), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter((doc_id, n, n > 1024) for doc_id, n in counts.items())


def test_job_runs_from_cli(spark, tiny_plant, target):
    options = ["--source", tiny_plant, "--limit", "0", "--output", target]
    assert (
        cli.main(["token_counts", *options], cli.find_package_jobs("millspark.llm"))
        == 0
    )
    assert set(to_multiset(spark.read.parquet(target), "over_limit")) == {(True,)}
