import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from millspark.llm.personal_data import (
    PersonalDataModel,
    redact_personal_data,
    run_personal_data,
)
from millspark.llm.personal_examples import generate_synthetic_examples
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    get_physical_plan,
)

# All addresses and numbers in this module are synthetic test data.
REDACTIONS = {
    "🙂 ann.b+x@mail.example.org, 10.0.0.255!": "🙂 [EMAIL], [IP]!",
    "pay 4111 1111 1111 1111 or +1 (555) 010-9999.": "pay [CARD] or [PHONE].",
    "at 27.204.213.132 4111111111111111 now": "at [IP] [CARD] now",
    "or +1 (555) 210-9999 4111111111111111 now": "or [PHONE] [CARD] now",
    "write to anna [at] example [dot] com today": "write to [EMAIL] today",
    "The host is 2001:db8:85a3::8a2e:7334.": "The host is [IP].",
    "ring (212) 555-0142 soon": "ring [PHONE] soon",
    "Phone: 2125550142": "Phone: [PHONE]",
}
NON_PII_TEXTS = [
    "Order no. 2125550142",
    "On 2024-03-01 at 12:30:45, version 2.0 cost 1.250.000",
    "neither 4111111111111112 nor 300.1.2.3 nor +12 345",
    "we met at home.Then we left",
]


def passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def find_valid_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PersonalDataModel.fit(generate_synthetic_examples(spark))


def test_redacts_pii_and_preserves_similar_non_pii(spark, model):
    expected = [*REDACTIONS.values(), *NON_PII_TEXTS]
    redacted_df = redact_personal_data(
        corpus(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS])), model
    )
    assert [row.redacted for row in redacted_df.orderBy("doc_id").collect()] == expected


def test_rule_based_spans_match_reference_regexes(spark, model):
    numbers = ["1", "25", "256", "007", "1.2.3", "4111111111111111", "+49 30"]
    fragments = [*"a_@@..+- ()é🙂\n", "b.c", *numbers]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(800)]
    rows += [
        (800, "a@b.c_d@e.f"),
        (801, "x@y.z 1.1.1.1 " * 3000),
        *make_edge_case_rows(),
    ]
    actual = Counter(
        (row.doc_id, tuple(sorted(span[:3] for span in row.spans if span.certain)))
        for row in redact_personal_data(corpus(spark, rows), model).collect()
    )
    assert actual == Counter(
        (i, tuple(sorted(find_valid_pii_spans(text)))) for i, text in rows
    )


def test_long_inputs_avoid_stack_overflow_and_catastrophic_backtracking(spark, model):
    texts = ["7" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "x@y" + ".z" * 100_000]
    redacted_df = redact_personal_data(corpus(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert [row.redacted for row in redacted_df.collect()] == [*texts[:3], "[EMAIL]"]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    examples = generate_synthetic_examples(spark, 1500, first_id=1_000_000).collect()
    redacted_df = redact_personal_data(
        corpus(spark, enumerate(row.text for row in examples)), model
    )
    flagged_ids = {row.doc_id for row in redacted_df.where(size("spans") > 0).collect()}
    expected_ids = {i for i, row in enumerate(examples) if row.spans}
    assert len(flagged_ids & expected_ids) >= 0.95 * max(
        len(flagged_ids), len(expected_ids)
    )


def test_empty_input_returns_no_rows_and_fit_raises(spark, model):
    assert redact_personal_data(corpus(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="no proposal"):
        PersonalDataModel.fit(generate_synthetic_examples(spark, 0))


def test_job_reports_pii_spans_without_python_udfs_or_shuffle(spark, sample_plant):
    expected = Counter()
    for row in pq.read_table(f"{sample_plant}/documents.parquet").to_pylist():
        spans = find_valid_pii_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[row["doc_id"], *counts, digest, bool(spans)] += 1
    result_df = run_personal_data(spark, sample_plant)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result_df))
    assert (
        to_multiset(result_df.withColumn("spans", col("spans") != ""), "*") == expected
    )
