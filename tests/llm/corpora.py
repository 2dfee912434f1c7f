"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = (
    "ba be bi bo ku la le mi mo na ne pa ri ro sa se ta ti vu zo ñe ça ßu".split()
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_hash count kept score n_rows node words position start length whole row listed".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicate rows and IDs, and int64 limits."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, generate_text(904, 30_000)),
        *[(905, generate_text(905, 90))] * 3,
        (906, generate_text(906, 70)),
        (906, generate_text(907, 70)),
        (None, generate_text(908, 80)),
        (None, generate_text(905, 90)),
        (None, None),
        (-(2**63), "日本語のテキスト🙂" * 40),
        (2**63 - 1, "x" * 3000),
    ]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame of `(id, text)` rows plus columns with conflicting names."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
