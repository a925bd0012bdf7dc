"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closecall.frames import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ho", "wi", "le"],
    "bb": ["stra", "ech", "würz", "ung", "pf", "keit", "ös", "ber"],
    "cc": ["да", "ро", "жи", "ск", "но", "ва", "ет", "пр"],
}
# Names that the operators use for intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "key_",
        "Found",
        "best",
        "part",
        "offset",
        "draw",
        "cell",
        "extra",
        "count",
        "bytes",
    ),
    *(
        "digest",
        "content",
        "salt",
        "node",
        "size",
        "rate",
        "row",
        "start",
        "a.b",
        "two words",
    ),
)


def get_sample_folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate ``num_words`` random words as ten-word sentences, one per line."""
    words = make_words(seed, num_words, lang)
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: Sequence, *overwritten_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except for ``overwritten_columns``."""
    assert rows
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert {row[name] for row in rows} == {f"own {name}"}


def count_by_fields(rows: Iterable, *fields: str) -> Counter:
    """Count rows by the given fields, for comparisons that ignore order but not duplicates."""
    return Counter(tuple(row[field] for field in fields) for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\r\n\n ", "aa", "web"),
    (4, "Two words", "aa", None),
    (5, "TWO  WORDS", None, "web"),
    (6, "two words", "aa", "books"),
    (7, "Éa 12 \x00 \U0001f600   it's", "bb", "books"),
    (8, "éa 12 \x00 \U0001f600   IT'S", "bb", "Éditions"),
    (9, make_prose(9), "aa", "web"),
    (9, make_prose(9), "aa", "web"),
    (9, make_prose(10, lang="bb"), "bb", "web"),
    (None, make_prose(11, lang="cc"), "cc", "books"),
    (None, make_prose(9), "aa", None),
    (None, None, None, None),
    (-(2**63), "1234 !!", "aa", "web"),
    (2**63 - 1, make_prose(12, 60_000), "aa", "web"),
    (13, "x" * 70_000, "aa", "books"),
    (14, make_prose(12, 200) + "\n" + make_prose(14), "aa", "books"),
]
