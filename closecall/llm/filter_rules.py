"""Five common document filter rules, each evaluated independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from closecall.llm.documents import text_bytes, text_or_empty
from closecall.llm.hot_keys import balanced_join
from closecall.llm.words import WORD_PATTERN
from closecall.storage.scratch import Materializer, materialize, scratch_tables

RULES = ("too_short", "repetitive", "shouting", "has_symbols", "later_copy")

_MIN_WORDS = 100
_MIN_DISTINCT_PERCENT = 80
_MAX_CAPITALS_PERCENT = 10
_SYMBOLS = r"[#$%&*|]"


def evaluate_filter_rules(
    docs: DataFrame, labels: DataFrame, part: Column
) -> DataFrame:
    """Return ``doc_id``, ``part``, a violation flag per rule, ``good`` and ``toxic`` for each row.

    A text is ``too_short`` under 100 words, and ``repetitive`` if under 80% of them are distinct
    (case-sensitive). It is ``shouting`` if over 10% of its characters are A to Z, and
    ``has_symbols`` if it contains any of ``#$%&*|``. A ``later_copy`` has the same SHA-256 as a
    text with a smaller id.

    Null text is treated as empty. A null id is neither smaller nor larger than another id and
    matches no labels. Duplicate rows with the same id are not later copies of each other. A
    document is ``good`` or ``toxic`` if any of its ``labels`` has a ``quality`` or ``toxic`` of 1,
    respectively. Texts are read once and never shuffled, and extra columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        text_flags = store(_evaluate_text_rules(docs, part))
        labeled = _with_labels(
            _mark_later_duplicates(text_flags, store), labels, text_flags
        )
        return materialize(labeled.select("doc_id", "part", *RULES, "good", "toxic"))


def _evaluate_text_rules(docs: DataFrame, part: Column) -> DataFrame:
    """Evaluate the per-text rules. The unique ``row`` id lets joins salt even identical rows."""
    tokenized = docs.select(
        col("doc_id").cast("long"),
        part.alias("part"),
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
    )
    n_words = size("words").cast("long")
    n_capitals = regexp_count("text", lit("[A-Z]"))
    n_distinct = size(array_distinct("words"))
    n_chars = length("text").cast("long")
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "part",
        (n_words < _MIN_WORDS).alias("too_short"),
        (100 * n_distinct.cast("long") < _MIN_DISTINCT_PERCENT * n_words).alias(
            "repetitive"
        ),
        (100 * n_capitals.cast("long") > _MAX_CAPITALS_PERCENT * n_chars).alias(
            "shouting"
        ),
        col("text").rlike(_SYMBOLS).alias("has_symbols"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )


def _mark_later_duplicates(text_flags: DataFrame, store: Materializer) -> DataFrame:
    groups = text_flags.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = store(groups.filter("n > 1"))
    joined = balanced_join(
        text_flags, duplicates, ["digest"], "left", weight="n", spread_by=["row"]
    )
    return joined.withColumn(
        "later_copy", (col("first") < col("doc_id")).eqNullSafe(True)
    )


def _with_labels(
    rule_flags: DataFrame, labels: DataFrame, text_flags: DataFrame
) -> DataFrame:
    # Wrapping the id in a struct makes null a regular join key, so it is salted if it is hot.
    key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    label_exprs = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labels_by_doc = labels.filter("doc_id IS NOT NULL").groupBy(key)
    return balanced_join(
        rule_flags.select("*", key),
        labels_by_doc.agg(
            *(bool_or(expr).alias(name) for name, expr in label_exprs.items())
        ),
        ["key"],
        "left",
        weight="count",
        spread_by=["row"],
        census=text_flags.groupBy(key).count(),
    ).fillna(False, list(label_exprs))
