"""Spark helpers shared by the corpus operators for reading, keying and selecting documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def document_sort_key(key: Column) -> Column:
    """Return a sort key that orders document keys by id, nulls last."""
    return struct(key["doc_id"].isNull().alias("unnamed"), key.alias("key"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def select_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per ``key`` in ``keys_df``, combining duplicates before the shuffle."""
    key_col = unique_column_name(docs_df, "key")
    join_keys_df = keys_df.select(col("key").alias(key_col))
    # Match the stored key type, since an implicit cast in the join would cause another shuffle.
    deduplicated_df = docs_df.withColumn(
        key_col, document_key().cast(KEY_TYPE)
    ).dropDuplicates([key_col])
    return deduplicated_df.join(join_keys_df, key_col, "left_semi").drop(key_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1). The mapping is monotonically non-decreasing."""
    return shiftright(hash_col, 12) / float(2**52) + 0.5


def hash_to_range_bucket(hash_col: Column, num_buckets: int) -> Column:
    """Map a 64-bit hash to one of ``num_buckets`` equal-width, ascending ranges."""
    return floor(hash_to_unit_interval(hash_col) * num_buckets)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
