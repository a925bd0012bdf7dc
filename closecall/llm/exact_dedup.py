"""Exact deduplication that avoids skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each input partition, across partitions that share
a salt, then across salts. At most ``salts`` rows per text therefore reach the final stage. Every
stage groups by the full content as well as its digest, so a hash collision can never merge two
different texts. Large groups are salted again when the canonical key is joined back to their rows.
Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    translate,
    when,
)

from closecall.llm.documents import (
    document_key,
    select_documents_by_key,
    get_shuffle_partitions,
    text_or_empty,
)
from closecall.llm.hot_keys import balanced_join
from closecall.storage.scratch import materialize

Transform = Callable[[Column], Column]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return sha2(content, 256)


def mark_exact_duplicates(
    docs_df: DataFrame,
    *,
    normalize: Transform = lower_ascii,
    digest: Transform = sha256,
    salts: int | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the content ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalize``, treating null as empty. Each
    group keeps the row with the largest id, with null ids ranked lowest. Duplicate rows all count
    toward ``group_size``, and exactly one row per group is ``kept``. Other columns are ignored.
    """
    contents_df = _hash_contents(docs_df, normalize, digest)
    groups_df = materialize(_group_by_content(contents_df, salts))
    members_df = balanced_join(
        contents_df,
        groups_df,
        ["digest"],
        "left",
        weight="group_size",
        spread_by=["key", "part"],
    )
    # The join only needs the full content if grouping detected a hash collision.
    if not groups_df.filter(col("contested").isNotNull()).isEmpty():
        members_df = members_df.filter("contested IS NULL OR contested = content")
    return _mark_first_per_key(members_df).select(
        col("key.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((col("key") == col("winner")) & col("first")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    normalize: Transform = lower_ascii,
    digest: Transform = sha256,
    salts: int | None = None,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    groups_df = _group_by_content(_hash_contents(docs_df, normalize, digest), salts)
    return select_documents_by_key(
        docs_df, materialize(groups_df.select(col("winner").alias("key")))
    )


def _hash_contents(
    docs_df: DataFrame, normalize: Transform, digest: Transform
) -> DataFrame:
    contents_df = docs_df.select(
        document_key().alias("key"), normalize(text_or_empty()).alias("content")
    )
    hashed_df = contents_df.withColumn("digest", digest(col("content")))
    return hashed_df.withColumn("part", spark_partition_id())


def _mark_first_per_key(members_df: DataFrame) -> DataFrame:
    """Flag one row per key as ``first``, ranking within input partitions and then across them."""

    def is_first_in(subgroup: Column) -> Column:
        return (
            row_number().over(Window.partitionBy("key", subgroup).orderBy("digest"))
            == 1
        )

    locally_marked_df = members_df.withColumn("first", is_first_in(col("part")))
    final_subgroup = when(col("first"), -1).otherwise(col("part"))
    return locally_marked_df.withColumn(
        "first", col("first") & is_first_in(final_subgroup)
    )


def _group_by_content(contents_df: DataFrame, salts: int | None) -> DataFrame:
    """Return one row per distinct content. On a hash collision, ``contested`` holds the content."""
    # The square root gives the two merge stages roughly equal fan-in.
    salts = salts or math.isqrt(get_shuffle_partitions(contents_df)) + 1
    # Each partition has a single salt, so map-side partial aggregation acts as the local stage.
    salted_groups_df = (
        contents_df.withColumn("salt", col("part") % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("key").alias("winner"), count("*").alias("copies"))
    )
    groups_df = (
        salted_groups_df.drop("salt")
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("winner").alias("winner"), F.sum("copies").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups_df.select(
        "digest",
        "winner",
        "group_size",
        when(has_collision, col("content")).alias("contested"),
    )
