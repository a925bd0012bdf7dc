"""Unique row keys, so that even fully duplicated rows do not create a hot key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from closecall.llm.documents import document_key, unique_column_name
from closecall.storage.scratch import materialize


class KeyedRows:
    """Documents with a unique ``key`` per row: a struct whose first field is ``doc_id``.

    If the ids are unique, the key contains only the id. Otherwise it also includes a text hash and
    a row number, and the rows are materialized so that the numbers stay stable across task retries.
    """

    def __init__(self, docs: DataFrame):
        self._key = unique_column_name(docs, "key")
        doc_id = col("doc_id").cast("long").alias("doc_id")
        if docs.groupBy(doc_id).count().filter("count > 1").isEmpty():
            self._rows = docs.withColumn(self._key, struct(doc_id))
        else:
            unique_key = document_key().withField("row", monotonically_increasing_id())
            self._rows = materialize(docs.withColumn(self._key, unique_key))

    def texts(self) -> DataFrame:
        """Return ``key, text`` for every row."""
        return self._rows.select(col(self._key).alias("key"), "text")

    def with_results(self, results: DataFrame) -> DataFrame:
        """Left-join the documents to ``results``, which must have at most one row per ``key``.

        Always uses a sort-merge join, never a broadcast: results grow with the corpus, and their
        compressed size does not bound the in-memory size of their array columns.
        """
        docs = self._rows.drop(*(name for name in results.columns if name != "key"))
        results = results.withColumnRenamed("key", self._key).hint("merge")
        return docs.join(results, self._key, "left").drop(self._key)
