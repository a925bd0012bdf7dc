"""Split a corpus into chunks, the batches of text that a task holds in memory at once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, monotonically_increasing_id, struct

from closecall.llm.documents import document_key, text_bytes

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64


def assign_chunks(docs_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign each row to a chunk and return ``node, key, bytes, weight, chunk``.

    ``node`` is a generated row id. Each partition is split into chunks identified by their first
    ``node``. The ids are nondeterministic, so materialize the result to keep them stable.
    """

    def assign_chunk_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        used_bytes, chunk_id = chunk_bytes, None
        for batch in batches:
            chunk_ids = []
            for node, row_bytes in zip(
                *(field.to_pylist() for field in batch.flatten())
            ):
                if used_bytes + row_bytes > chunk_bytes:
                    used_bytes, chunk_id = 0, node
                used_bytes += row_bytes
                chunk_ids.append(chunk_id)
            yield pa.array(chunk_ids, pa.int64())

    indexed_df = docs_df.select(
        monotonically_increasing_id().alias("node"),
        document_key().alias("key"),
        text_bytes().alias("bytes"),
    ).withColumn("weight", length("bytes").cast("long") + _ROW_BYTES)
    chunk_id_udf = arrow_udf(assign_chunk_ids, "long").asNondeterministic()
    return indexed_df.withColumn("chunk", chunk_id_udf(struct("node", "weight")))
