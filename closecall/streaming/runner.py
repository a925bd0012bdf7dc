"""Read a source table as a file stream and process it in micro-batches."""

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closecall.session import setting
from closecall.sources.tables import SCHEMAS, get_table_path
from closecall.storage.changes import AppendLog, ChangeLog, LoadBatch
from closecall.storage.files import Folder
from closecall.storage.outputs import Outputs

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available data and stops, which suits scheduled runs. With
    an ``interval`` such as ``"1 minute"`` it keeps polling. ``files_per_batch`` limits the size of
    a micro-batch; files are then processed in order of modification time.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a source table as a file stream, using its declared schema."""
    folder, table = posixpath.split(get_table_path(data_dir, name))
    if not Folder(spark, folder or ".").count(table):
        raise FileNotFoundError(
            f"{data_dir} has no {table}; create the folder to wait for files"
        )
    # By default Spark skips late-arriving files whose modification time is over a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(posixpath.join(folder, f"{{{table}}}"))


def run_stream(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[LoadBatch, DataFrame], object],
    final_table: AppendLog | ChangeLog,
    outputs: Outputs,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``process_batch(load, batch_df)`` per micro-batch and return the table it writes last.

    After a failure, Spark retries the last batch with the same ID and the tables skip loads that
    are already committed, which gives exactly-once processing. Batch IDs are only meaningful
    within one checkpoint. If the checkpoint is lost or replaced, the query fails rather than
    skipping new rows as already loaded.

    State is stored in RocksDB so it can exceed executor memory, unless the session configures
    another state store provider. Spark checkpoints the state with every batch.
    """
    spark = outputs.spark
    checkpoint = Folder(spark, outputs.path(f"checkpoints/{name}"))

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        load = LoadBatch(json.loads(checkpoint.read_text("metadata"))["id"], batch_id)
        if final_table.has(load):
            # Consume the batch anyway, because streaming state only advances when it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(load, batch_df)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger_options)
    )
    with setting(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_STATE_STORE_PROVIDER),
    ):
        query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return final_table.read()
