"""Materialize or cache intermediate results that are reused and must survive executor loss."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closecall.session import setting
from closecall.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which serves as shared storage for all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closecall-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpoints in the shared folder so MLlib can truncate lineage between iterations."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).new_temporary_folder("scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder, where they are kept until the application exits.

    Uses Parquet rather than ``checkpoint()`` so downstream reads benefit from column pruning.
    """
    return _materialize(rows, create_temp_folder(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    with Folder(spark, get_shared_folder(spark)).passing_folder("scratch") as folder:
        yield lambda rows: _materialize(rows, posixpath.join(folder, uuid.uuid4().hex))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read them back, eagerly cleaning up the now-unneeded shuffle files."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
