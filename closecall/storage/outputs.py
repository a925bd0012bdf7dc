"""The output folder of a job: its tables, reports and fitted models."""

import json
import logging
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from closecall.storage.changes import AppendLog, ChangeLog
from closecall.storage.files import Folder
from closecall.storage.partitions import read_partitioned
from closecall.storage.scratch import get_shared_folder

log = logging.getLogger(__name__)

_FEATURES_FILE = "features.json"


class Outputs:
    """Named outputs under one folder. Defaults to a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or posixpath.join(
            get_shared_folder(spark), f"run-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.folder, name)

    def within(self, name: str) -> "Outputs":
        """Return the outputs scoped to a subfolder, for one part of a job."""
        return Outputs(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return Folder(self.spark, self.folder).has(name)

    def names(self) -> list[str]:
        """Return the sorted names of the committed outputs."""
        return Folder(self.spark, self.folder).names("[!_.]*")

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a change log or plain Parquet table."""
        change_log = ChangeLog.find(self.spark, self.path(name))
        return (
            change_log.read()
            if change_log
            else read_partitioned(self.spark, self.path(name))
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a plain Parquet table and read it back.

        It is staged and renamed once complete. Any previous table is kept as ``_superseded-*``.
        """
        with Folder(self.spark, self.folder).drafting(
            name, supersede=True
        ) as staging_path:
            df.write.parquet(staging_path)
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, rejected_df: DataFrame) -> None:
        """Write a table of rejected records and log a warning if there are any."""
        count = self.write(name, rejected_df).count()
        if count:
            log.warning(
                "%s: %d, listed in %s", name.replace("_", " "), count, self.path(name)
            )

    def append_log(self, name: str, schema: str) -> AppendLog:
        """Open or create an append-only table."""
        return AppendLog(self.spark, self.path(name), schema)

    def change_log(self, name: str, schema: str, key: Sequence[str]) -> ChangeLog:
        """Open or create a table that supports upserts and deletes."""
        return ChangeLog(self.spark, self.path(name), schema, key)

    def save_model(
        self, name: str, model: Transformer, features: Sequence[str] = ()
    ) -> None:
        """Save a fitted model and its feature names, replacing any model with the same name."""
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
        with Folder(self.spark, self.path("models")).drafting(
            name, supersede=True
        ) as staging_path:
            pipeline.save(staging_path)
            Folder(self.spark, staging_path).create_text(
                _FEATURES_FILE, json.dumps(list(features))
            )

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest model saved under ``name``."""
        return PipelineModel.load(self._model_folder(name).path)

    def model_names(self) -> list[str]:
        """Return the sorted names of the saved models."""
        return self.within("models").names()

    def model_features(self, name: str) -> list[str]:
        """Return the feature names that a saved model requires."""
        return json.loads(self._model_folder(name).read_text(_FEATURES_FILE))

    def _model_folder(self, name: str) -> Folder:
        if not self.has(f"models/{name}"):
            raise FileNotFoundError(f"{self.folder} has no model named {name}")
        return Folder(self.spark, self.path(f"models/{name}"))
