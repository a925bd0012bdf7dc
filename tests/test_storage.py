from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from closecall.models.logistic import LogisticModel
from closecall.storage.outputs import Outputs
from closecall.storage.scratch import materialize, scratch_tables, get_shared_folder
from tests.stored import count_rows_on_disk


def test_overwrite_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for n_rows in (2, 5):
        Outputs(spark, str(tmp_path)).write("numbers", spark.range(n_rows))
    (superseded_dir,) = tmp_path.glob("_superseded-numbers-*")
    assert count_rows_on_disk(superseded_dir) == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_table_is_readable_as_parquet_after_overwrite_and_failed_write(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    for n_rows in (2, 5):
        outputs.write("numbers", spark.range(n_rows))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        outputs.write(
            "numbers", spark.range(0, 8, 1, 1).select((1 / col("id")).alias("id"))
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 5


def test_load_model_returns_latest_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.load_model("m")
    for version in range(2):
        outputs.save_model("m", LogisticModel(float(version)), [f"feature_{version}"])
    assert (outputs.model_names(), outputs.model_features("m")) == (
        ["m"],
        ["feature_1"],
    )
    assert outputs.load_model("m").stages[0].intercept == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        file_path = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists()
    assert not file_path.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
