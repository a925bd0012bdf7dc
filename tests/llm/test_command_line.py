import runpy
import sys

from tests.llm.corpora import get_sample_folder


def test_cli_runs_operator_and_writes_plain_parquet(
    spark, sample_texts, tmp_path, monkeypatch
):
    dir_args = ["--data-dir", get_sample_folder(), "--output-dir", str(tmp_path)]
    monkeypatch.setattr(
        sys, "argv", ["llm", "exact_dedup", *dir_args, "--save-as", "copies"]
    )
    runpy.run_module("closecall.llm", run_name="__main__")
    output_rows = spark.read.parquet(f"{tmp_path}/copies").collect()
    assert sorted(row.doc_id for row in output_rows) == list(sample_texts)
