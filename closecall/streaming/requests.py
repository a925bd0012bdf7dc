"""Streaming job that serves prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from closecall.columns import BAR_KEY
from closecall.operators.periods import filter_matching_periods
from closecall.operators.requests import answer
from closecall.plans.serving import prepare_answers
from closecall.storage.changes import LoadBatch
from closecall.storage.outputs import Outputs
from closecall.storage.scratch import scratch_tables
from closecall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)

_RESPONSES_SCHEMA = (
    "request_id bigint, symbol string, date date, status string, close_t double,"
    " avg_proba_up double, predicted_direction string"
)


def stream_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append one response per request to ``answers``, using the callers' saved models.

    Request IDs are deduplicated in streaming state, so earlier responses are never reread. Retries
    can arrive at any time, so there is no watermark to expire IDs. With ``dataset_dir``, each
    batch scores only the requested partitions of that dataset. Otherwise all dates are scored
    once from the prices. In both cases, the input and the models are read at job start.
    """
    outputs = Outputs(spark, output_dir)
    responses_table = outputs.append_log("answers", _RESPONSES_SCHEMA)
    predictions, test_start = prepare_answers(spark, data_dir, dataset_dir, outputs)

    def process_batch(load: LoadBatch, batch_df: DataFrame) -> None:
        with scratch_tables(spark) as materialize_temp:
            requests = materialize_temp(batch_df)
            batch_predictions = filter_matching_periods(predictions, requests).select(
                *BAR_KEY, "close_t", "avg_proba_up", "predicted_direction"
            )
            responses_table.append(
                load, answer(requests, batch_predictions, test_start)
            )

    request_stream = read_table_stream(spark, data_dir, "prediction_requests", pace)
    deduplicated_stream = request_stream.dropDuplicates(["request_id"])
    return run_stream(
        "answers", deduplicated_stream, process_batch, responses_table, outputs, pace
    )
