"""Serve prediction requests for test-set dates with an ensemble of fitted models."""

from collections.abc import Iterable, Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from closecall.columns import BAR_KEY, LABEL, PROBABILITY
from closecall.functions.signals import direction
from closecall.models.ensembles import member_column, voting_model
from closecall.models.holdout import Holdout
from closecall.operators.joins import salted_join
from closecall.operators.splits import SAMPLE_SEED, random_value_agg

# Sentinel join key for requests without a date, which match a randomly sampled test day.
_ANY_DAY = "any"
_REQUEST_JOIN_KEYS = ("symbol", "asked")


def predict_test_days(
    requests: DataFrame,
    holdout: Holdout,
    models: Mapping[str, Transformer],
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return every model's probability and their mean for each ``request_id, symbol, date``.

    A request without a date uses its symbol's randomly sampled test day. Requested days are
    deduplicated before scoring. Raises if ``models`` is empty or a model outputs no probabilities.
    """
    keyed_requests = _prepare_requests(requests)
    scored_df = voting_model(models).transform(
        _select_requested_days(keyed_requests, holdout, seed)
    )
    return _build_responses(
        keyed_requests, scored_df, [member_column(name) for name in models]
    )


def match_test_days(
    requests: DataFrame,
    holdout: Holdout,
    model_names: Iterable[str],
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Like ``predict_test_days``, but with null predictions for models that could not be fitted."""
    keyed_requests = _prepare_requests(requests)
    member_cols = [member_column(name) for name in model_names]
    unscored_df = _select_requested_days(keyed_requests, holdout, seed).withColumns(
        {name: lit(None).cast("double") for name in (*member_cols, PROBABILITY)}
    )
    return _build_responses(keyed_requests, unscored_df, member_cols)


def _prepare_requests(requests: DataFrame) -> DataFrame:
    date_key = coalesce(col("date").cast("string"), lit(_ANY_DAY))
    return (
        requests.select("request_id", *BAR_KEY).distinct().withColumn("asked", date_key)
    )


def _select_requested_days(
    keyed_requests: DataFrame, holdout: Holdout, seed: int
) -> DataFrame:
    """Return the test rows that match a request, by date or as their symbol's sampled day."""
    is_sampled = col("date") == random_value_agg("date", seed).over(
        Window.partitionBy("symbol")
    )
    date_keys = array(col("date").cast("string"), when(is_sampled, _ANY_DAY))
    return (
        holdout.test.withColumn("asked", date_keys)
        .withColumn("asked", explode("asked"))
        .join(
            keyed_requests.select(*_REQUEST_JOIN_KEYS).distinct(),
            list(_REQUEST_JOIN_KEYS),
        )
    )


def _build_responses(
    keyed_requests: DataFrame, scored_df: DataFrame, member_cols: list[str]
) -> DataFrame:
    predictions = scored_df.select(
        *_REQUEST_JOIN_KEYS,
        col("date").alias("matched_date"),
        col("close").alias("close_t"),
        col(LABEL).alias("actual_y_up"),
        *member_cols,
        col(PROBABILITY).alias("avg_proba_up"),
    )
    return salted_join(
        keyed_requests, predictions, _REQUEST_JOIN_KEYS, col("request_id"), "left"
    ).select(
        "request_id",
        "symbol",
        when(col("matched_date").isNull(), "not_found").otherwise("ok").alias("status"),
        coalesce("matched_date", "date").alias("date"),
        "close_t",
        "actual_y_up",
        *member_cols,
        "avg_proba_up",
        direction(col("avg_proba_up")).alias("predicted_direction"),
    )
