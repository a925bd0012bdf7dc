"""Evaluate a table of user-defined strategy settings in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, forall, when

from closecall.functions.parsing import is_finite
from closecall.functions.series import within
from closecall.operators.joins import lookup_join
from closecall.operators.ledger import (
    NUMERIC_SETTINGS,
    POSITION_MODES,
    Strategy,
    filter_tradable_series,
    with_ledger,
)
from closecall.operators.performance import summarize
from closecall.operators.profiles import MIN_HISTORY


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Fill null settings with defaults and add a ``status``: ``ok`` or the rejection reason."""
    defaults = {
        name: coalesce(name, value) for name, value in Strategy().columns().items()
    }
    status = (
        when(~col("position_mode").isin(*POSITION_MODES), "unknown_position_mode")
        .when(~forall(array(*NUMERIC_SETTINGS), is_finite), "setting_not_finite")
        .when(col("capital_init") <= 0, "capital_not_positive")
        .otherwise("ok")
    )
    return scenarios.withColumns(defaults).withColumn("status", status)


def sweep_scenarios(scored_df: DataFrame, validated_scenarios: DataFrame) -> DataFrame:
    """Backtest and summarise each valid scenario on each symbol with enough bars in its date range.

    ``scored_df`` holds the bars of each model and symbol. If the scenarios are small enough to
    broadcast, rows are replicated within their partitions with no additional shuffle.
    """
    keys = ["symbol", "model", "scenario_id"]
    valid_df = validated_scenarios.where(col("status") == "ok").drop("status")
    in_date_range = within(col("start_date"), col("end_date"))
    df = lookup_join(scored_df, valid_df, ["model"], spread_by=col("symbol")).where(
        in_date_range
    )
    summary = summarize(
        with_ledger(filter_tradable_series(df, keys, MIN_HISTORY), keys), keys
    )
    return summary.select(
        "scenario_id", "symbol", *(c for c in summary.columns if c not in keys)
    )
