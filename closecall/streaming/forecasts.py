"""Streaming jobs that consume forecasts.

A late forecast, or a duplicate with a lower ID, can revise results of any age. Each job therefore
keeps its own table of deduplicated forecasts, and each batch recomputes the affected results.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    trunc,
)

from closecall.columns import BAR_KEY
from closecall.operators import standings
from closecall.operators.bars import deduplicate_bars
from closecall.operators.forecasts import (
    deduplicate_forecasts,
    build_ensemble,
    monthly_accuracy,
    settlement_counts,
    with_outcomes,
)
from closecall.operators.joins import of_symbols
from closecall.operators.ledger import LONG_SHORT, MODEL_SERIES_KEY, Strategy
from closecall.operators.periods import filter_periods_between, filter_matching_periods
from closecall.plans.incremental import stored_bars
from closecall.plans.inputs import read_bars
from closecall.storage.changes import ChangeLog, LoadBatch
from closecall.storage.outputs import Outputs
from closecall.storage.partitions import estimate_task_count
from closecall.storage.scratch import materialize, scratch_tables
from closecall.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)

_FORECASTS_SCHEMA = (
    "model string, symbol string, date date, proba_up double, forecast_id bigint"
)
_ENSEMBLE_SCHEMA = "symbol string, date date, n_models int, avg_proba_up double, predicted_direction string"
_COUNT_FIELDS = "n_pending bigint, n_settled bigint, n_correct bigint"
_COUNTS_SCHEMA = f"symbol string, model string, date date, {_COUNT_FIELDS}"
_ACCURACY_SCHEMA = f"model string, month_start date, {_COUNT_FIELDS}, accuracy double"
_MONTHS_SCHEMA = "symbol string, month date"
# Tables are sorted by key. Symbol comes first because ledger replays filter on it.
_KEY_COLUMNS = ("symbol", "model", "date")
# Target stored bytes of new forecasts per task when recomputing the ensemble.
_TASK_BYTES = 2 << 20


def stream_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the mean probability and direction in ``ensemble`` as each forecast arrives."""
    outputs = Outputs(spark, output_dir)
    forecasts = outputs.change_log(
        "ensemble_forecasts", _FORECASTS_SCHEMA, _KEY_COLUMNS
    )
    ensemble_table = outputs.change_log("ensemble", _ENSEMBLE_SCHEMA, BAR_KEY)

    def process_batch(load: LoadBatch, batch_df: DataFrame) -> None:
        changed_keys = _ingest_forecasts(forecasts, load, batch_df).select(*BAR_KEY)
        num_tasks = estimate_task_count(spark, forecasts.size_of(load), _TASK_BYTES)
        ensemble_table.write(
            load, build_ensemble(forecasts.matching(changed_keys, num_tasks))
        )

    forecast_stream = read_table_stream(spark, data_dir, "forecasts", pace)
    return run_stream(
        "ensemble", forecast_stream, process_batch, ensemble_table, outputs, pace
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each model's hit rate in ``monthly_accuracy``, settling forecasts as closes arrive.

    Prices and forecasts are both streams, and either may arrive first. Counts are stored by symbol
    and month in ``symbol_counts``, and each batch recomputes only those it may have affected.
    """
    outputs = Outputs(spark, output_dir)
    bars = stored_bars(outputs, "accuracy_bars")
    forecasts = outputs.change_log(
        "accuracy_forecasts", _FORECASTS_SCHEMA, _KEY_COLUMNS
    )
    months_table = outputs.change_log(
        "symbol_months", _MONTHS_SCHEMA, ["symbol", "month"]
    )
    counts_table = outputs.change_log("symbol_counts", _COUNTS_SCHEMA, _KEY_COLUMNS)
    accuracy_table = outputs.change_log(
        "monthly_accuracy", _ACCURACY_SCHEMA, ["model", "month_start"]
    )

    def process_batch(load: LoadBatch, batch_df: DataFrame) -> None:
        is_price = col("row_id").isNotNull()
        with scratch_tables(spark) as materialize_temp:
            bars.keep_first(load, deduplicate_bars(batch_df.where(is_price)), "row_id")
            forecast_months = materialize_temp(
                _get_symbol_months(
                    _ingest_forecasts(forecasts, load, batch_df.where(~is_price))
                )
            )
            bar_months = materialize_temp(_get_symbol_months(bars.rows_of(load)))
            months_table.write(load, bar_months.toDF("symbol", "month"))

            # A bar settles the previous bar's forecasts, possibly months old after a trading halt.
            calendars = months_table.matching(
                bar_months.union(forecast_months).select("symbol").distinct()
            )
            calendars = calendars.groupBy("symbol").agg(
                collect_list("month").alias("months")
            )
            stale_months = materialize_temp(
                _add_adjacent_months(bar_months, calendars, before=True).union(
                    forecast_months
                )
            )
            closes = _filter_by_months(
                bars,
                materialize_temp(
                    _add_adjacent_months(stale_months, calendars, before=False)
                ),
            )
            updated_counts = settlement_counts(
                with_outcomes(_filter_by_months(forecasts, stale_months), closes)
            )
            counts_table.write(
                load, updated_counts.withColumnRenamed("month_start", "date")
            )

            monthly_counts = counts_table.matching(
                stale_months.select("date").distinct()
            )
            accuracy_table.write(
                load,
                monthly_accuracy(
                    monthly_counts.withColumnRenamed("date", "month_start")
                ),
            )

    combined_stream = read_table_stream(
        spark, data_dir, "price_rows", pace
    ).unionByName(
        read_table_stream(spark, data_dir, "forecasts", pace), allowMissingColumns=True
    )
    return run_stream(
        "accuracy", combined_stream, process_batch, accuracy_table, outputs, pace
    )


def stream_strategy_equity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strategy: Strategy = LONG_SHORT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each model's equity, drawdown and latest signal per instrument in ``standings``.

    Each (model, symbol) pair resumes from its last scored bar. Its full ledger is replayed only
    after a late forecast or a revised close. Bars are read once at job start, and the strategy
    must not change between runs that share an output folder.
    """
    outputs = Outputs(spark, output_dir)
    hashed_bars = standings.with_history_hash(read_bars(spark, data_dir))
    closes = materialize(hashed_bars.sortWithinPartitions("date"))
    forecasts = outputs.change_log(
        "standings_forecasts", _FORECASTS_SCHEMA, _KEY_COLUMNS
    )
    standings_table = outputs.change_log(
        "standings", standings.STANDINGS_SCHEMA, MODEL_SERIES_KEY
    )

    def process_batch(load: LoadBatch, batch_df: DataFrame) -> None:
        with scratch_tables(spark) as materialize_temp:
            new_forecasts = _ingest_forecasts(forecasts, load, batch_df)
            previous_standings = materialize_temp(
                standings_table.matching(
                    new_forecasts.select(*MODEL_SERIES_KEY).distinct()
                )
            )
            resume_date = (
                previous_standings.agg(F.min("last_scored_date")).first()[0]
                or dt.date.max
            )
            recent_closes = closes.where(col("date") >= resume_date)
            all_forecasts = forecasts.current()
            anchors = materialize_temp(
                standings.resolve_anchors(
                    new_forecasts, previous_standings, recent_closes
                )
            )
            to_resume = anchors.where("anchor IS NOT NULL")
            to_replay = anchors.where("anchor IS NULL")
            updates = [
                standings.update_standings(
                    to_resume,
                    recent_closes,
                    filter_periods_between(all_forecasts, resume_date),
                    strategy,
                ),
                standings.update_standings(
                    to_replay, closes, of_symbols(all_forecasts, to_replay), strategy
                ),
            ]
            standings_table.replace(
                load, to_replay.drop("anchor"), DataFrame.unionByName(*updates)
            )

    forecast_stream = read_table_stream(spark, data_dir, "forecasts", pace)
    return run_stream(
        "standings", forecast_stream, process_batch, standings_table, outputs, pace
    ).drop("anchor")


def _ingest_forecasts(
    forecasts: ChangeLog, load: LoadBatch, batch_df: DataFrame
) -> DataFrame:
    """Upsert a batch of forecasts, keeping the lowest ID per key, and return the upserted rows."""
    forecasts.keep_first(load, deduplicate_forecasts(batch_df), "forecast_id")
    return forecasts.rows_of(load)


def _month_start_column() -> Column:
    return trunc("date", "month")


def _get_symbol_months(df: DataFrame) -> DataFrame:
    """Return the distinct (symbol, month) pairs, with the first day of the month as ``date``."""
    return df.select("symbol", _month_start_column().alias("date")).distinct()


def _filter_by_months(table: ChangeLog, symbol_months: DataFrame) -> DataFrame:
    df = filter_matching_periods(table.current(), symbol_months).withColumn(
        "month", _month_start_column()
    )
    return df.join(
        symbol_months.toDF("symbol", "month"), ["symbol", "month"], "left_semi"
    ).drop("month")


def _add_adjacent_months(
    symbol_months: DataFrame, calendars: DataFrame, *, before: bool
) -> DataFrame:
    """Return each (symbol, month) pair plus the symbol's previous or next month that has a bar."""
    date = col("date")
    previous_month = array_max(F.filter("months", lambda month: month < date))
    next_month = array_min(F.filter("months", lambda month: month > date))
    exploded_months = explode(
        array_compact(array(date, previous_month if before else next_month))
    )
    return symbol_months.join(calendars, "symbol", "left").select(
        "symbol", exploded_months.alias("date")
    )
