"""Backtest trading strategies on the input forecasts and analyse their performance.

By default, each model and symbol is backtested with a long-short strategy, including fees.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closecall.columns import PROBABILITY
from closecall.functions.series import BY_SYMBOL
from closecall.operators import performance
from closecall.operators.forecasts import build_ensemble
from closecall.operators.ledger import (
    LONG_ONLY,
    LONG_SHORT,
    MODEL_SERIES_KEY,
    SHORT_ONLY,
    Strategy,
    join_scores_to_bars,
    backtest_strategy,
    with_ledger,
    with_strategies,
)
from closecall.operators.scenarios import validate_scenarios, sweep_scenarios
from closecall.plans.inputs import read_bars, read_forecasts
from closecall.sources.tables import read_table, get_table_path
from closecall.storage.files import Folder
from closecall.storage.outputs import Outputs
from closecall.storage.partitions import estimate_task_count

# Target bytes of source prices and forecasts per backtest task, for a single strategy.
_TARGET_PARTITION_BYTES = 4 << 20
# Target input bytes per deduplication task. A forecast row is half the size of a price row.
_CLEANING_TASK_BYTES = {"price_rows": 8 << 20, "forecasts": 4 << 20}


def signal_ledger(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """Compute daily positions, fees, returns and equity, alongside a buy-and-hold benchmark."""
    result_columns = ("pred", "position", "fees", "strat_ret", "equity", "equity_mkt")
    ledger = _build_ledger(spark, data_dir, strategy)
    return ledger.select(
        "model", "symbol", "date", "ret_mkt", PROBABILITY, *result_columns
    )


def performance_summary(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """Summarise PnL, drawdown, exposure, trade count and Sharpe ratio per model and symbol."""
    ledger = _build_ledger(spark, data_dir, strategy)
    return _move_column_first("model", performance.summarize(ledger, MODEL_SERIES_KEY))


def yearly_performance(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """Report each strategy's performance by calendar year, compared with buy-and-hold."""
    return _move_column_first(
        "model",
        performance.by_year(_build_ledger(spark, data_dir, strategy), MODEL_SERIES_KEY),
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """List each strategy's drawdown periods with their depth and recovery date."""
    ledger = _build_ledger(spark, data_dir, strategy)
    return _move_column_first(
        "model", performance.under_water_episodes(ledger, MODEL_SERIES_KEY)
    )


def trade_list(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """List each strategy's holding periods with their side, duration and return net of fees."""
    ledger = _build_ledger(spark, data_dir, strategy)
    return _move_column_first(
        "model", performance.holding_periods(ledger, MODEL_SERIES_KEY)
    )


def portfolio_equity(
    spark: SparkSession, data_dir: str, *, strategy: Strategy = LONG_SHORT
) -> DataFrame:
    """Compute each model's equal-weight portfolio equity curve across all symbols."""
    return performance.equal_weight_portfolio(
        _build_ledger(spark, data_dir, strategy), ["model"]
    )


def evaluate_ensemble_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ensemble mean per symbol in long-only, short-only and long-short modes."""
    ensemble = build_ensemble(read_forecasts(spark, data_dir))
    scores = ensemble.withColumnRenamed("avg_proba_up", PROBABILITY)
    strategies = [LONG_ONLY, SHORT_ONLY, LONG_SHORT]
    num_partitions = _estimate_ledger_tasks(spark, data_dir, len(strategies))
    scored_bars = join_scores_to_bars(
        read_bars(spark, data_dir), scores, BY_SYMBOL, num_partitions
    )
    group_keys = ["symbol", "position_mode"]
    ledger = with_ledger(with_strategies(scored_bars, strategies), group_keys)
    return _move_column_first(
        "position_mode", performance.summarize(ledger, group_keys)
    )


def run_scenario_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest every strategy configuration in ``scenarios`` across all symbols in one run.

    A scenario covers symbols with at least 200 bars in its date range, at least one of which has a
    forecast from its model. Invalid scenarios are first written to ``rejected_scenarios``.
    """
    validated_scenarios = validate_scenarios(read_table(spark, data_dir, "scenarios"))
    Outputs(spark, output_dir).report(
        "rejected_scenarios", validated_scenarios.where(col("status") != "ok")
    )
    counts_by_model = (
        validated_scenarios.where(col("status") == "ok").groupBy("model").count()
    )
    (max_scenarios_per_model,) = counts_by_model.agg(F.max("count")).first()
    return sweep_scenarios(
        _load_scored_bars(spark, data_dir, max_scenarios_per_model or 1),
        validated_scenarios,
    )


def _load_scored_bars(
    spark: SparkSession, data_dir: str, n_strategies: int = 1
) -> DataFrame:
    bars = read_bars(
        spark, data_dir, _estimate_cleaning_tasks(spark, data_dir, "price_rows")
    )
    forecasts = read_forecasts(
        spark, data_dir, _estimate_cleaning_tasks(spark, data_dir, "forecasts")
    )
    num_partitions = _estimate_ledger_tasks(spark, data_dir, n_strategies)
    # Deriving the series keys from the repartitioned forecasts would repeat their full shuffle.
    return join_scores_to_bars(
        bars,
        forecasts,
        MODEL_SERIES_KEY,
        num_partitions,
        series=read_forecasts(spark, data_dir),
    )


def _estimate_cleaning_tasks(
    spark: SparkSession, data_dir: str, table: str
) -> int | None:
    table_bytes = Folder(spark, get_table_path(data_dir, table)).size()
    return estimate_task_count(spark, table_bytes, _CLEANING_TASK_BYTES[table])


def _estimate_ledger_tasks(
    spark: SparkSession, data_dir: str, n_strategies: int
) -> int | None:
    """Estimate the task count needed to meet the target partition size.

    Returns ``None`` to let Spark decide if the count does not exceed the default parallelism.
    """
    tables = (
        Folder(spark, get_table_path(data_dir, name))
        for name in ("price_rows", "forecasts")
    )
    num_tasks = math.ceil(
        n_strategies * sum(table.size() for table in tables) / _TARGET_PARTITION_BYTES
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def _build_ledger(spark: SparkSession, data_dir: str, strategy: Strategy) -> DataFrame:
    return backtest_strategy(
        _load_scored_bars(spark, data_dir), MODEL_SERIES_KEY, strategy
    )


def _move_column_first(column: str, df: DataFrame) -> DataFrame:
    return df.select(column, *(name for name in df.columns if name != column))
