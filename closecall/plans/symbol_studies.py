"""End-to-end training, evaluation and backtesting for each symbol in a stored modelling dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closecall.columns import get_available_features
from closecall.models import per_symbol
from closecall.operators.ledger import LONG_SHORT, Strategy
from closecall.operators.profiles import MIN_HISTORY
from closecall.operators.splits import ALL_TIME, N_FOLDS, TEST_SIZE, Period
from closecall.plans.backtests import backtest_each_symbol, refuse_short_histories
from closecall.plans.scores import score_each_symbol
from closecall.storage.datasets import StoredDataset
from closecall.storage.outputs import Outputs
from closecall.storage.scratch import materialize

_PERFORMANCE_COLUMNS = (
    *("capital_init", "capital_final_mkt", "capital_final", "pnl", "pnl_pct"),
    *("max_drawdown_pct", "trade_rate_nonzero", "n_trades", "sharpe_annualized"),
)


def run_per_symbol_study(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str | None = None,
    *,
    strategy: Strategy = LONG_SHORT,
    period: Period = ALL_TIME,
    n_folds: int = N_FOLDS,
    test_size: float = TEST_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Train a baseline model per symbol, compare it with a dummy classifier, and run a backtest.

    Requires only a dataset job's output directory, and uses the features available there. Each
    baseline is tested on the symbol's most recent dates; the three evaluation metrics are null if
    its training set is missing a class. The backtest covers ``period``. A symbol with fewer than
    200 rows in that period is not ``eligible`` and has null performance metrics; with ``strict``,
    it fails the job before any training. Writes ``study`` and all outputs of
    ``per_symbol_logistic`` and ``per_symbol_backtest``.
    """
    outputs = Outputs(spark, output_dir)
    df = StoredDataset(spark, dataset_dir).rows
    features = get_available_features(df)
    splits = materialize(per_symbol.split_report(df, test_size))
    symbols = splits.select("symbol")
    if strict:
        refuse_short_histories(symbols, df, period)
    holdout_scores, walk_forward_scores = per_symbol.holdout_and_walk_forward_scores(
        df, test_size, period, MIN_HISTORY, n_folds, features
    )
    summary = backtest_each_symbol(
        walk_forward_scores, symbols, outputs, strategy=strategy, period=period
    )
    metrics = score_each_symbol(holdout_scores, symbols, outputs)

    evaluation_df = splits.join(
        metrics.select("symbol", "accuracy", "roc_auc"), "symbol", "left"
    )
    performance_df = summary.select(
        "symbol", lit(True).alias("eligible"), *_PERFORMANCE_COLUMNS
    )
    return outputs.write(
        "study",
        evaluation_df.join(performance_df, "symbol", "left").fillna(
            {"eligible": False}
        ),
    )
