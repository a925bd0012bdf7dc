"""Compute daily positions, fees and equity from predicted probabilities.

Strategy settings are columns, so multiple strategies can be evaluated in a single pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from closecall.columns import BAR_KEY, PROBABILITY
from closecall.functions.series import (
    cumulative_growth,
    relative_change,
    expanding_window,
    ordered_window,
    unbounded_window,
)

# Identifies one model trading one instrument. Symbol is first as the more selective sort key.
MODEL_SERIES_KEY = ("symbol", "model")
# Exposure of each mode on an (up, down) signal.
POSITION_MODES = {
    "long_only": (1.0, 0.0),
    "long_short": (1.0, -1.0),
    "short_only": (0.0, -1.0),
}
NUMERIC_SETTINGS = ("threshold", "position_size", "fee_per_trade", "capital_init")
# Half a basis point of capital for each change of position.
STANDARD_FEE = 0.00005


@dataclass(frozen=True)
class Strategy:
    """Settings for converting predictions into trades.

    A probability of at least ``threshold`` is an up signal. ``position_size`` is the exposure as a
    multiple of capital, and ``fee_per_trade`` is the fraction of capital paid per position change.
    """

    position_mode: str = "long_only"
    threshold: float = 0.5
    position_size: float = 1.0
    fee_per_trade: float = 0.0
    capital_init: float = 10_000.0

    def __post_init__(self) -> None:
        if self.position_mode not in POSITION_MODES:
            valid_modes = ", ".join(POSITION_MODES)
            raise ValueError(
                f"unknown position mode {self.position_mode!r}; use one of {valid_modes}"
            )
        for name in NUMERIC_SETTINGS:
            if not math.isfinite(getattr(self, name)):
                raise ValueError(f"{name} must be finite")
        if self.capital_init <= 0:
            raise ValueError("capital_init must be above 0")

    def columns(self) -> dict[str, Column]:
        """Return the settings as literal columns for ``with_ledger``."""
        numeric_cols = {
            name: lit(float(getattr(self, name))) for name in NUMERIC_SETTINGS
        }
        return {"position_mode": lit(self.position_mode), **numeric_cols}


LONG_ONLY = Strategy("long_only")
SHORT_ONLY = Strategy("short_only", fee_per_trade=STANDARD_FEE)
LONG_SHORT = Strategy("long_short", fee_per_trade=STANDARD_FEE)


def join_scores_to_bars(
    bars: DataFrame,
    scores: DataFrame,
    keys: Sequence[str],
    partitions: int | None = None,
    series: DataFrame | None = None,
) -> DataFrame:
    """Return all of a symbol's closes for each score series, with ``proba_up`` where available.

    ``keys`` identify a series in ``scores`` and must include ``symbol``. Series with no scored bars
    are dropped. Bars and scores are combined by a union instead of a join on date, so the ledger's
    windows reuse the shuffle by series. Set ``partitions`` for large inputs: otherwise Spark sizes
    partitions for these narrow rows, which the ledger makes many times wider. The same partition
    count is used to join the closes to their series.

    If given, ``series`` supplies the distinct series keys. It should have the same ``keys`` as
    ``scores`` and be cheaper to read.
    """
    closes = bars.select(*BAR_KEY, "close")
    series = (scores if series is None else series).select(*keys).distinct()
    if partitions:
        closes, series = (
            side.repartition(partitions, "symbol") for side in (closes, series)
        )
    closes = closes.join(series, "symbol")
    union_df = closes.unionByName(
        scores.select(*keys, "date", PROBABILITY), allowMissingColumns=True
    )
    partitioned_df = (
        union_df.repartition(partitions, *keys)
        if partitions
        else union_df.repartition(*keys)
    )
    scored_df = (
        partitioned_df.groupBy(*keys, "date")
        .agg(F.max("close").alias("close"), F.max(PROBABILITY).alias(PROBABILITY))
        .dropna(subset=["close"])
    )
    return filter_tradable_series(scored_df, keys)


def filter_tradable_series(
    scored_df: DataFrame, keys: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows and at least one score."""
    window = unbounded_window(keys)
    is_tradable = (count("*").over(window) >= min_rows) & (
        count(PROBABILITY).over(window) > 0
    )
    return scored_df.withColumn("_enough", is_tradable).where("_enough").drop("_enough")


def with_strategies(scored_df: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Replicate each row once per strategy, adding the strategy's settings as columns."""
    settings = [
        struct(*(value.alias(name) for name, value in strategy.columns().items()))
        for strategy in strategies
    ]
    return scored_df.select("*", inline(array(*settings)))


def with_ledger(
    scored_df: DataFrame, keys: Sequence[str], *, resume: bool = False
) -> DataFrame:
    """Backtest each series of ``date, close, proba_up`` rows using the settings in its columns.

    A row's signal sets its ``target``, which becomes the ``position`` that earns the next row's
    market return. A target change incurs one fee on the next row. The first row counts as a change,
    so the second always incurs a fee. Unscored rows have a flat target.

    With ``resume``, the ``earlier_target`` and ``earlier_peak`` columns supply the state from
    before a series' first row; they are null if there is no prior history.
    """
    window = ordered_window(keys)
    pred = col("pred")
    target = col("target")
    zero = lit(0.0)
    exposure = coalesce(
        *(
            when(
                col("position_mode") == mode, when(pred == 1, up).when(pred == 0, down)
            )
            for mode, (up, down) in POSITION_MODES.items()
        ),
        zero,
    )
    position = lag(target).over(window)
    prev_position = lag(target, 2).over(window)
    peak = F.max("equity").over(expanding_window(keys))
    if resume:
        prev_position = coalesce(prev_position, "earlier_target")
        peak = greatest(peak, "earlier_peak")
    position_changed = position.isNotNull() & ~position.eqNullSafe(prev_position)
    # Adding zero avoids -0.0 when the position is flat and the market return is negative.
    gross_return = col("position") * col("ret_mkt") + zero
    capital = col("capital_init")
    return (
        scored_df.withColumn("pred", (col(PROBABILITY) >= col("threshold")).cast("int"))
        .withColumn("target", exposure * col("position_size"))
        .withColumns(
            {
                "ret_mkt": coalesce(
                    relative_change("close", lag("close").over(window)), zero
                ),
                "position": coalesce(position, zero),
                "fees": when(position_changed, col("fee_per_trade")).otherwise(zero),
            }
        )
        .withColumn("strat_ret", gross_return - col("fees"))
        .withColumns(
            {
                "equity": capital * cumulative_growth("strat_ret", keys),
                "equity_mkt": capital * cumulative_growth("ret_mkt", keys),
            }
        )
        .withColumn("drawdown", relative_change("equity", peak))
    )


def backtest_strategy(
    scored_df: DataFrame, keys: Sequence[str], strategy: Strategy
) -> DataFrame:
    """Compute the ledger for every series under a single strategy."""
    return with_ledger(scored_df.withColumns(strategy.columns()), keys)
