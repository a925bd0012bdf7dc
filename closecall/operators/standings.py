"""Incremental strategy standings, resumed from each series' last scored bar (its ``anchor``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from closecall.columns import BAR_KEY, PROBABILITY
from closecall.functions.series import expanding_window, ordered_window
from closecall.operators.ledger import MODEL_SERIES_KEY, Strategy, with_ledger
from closecall.operators.performance import scored_date, standing

STANDINGS_SCHEMA = (
    "model string, symbol string, n_scored bigint, last_scored_date date, last_target double,"
    " capital_final double, max_drawdown_pct double,"
    " anchor struct<date: date, history: bigint, n_earlier: bigint, earlier_target: double,"
    " equity: double, peak: double, drawdown: double>"
)


def with_history_hash(bars: DataFrame) -> DataFrame:
    """Return each close with ``history``, a cumulative hash of the symbol's dates and closes."""
    history_hash = bit_xor(xxhash64("date", "close")).over(expanding_window())
    return bars.select(*BAR_KEY, "close", history_hash.alias("history"))


def resolve_anchors(
    forecasts: DataFrame, standings: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return the ``anchor`` of each series with new forecasts, or null if missing or invalid.

    An anchor is valid if all new forecasts are later and the closes up to it have not been revised.
    """
    anchor = col("anchor")
    current_hashes = closes.select(
        "symbol", struct("date", "history").alias("mark"), "close"
    )
    is_valid = (col("first_new") > anchor["date"]) & col("close").isNotNull()
    return (
        forecasts.groupBy(*MODEL_SERIES_KEY)
        .agg(F.min("date").alias("first_new"))
        .join(standings, list(MODEL_SERIES_KEY), "left")
        .withColumn("mark", struct("anchor.date", "anchor.history"))
        .join(current_hashes, ["symbol", "mark"], "left")
        .select(*MODEL_SERIES_KEY, when(is_valid, anchor).alias("anchor"))
    )


def update_standings(
    anchors: DataFrame, closes: DataFrame, forecasts: DataFrame, strategy: Strategy
) -> DataFrame:
    """Backtest each series from its anchor or first bar, returning new standings and anchors."""
    anchor = col("anchor")
    history_window = expanding_window(MODEL_SERIES_KEY)
    initial_state = {
        "capital_init": coalesce(anchor["equity"], lit(float(strategy.capital_init))),
        "earlier_target": anchor["earlier_target"],
        "earlier_peak": anchor["peak"],
    }
    scored = (
        anchors.join(closes, "symbol")
        .where(anchor.isNull() | (col("date") >= anchor["date"]))
        .join(forecasts, [*MODEL_SERIES_KEY, "date"], "left")
        .withColumns(strategy.columns() | initial_state)
    )
    n_earlier = coalesce(anchor["n_earlier"], lit(0))
    max_drawdown = least(F.min("drawdown").over(history_window), anchor["drawdown"])
    previous_target = lag("target").over(ordered_window(MODEL_SERIES_KEY))
    anchor_fields = {
        "date": col("date"),
        "history": col("history"),
        "n_earlier": n_earlier + count(PROBABILITY).over(history_window) - 1,
        "earlier_target": coalesce(previous_target, "earlier_target"),
        "equity": col("equity"),
        "peak": greatest(F.max("equity").over(history_window), "earlier_peak"),
        "drawdown": max_drawdown,
    }
    next_anchor = struct(*(value.alias(name) for name, value in anchor_fields.items()))
    ledger = with_ledger(scored, MODEL_SERIES_KEY, resume=True)
    ledger = ledger.withColumns({"anchor": next_anchor, "drawdown": max_drawdown})
    return (
        standing(
            ledger, MODEL_SERIES_KEY, max_by("anchor", scored_date()).alias("anchor")
        )
        .where(anchor.isNotNull())
        .withColumn("n_scored", anchor["n_earlier"] + 1)
    )
