"""Exponential moving averages (EMAs) and MACD from built-in window functions, in linear time.

With ``d = 1 - alpha``, the gap between a value and its EMA follows the recurrence
``g[j] = d * (g[j-1] + delta[j])``. This expands to ``g[j] = d**j * sum(d * delta[i] / d**i)``,
which is a running sum. Its weights would exceed the range of a double on a long history, so the sum
restarts in each block, and the final gaps of all earlier blocks are combined into the block's
initial gap. Weights are relative to the end of the block, so that no finite delta overflows.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    when,
)

from closecall.functions.series import lag_by_symbol, expanding_window, ordered_window

# Spans of the MACD fast EMA, slow EMA and signal line.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
# EMAs of the close from which all MACD columns are derived.
MACD_AVERAGES = {f"ema{span}": span for span in (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)}

# Upper and lower bounds on a value's weight after decaying for one block.
_BLOCK_WEIGHT = 1e-25
_SMALLEST_SAFE_WEIGHT = 1e-200


def with_emas(
    bars: DataFrame, ema_specs: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add an EMA column for each ``name: (values, span)`` entry. Values must be non-null.

    Each EMA is seeded with the symbol's first value and uses ``alpha = 2 / (span + 1)``.
    """
    length = _block_length([span for _, span in ema_specs.values()])
    index = col("_index")
    offset = index % length
    # Both windows need rows ordered by symbol, block and date, so they share one sort.
    block_window = expanding_window(["symbol", "_block"])
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("_block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    deltas, weights, gaps, emas = {}, {}, {}, {}
    for name, (value, span) in ema_specs.items():
        decay = _decay(span)
        delta, weight, gap = (f"_{prefix}_{name}" for prefix in ("move", "fade", "gap"))
        deltas[delta] = coalesce(value - lag_by_symbol(value), lit(0.0))
        weights[weight] = F.pow(lit(decay), length - 1 - offset)
        gaps[gap] = F.sum(decay * col(delta) * col(weight)).over(block_window) / col(
            weight
        )
        block_gaps = collect_list(when(offset == length - 1, col(gap))).over(
            preceding_window
        )
        carryover = _combine_block_gaps(block_gaps, decay**length) * (
            decay**length / col(weight)
        )
        emas[name] = value - col(gap) - carryover
    return (
        bars.withColumns({"_index": row_number().over(ordered_window()) - 1, **deltas})
        .withColumns({"_block": index - offset, **weights})
        .withColumns(gaps)
        .withColumns(emas)
        .drop("_index", "_block", *deltas, *weights, *gaps)
    )


def with_macd(bars: DataFrame, *, resume: bool = False) -> DataFrame:
    """Add ``MACD_AVERAGES``, ``macd``, ``macd_signal`` and ``macd_hist`` over the full history.

    With ``resume``, a symbol's leading rows may contain a previous run's final EMAs in the
    ``MACD_AVERAGES`` columns. Later rows, where those columns are null, continue from that state.
    """
    ema_specs = {
        name: (coalesce(name, "close") if resume else col("close"), span)
        for name, span in MACD_AVERAGES.items()
    }
    macd = col(f"ema{FAST_SPAN}") - col(f"ema{SLOW_SPAN}")
    signal = _cascaded_ema(FAST_SPAN) - _cascaded_ema(SLOW_SPAN)
    return with_emas(bars, ema_specs).withColumns(
        {"macd": macd, "macd_signal": signal, "macd_hist": macd - signal}
    )


def _combine_block_gaps(block_gaps: Column, block_decay: float) -> Column:
    """Sum the final gaps of consecutive blocks, decaying each once per subsequent block."""
    return aggregate(block_gaps, lit(0.0), lambda acc, gap: acc * block_decay + gap)


def _cascaded_ema(span: int) -> Column:
    """Return the signal-span EMA applied to the ``span``-bar EMA of the close.

    By partial fractions, two cascaded exponential filters equal a fixed linear combination of the
    individual filters, so the signal line needs no second pass over the rows.
    """
    base_ema = col(f"ema{span}")
    signal_ema = col(f"ema{SIGNAL_SPAN}")
    return signal_ema + (span - 1) / (span - SIGNAL_SPAN) * (base_ema - signal_ema)


def _decay(span: float) -> float:
    if span <= 1:
        raise ValueError(f"a span must exceed 1, not {span}")
    return 1 - 2 / (span + 1)


def _block_length(spans: Collection[float]) -> int:
    length = math.ceil(math.log(_BLOCK_WEIGHT, _decay(max(spans))))
    if _decay(min(spans)) ** length < _SMALLEST_SAFE_WEIGHT:
        raise ValueError(f"spans {spans} are too far apart; add them in separate calls")
    return length
