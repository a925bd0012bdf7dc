"""Column names shared by all jobs, and checks for missing columns."""

import warnings
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

BAR_KEY = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
BAR_COLUMNS = (*BAR_KEY, *PRICES)
LABEL = "y_up"
PROBABILITY = "proba_up"

# Features derived from an instrument's own price bars.
PRICE_FEATURES = (
    "ret_lag1",
    "ret_lag2",
    "ret_lag3",
    "ret_lag5",
    "ret_rollmean_5",
    "ret_rollstd_5",
    "ret_rollstd_10",
    "ret_rollstd_20",
    "abs_ret_lag1",
    "range_pct",
    "mom_10",
    "ma20_ratio",
    "rsi_14",
    "macd_hist",
    "dow_sin",
    "dow_cos",
)

# The series that each macro source provides, and the features derived from them.
SOURCE_SERIES = {
    "vix": ("vix",),
    "rates": ("dgs2", "dgs10"),
    "currency_index": ("dtwexbgs",),
    "stock_index": ("sp500",),
}
SOURCE_FEATURES = {
    "vix": ("vix_lag1",),
    "rates": ("dgs2_lag1", "dgs10_lag1", "term_spread_lag1"),
    "currency_index": ("dtwexbgs_ret_lag1",),
    "stock_index": ("sp500_ret_lag1",),
}


@dataclass(frozen=True)
class MacroSources:
    """Flags that select the macro sources to include in the modelling table."""

    vix: bool = True
    rates: bool = True
    currency_index: bool = True
    stock_index: bool = True

    @property
    def series(self) -> tuple[str, ...]:
        """The macro series to load."""
        return self._switched_on(SOURCE_SERIES)

    @property
    def features(self) -> tuple[str, ...]:
        """All features available with the enabled sources, in model input order."""
        return PRICE_FEATURES + self._switched_on(SOURCE_FEATURES)

    def _switched_on(self, names: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
        return tuple(
            name for source in names if getattr(self, source) for name in names[source]
        )


ALL_SOURCES = MacroSources()
NO_SOURCES = MacroSources(
    vix=False, rates=False, currency_index=False, stock_index=False
)
MACRO_SERIES = ALL_SOURCES.series
FEATURES = ALL_SOURCES.features


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns {missing} are absent from {df.columns}")


def warn_missing_features(df: DataFrame) -> None:
    """Emit a ``RuntimeWarning`` listing any feature columns missing from ``df``."""
    if missing := [name for name in FEATURES if name not in df.columns]:
        warnings.warn(
            f"model features absent: {', '.join(missing)}", RuntimeWarning, stacklevel=2
        )


def get_available_features(df: DataFrame) -> tuple[str, ...]:
    """Return the feature columns in ``df``. Warn if some are missing and raise if all are."""
    available = tuple(name for name in FEATURES if name in df.columns)
    if not available:
        raise ValueError(f"none of the model features is among {df.columns}")
    warn_missing_features(df)
    return available
