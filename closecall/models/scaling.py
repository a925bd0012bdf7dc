"""Standardise features using statistics from the training set only."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

# Features with a standard deviation below this are treated as constant and only centred.
MIN_STDDEV = 1e-12


class Scale(NamedTuple):
    """A feature's mean and population stddev. MLlib's scaler uses the sample stddev."""

    center: float
    deviation: float

    @property
    def varies(self) -> bool:
        """Whether the feature is non-constant."""
        return self.deviation >= MIN_STDDEV

    @property
    def spread(self) -> float:
        """The scaling divisor: the standard deviation, or 1.0 for a constant feature."""
        return self.deviation if self.varies else 1.0


def standardize_columns(scales: Mapping[str, Scale]) -> dict[str, Column]:
    """Return standardised column expressions keyed by feature name."""
    return {
        name: (col(name) - scale.center) / scale.spread
        for name, scale in scales.items()
    }
