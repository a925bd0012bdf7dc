"""Deterministic pseudo-random numbers derived from a seed and the row key.

Unlike ``rand``, they are unaffected by partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from closecall.columns import BAR_KEY

_MANTISSA_BITS = 53


def uniform_random(seed: int) -> Column:
    """Return a uniform random value in [0, 1) for each symbol and date."""
    key_hash = xxhash64(lit(seed).cast("long"), *BAR_KEY)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
