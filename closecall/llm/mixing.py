"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Rates stay as close to one as
possible in relative entropy, subject to each source's target word count and a cap on the rate.
The solution has the form ``min(cap, exp(multiplier * size))`` with one multiplier per source,
found by Newton's method on the convex dual. Finally, rates are rounded to integer copy counts.

Rates depend only on source and size, so the iterations aggregate a table of counts, not the corpus.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from closecall.llm.documents import (
    document_key,
    hash_to_range_bucket,
    get_shuffle_partitions,
    unique_column_name,
)
from closecall.llm.hot_keys import is_skewed, with_balanced_ranges
from closecall.llm.words import WORD_PATTERN
from closecall.storage.scratch import Materializer, materialize, scratch_tables

# Capped because one row per source is collected to the driver and broadcast.
MAX_SOURCES = 200_000
_MAX_ITERATIONS = 100
_RELATIVE_TOLERANCE = 1e-9
_TOLERANCE_WORDS = 0.05

Source = str | None


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct ``source`` values sorted by code point, with null last."""
    rows = docs.select("source").distinct().limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return sorted(
        (source for (source,) in rows), key=lambda name: (name is None, name or "")
    )


def compute_capped_targets(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no target exceeds its cap."""
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        remaining = total - targets[~active].sum()
        targets[active] = remaining * weights[active] / weights[active].sum()
        over_cap = active & (targets > caps)
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        active &= ~over_cap
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    ``budget`` times the corpus word count is allocated to sources by ``weights``, capped at
    ``max_copies`` times each source's own word count. Null is a regular source, and a source with
    no weight gets a target of 0. ``copies`` is ``rate`` rounded up or down deterministically.

    Rates are tilted by ``size ** length_tilt``. At 1, entropy is measured per document, so long
    documents are adjusted most. At 0, it is measured per word, so each source has a uniform rate.

    Documents with null text or no words get no copies. Duplicate rows count as separate documents
    and may swap copy counts between runs. ``docs`` is scanned twice.
    """
    if budget < 0 or max_copies < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "need budget >= 0, max_copies >= 1 and length_tilt from 0 to 1"
        )
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    hash_col, cell_col, extra_col = (
        unique_column_name(docs, name) for name in ("draw", "cell", "extra")
    )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sized_df = docs.withColumns(
        {"size": word_count, hash_col: xxhash64(lit(seed), document_key())}
    )

    with scratch_tables(docs.sparkSession) as store:
        sized_df, cells_df = _assign_cells(sized_df, col(hash_col), cell_col, store)
        strata_df = store(
            cells_df.groupBy("source", "size").agg(F.sum("count").alias("documents"))
        )
        problem = _BalancingProblem(strata_df, max_copies, length_tilt)
        quotas_df = materialize(
            _compute_cell_quotas(cells_df, _round_rates(problem.rates(weights, budget)))
        )

    quotas_df = quotas_df.withColumnsRenamed({"cell": cell_col, "extra": extra_col})
    plan_df = sized_df.drop("source_size", "target", "rate").join(quotas_df, cell_col)
    is_rounded_up = row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col)
    ) <= col(extra_col)
    copies = (floor("rate") + is_rounded_up.cast("int")).cast("int")
    return plan_df.withColumn("copies", copies).drop(hash_col, cell_col, extra_col)


def mix_sources(
    docs: DataFrame, weights: Mapping[Source, float], **plan_kwargs
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``plan_mix``."""
    nested_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    plan_df = plan_mix(nested_df, weights, **plan_kwargs)
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _assign_cells(
    sized_df: DataFrame, row_hash: Column, cell_col: str, store: Materializer
) -> tuple[DataFrame, ...]:
    """Assign rows to (source, size, hash range) cells and return the rows and per-cell counts.

    The hash range splits up groups of duplicates, which share the same source and size.
    """

    def assign_and_count(bucketed_df: DataFrame) -> tuple[DataFrame, ...]:
        assigned_df = bucketed_df.withColumn(
            cell_col, struct("source", "size", col(cell_col).alias("part"))
        )
        return assigned_df, store(
            assigned_df.groupBy(cell_col).count().select(f"{cell_col}.*", "count")
        )

    n_ranges = get_shuffle_partitions(sized_df)
    assigned_df, cells_df = assign_and_count(
        sized_df.withColumn(cell_col, hash_to_range_bucket(row_hash, n_ranges))
    )
    max_count, total_count = cells_df.agg(F.max("count"), F.sum("count")).first()
    if total_count and is_skewed(max_count, total_count, n_ranges):
        return assign_and_count(
            with_balanced_ranges(sized_df, [row_hash], cell_col, n_ranges)
        )
    return assigned_df, cells_df


class _BalancingProblem:
    """Entropy balancing over ``strata_df``, the document counts by source and size."""

    def __init__(self, strata_df: DataFrame, max_copies: int, length_tilt: float):
        self._classes = strata_df
        self._cap = float(max_copies)
        self._sources = list_sources(strata_df)
        self._words = col("size") * col("documents")
        self._feature = F.pow("size", lit(length_tilt))
        raw_rate = exp(col("multiplier") * self._feature)
        self._uncapped = raw_rate <= self._cap
        self._rate = when(col("size") > 0, least(raw_rate, lit(self._cap))).otherwise(
            0.0
        )

    def rates(self, weights: Mapping[Source, float], budget: float) -> DataFrame:
        """Return the strata with ``source_size``, ``target`` and ``rate`` columns added."""
        (sizes,) = self._totals({}, self._words)
        source_weights = np.array(
            [weights.get(source, 0) for source in self._sources], float
        )
        targets = compute_capped_targets(
            budget * sizes.sum(), source_weights, self._cap * sizes
        )
        multipliers = self._solve(sizes, targets)
        solution_df = self._join(
            {"source_size": sizes, "target": targets, "multiplier": multipliers}
        )
        return solution_df.withColumn("rate", self._rate).drop(
            "multiplier", "source_no"
        )

    def _solve(self, sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Solve for all multipliers by Newton's method, with one aggregation per iteration.

        The dual's gradient is each source's expected word count minus its target. The Hessian is
        diagonal because each document has one source. Steps outside the current bracket fall back
        to bisection.
        """
        multipliers = np.select(
            [targets <= 0, targets >= self._cap * sizes], [-np.inf, np.inf]
        )
        active = np.isfinite(multipliers)
        low = (
            np.log(np.where(active, targets / np.maximum(sizes, 1), 1.0).clip(max=1.0))
            - 1
        )
        high = np.full(len(sizes), math.log(self._cap) + 1)
        expected_words = self._words * self._rate
        hessian_term = when(self._uncapped, expected_words * self._feature).otherwise(
            0.0
        )
        for _ in range(_MAX_ITERATIONS):
            totals, hessian = self._totals(
                {"multiplier": multipliers}, expected_words, hessian_term
            )
            gradient = totals - targets
            active &= np.abs(gradient) > np.maximum(
                _TOLERANCE_WORDS, _RELATIVE_TOLERANCE * targets
            )
            if not active.any():
                return multipliers
            low = np.where(active & (gradient < 0), multipliers, low)
            high = np.where(active & (gradient > 0), multipliers, high)
            with np.errstate(divide="ignore", invalid="ignore"):
                updated = multipliers - gradient / hessian
            updated = np.where(
                (low < updated) & (updated < high), updated, (low + high) / 2
            )
            multipliers = np.where(active, updated, multipliers)
        raise ArithmeticError(
            f"the rates did not settle in {_MAX_ITERATIONS} Newton steps"
        )

    def _totals(
        self, source_columns: dict[str, np.ndarray], *exprs: Column
    ) -> list[np.ndarray]:
        """Sum each expression by source, using decimals so the result is order-independent."""
        sums = [F.sum(expr.cast("decimal(38, 9)")).cast("double") for expr in exprs]
        rows = sorted(
            self._join(source_columns).groupBy("source_no").agg(*sums).collect()
        )
        return list(np.array(rows, float).reshape(-1, len(exprs) + 1).T[1:])

    def _join(self, source_columns: dict[str, np.ndarray]) -> DataFrame:
        names = pa.array(self._sources, pa.string())
        table = pa.table(
            {"name": names, "source_no": np.arange(len(names)), **source_columns}
        )
        lookup_df = broadcast(self._classes.sparkSession.createDataFrame(table))
        return self._classes.join(
            lookup_df, col("source").eqNullSafe(col("name"))
        ).drop("name")


def count_rounded_up(
    sizes: np.ndarray, doc_counts: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return how many documents of each size, longest first, have their rate rounded up.

    Rounding error is carried over to the smaller sizes, up to the amount they can absorb. The
    sampled word count therefore ends up within one document of the expected word count.
    """
    fractions = rates % 1
    eligible_counts = np.where(fractions > 0, doc_counts, 0)
    expected = sizes * doc_counts * fractions
    capacity = sizes * eligible_counts
    deficit = expected.sum()
    remaining_expected = expected.sum()
    remaining_capacity = capacity.sum()
    counts = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(capacity):
        remaining_expected = remaining_expected - expected[i]
        remaining_capacity = remaining_capacity - capacity[i]
        count = round((deficit - remaining_expected) / sizes[i])
        min_count = math.ceil((deficit - remaining_capacity) / sizes[i])
        max_count = math.floor(deficit / sizes[i])
        if min_count <= max_count:
            count = min(max(count, min_count), max_count)
        counts[i] = min(max(count, 0), eligible_counts[i])
        deficit -= counts[i] * sizes[i]
    return counts


def _round_rates(rates_df: DataFrame) -> DataFrame:
    """Add ``rounded_up``. A source of ``n`` words has under ``sqrt(2 n) + 1`` distinct sizes."""

    def round_source_rates(strata: pa.Table) -> pa.Table:
        strata = strata.sort_by([("size", "descending")])
        columns = (strata[name].to_numpy() for name in ("size", "documents", "rate"))
        return strata.append_column("rounded_up", pa.array(count_rounded_up(*columns)))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in rates_df.dtypes)
    return rates_df.groupBy("source").applyInArrow(
        round_source_rates, f"{schema}, rounded_up long"
    )


def _compute_cell_quotas(cells_df: DataFrame, strata_df: DataFrame) -> DataFrame:
    """Compute each cell's ``extra`` copies: its stratum's quota minus rows in lower hash ranges."""
    stratum_key = struct("source", "size").alias("class")
    cumulative_count = F.sum("count").over(Window.partitionBy("class").orderBy("part"))
    return (
        cells_df.select(stratum_key, "part", "count")
        .join(
            strata_df.select(
                stratum_key, "source_size", "target", "rate", "rounded_up"
            ),
            "class",
        )
        .select(
            struct("class.source", "class.size", "part").alias("cell"),
            "source_size",
            "target",
            "rate",
            (col("rounded_up") - cumulative_count + col("count")).alias("extra"),
        )
    )
