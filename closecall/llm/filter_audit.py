"""Measure filter overlap by counting the rows each filter removes under every filter ordering.

Each filter is evaluated once per row. Spark aggregates the rows into counts by ``part`` and failure
bitmask, so each part shrinks to at most ``2**filters`` rows before the shuffle. These counts form
the part's decision diagram. Each permutation of the filters is reached from the previous one by
swapping two adjacent levels, and its per-step metrics are read from the all-pass path.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, count_if, lit, when

from closecall.llm.decision_diagram import (
    PathStep,
    WeightedDiagram,
    iter_adjacent_swaps,
)

# Eight filters have 40,320 permutations, which produces 322,560 output rows per part.
MAX_FILTERS = 8


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    marks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter``.

    ``failures`` maps each filter name to its failure condition. Rows are counted per part:

    - ``kept`` and ``removed``: rows remaining after the step, and rows dropped by it;
    - ``redundant``: rows that fail this filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter, so no other filter would remove them;
    - ``<name>_lost`` for each condition in ``marks``: matching rows removed by the step;
    - ``shapley``: this filter's ``removed`` summed over all permutations. Dividing by the number of
      permutations gives its Shapley value, the filter's fair share of all removals.

    Null conditions are treated as false, a null part becomes the empty string, and duplicate rows
    are all counted. Empty input yields empty output.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failures)}"
        )
    filter_names, marks = list(failures), marks or {}
    loss_cols = [f"{name}_lost" for name in marks]
    failure_mask = sum(
        when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    counts = array(count("*"), *map(count_if, marks.values()))
    mask_counts_df = df.groupBy(
        coalesce(part.cast("string"), lit("")), failure_mask
    ).agg(counts)

    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_cols,
        "shapley",
    )
    schema = (
        "part string, filter_order array<string>, step int, filter string, "
        + ", ".join(f"`{name}` long" for name in metric_cols)
    )
    by_part = mask_counts_df.toDF("part", "mask", "counts").groupBy("part")
    return by_part.applyInArrow(
        lambda table: _audit_partition(table, filter_names, loss_cols), schema
    )


def _audit_partition(
    mask_counts: pa.Table, filter_names: Sequence[str], loss_cols: Sequence[str]
) -> pa.Table:
    counts = np.array(mask_counts["counts"].to_pylist())
    diagram = WeightedDiagram(mask_counts["mask"].to_numpy(), counts, len(filter_names))
    total_fails = np.array(
        [diagram.failing(variable)[0] for variable in range(len(filter_names))]
    )
    paths = list(_iter_permutation_paths(diagram))
    variables, kept_counts, removed_counts, unique_fails = map(
        np.array, zip(*chain.from_iterable(paths))
    )
    shapley = np.array(
        [
            removed_counts[variables == variable, 0].sum()
            for variable in range(len(filter_names))
        ]
    )
    filter_orders = [[filter_names[step.variable] for step in path] for path in paths]
    return pa.table(
        {
            "part": pa.repeat(mask_counts["part"][0], len(variables)),
            "filter_order": [order for order in filter_orders for _ in order],
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(paths)
            ),
            "filter": list(chain.from_iterable(filter_orders)),
            "kept": kept_counts[:, 0],
            "removed": removed_counts[:, 0],
            "redundant": total_fails[variables] - removed_counts[:, 0],
            "unique_fails": unique_fails[:, 0],
            **dict(zip(loss_cols, removed_counts[:, 1:].T)),
            "shapley": shapley[variables],
        }
    )


def _iter_permutation_paths(diagram: WeightedDiagram) -> Iterator[list[PathStep]]:
    yield list(diagram.all_pass_path())
    for level in iter_adjacent_swaps(len(diagram.order)):
        diagram.swap(level)
        yield list(diagram.all_pass_path())
