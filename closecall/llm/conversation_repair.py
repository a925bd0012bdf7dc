"""Detect structural faults in conversations and repair them with minimum-cost edits.

The input has one ``conv_id, turn, role, text`` row per message. Spark detects the faults and
applies the edits. ``role_edits`` selects the edits in Python from only role initials and faults.

A task holds one segment at a time, which is almost always a whole conversation. Longer
conversations are split into segments across tasks. Each segment reports its transition cost for
every pair of states. These small summaries are chained into cost vectors at the segment boundaries
(the outer checkpoints), which determine the boundary states. The result is identical to repairing
the conversation unsplit.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    element_at,
    floor,
    get,
    inline,
    left,
    length,
    lit,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from closecall.llm.documents import get_shuffle_partitions
from closecall.llm.hot_keys import balanced_join, with_balanced_ranges
from closecall.llm.role_edits import START, STATES, EditCosts, Row, find_min_cost_edits
from closecall.storage.scratch import materialize, scratch_tables

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# Fixed per-row overhead, so that a segment of empty rows is also bounded in size.
_ROW_BYTES = 256
_SEGMENT_KEY = ("key", "segment")
_SORT_COLUMNS = ("turn", "role", "text")

_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "letter": pa.string(),
            "cost": pa.int64(),
            "role": pa.string(),
            "row": pa.int32(),
            "position": pa.int64(),
        }
    )
)
# A segment's boundary states and offsets in its conversation. Only the final one has no end state.
_BOUNDS_SCHEMA = pa.schema(
    {
        "first_state": pa.int32(),
        "last_state": pa.int32(),
        "first_step": pa.int64(),
        "first_position": pa.int64(),
        "initial_before": pa.string(),
    }
)
_UNSPLIT_BOUNDS = (START, None, 0, 0, None)
_TRANSCRIPT_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)
_TRANSCRIPTS_PER_BATCH = 4096


class _SegmentTransition(NamedTuple):
    """Summary of a segment's minimum-cost edits between a start state and an end state."""

    first_state: int
    last_state: int
    cost: int
    n_steps: int
    n_rows: int


_TRANSITIONS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(_SegmentTransition._fields, pa.int64()))
)


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), *, segment_bytes: int = 1 << 20
) -> DataFrame:
    """Return one row per edit: ``conv_id, step, edit, cost, turn, fault, illegal`` and its result.

    The result is the repaired row's ``position, role, text``, or nulls for a deletion. Steps and
    positions are 0-based. ``edit`` is K(eep), R(erole), D(elete) or I(nsert), and an inserted row
    has empty text and a null ``turn``. Ties in cost go to the lexicographically smallest sequence
    of edit letters. Roles are identified by their initials.

    A row's ``fault`` is the first match among ``blank`` (whitespace only), ``duplicate`` (same role
    and text as an earlier row) and ``truncated`` (no terminal punctuation); the first two force a
    deletion. A row is ``illegal`` if its role cannot follow the previous row's role.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty,
    rows with a null id form one conversation, and extra columns are ignored. Empty input yields
    empty output. ``segment_bytes`` bounds memory use and does not affect the result.
    """
    df = df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    with scratch_tables(df.sparkSession) as materializer:
        sizes_df = df.groupBy("key").agg(F.sum(_estimate_row_bytes()).alias("weight"))
        oversized_df = materializer(sizes_df.filter(col("weight") > segment_bytes))
        if oversized_df.isEmpty():
            return materialize(_apply_edits(_build_unsplit_segments(df), costs))

        def join_oversized(how: str) -> DataFrame:
            with_partition_df = df.withColumn("part", spark_partition_id())
            skew_options = {"weight": "weight", "spread_by": ["turn", "part"]}
            return balanced_join(
                with_partition_df, oversized_df, ["key"], how, **skew_options
            ).drop("part")

        split_df = _build_chained_segments(
            materializer(_assign_segments(join_oversized("left_semi"), segment_bytes)),
            costs,
        )
        return materialize(
            _apply_edits(
                _build_unsplit_segments(join_oversized("left_anti")).unionByName(
                    split_df
                ),
                costs,
            )
        )


def summarize_repairs(edits_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation.

    Each row has the number of ``gaps`` in the turn numbers (0 if all are null, null on long
    overflow), the counts of each fault and of ``illegal`` rows, and the total ``cost``. ``audit``
    concatenates the edit letters, and ``repaired_sha256`` hashes the repaired ``role:text`` lines.
    The digest cannot be computed in parallel, so a single task streams a conversation's lines, one
    batch at a time.
    """
    turn = col("turn").cast("decimal(20)")
    gaps = coalesce(F.max(turn) - F.min(turn) + 1 - count_distinct("turn"), lit(0))
    counts_df = edits_df.groupBy(struct("conv_id").alias("key")).agg(
        gaps.try_cast("long").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    line = concat("role", lit(":"), "text").cast("binary").alias("line")
    lines_df = edits_df.select("conv_id", "step", "edit", line).repartition("conv_id")
    sorted_df = lines_df.sortWithinPartitions("conv_id", "step")
    transcripts_df = sorted_df.mapInArrow(
        _build_transcript_batches, from_arrow_schema(_TRANSCRIPT_SCHEMA)
    )
    summary_df = counts_df.join(
        transcripts_df.withColumn("key", struct("conv_id")), "key"
    )
    return summary_df.select(
        "conv_id", *counts_df.columns[1:], *_TRANSCRIPT_SCHEMA.names[1:]
    )


def _estimate_row_bytes() -> Column:
    return octet_length("role").cast("long") + octet_length("text") + _ROW_BYTES


def _collect_segments(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and collect each segment's sorted ``rows``, annotated with faults."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen_before") | (col("copy") > 1), "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    duplicate_window = Window.partitionBy(*key_cols, "role", "text").orderBy("turn")
    row = struct(
        *_SORT_COLUMNS,
        "copy",
        left("role", lit(1)).alias("initial"),
        fault.alias("fault"),
    )
    return (
        df.repartition(*key_cols)
        .withColumn("copy", row_number().over(duplicate_window))
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(row)).alias("rows"))
    )


def _build_unsplit_segments(df: DataFrame) -> DataFrame:
    segments_df = _collect_segments(df.withColumn("seen_before", lit(False)), ["key"])
    bounds = zip(from_arrow_schema(_BOUNDS_SCHEMA), _UNSPLIT_BOUNDS)
    return segments_df.withColumns(
        {field.name: lit(value).cast(field.dataType) for field, value in bounds}
    )


def _assign_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign ``segment`` ids that are non-decreasing within each oversized conversation."""
    sort_cols = [col(name) for name in ("key", *_SORT_COLUMNS)]
    ranged_df = with_balanced_ranges(df, sort_cols, "range", get_shuffle_partitions(df))
    window = Window.partitionBy("key", "range").orderBy(*_SORT_COLUMNS)
    cumulative_bytes = F.sum(_estimate_row_bytes()).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    segment = shiftleft("range", 40) + floor(cumulative_bytes / segment_bytes)
    return ranged_df.withColumn("segment", segment).drop("range")


def _build_chained_segments(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Collect the segments of oversized conversations and resolve their bounds."""
    content_hash = sha2(concat_ws(":", length("role"), "role", "text"), 256)
    df = df.withColumn("content", content_hash)
    first_seen_df = df.groupBy("key", "content").agg(F.min("segment").alias("segment"))
    marked_df = df.join(
        first_seen_df.withColumn("seen_before", lit(False)),
        first_seen_df.columns,
        "left",
    )
    segments_df = _collect_segments(
        marked_df.fillna(True, ["seen_before"]), _SEGMENT_KEY
    )

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions_udf(initials: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_transitions(rows, costs)
                for rows in _iter_segment_rows(initials, faults)
            ],
            _TRANSITIONS_TYPE,
        )

    summaries_df = segments_df.select(
        *_SEGMENT_KEY,
        compute_transitions_udf("rows.initial", "rows.fault").alias("passages"),
        element_at("rows.initial", -1).alias("last_initial"),
    )
    schema = f"{segments_df.select(*_SEGMENT_KEY).schema.toDDL()}, {from_arrow_schema(_BOUNDS_SCHEMA).toDDL()}"
    bounds_df = summaries_df.groupBy("key").applyInArrow(
        lambda table: _resolve_segment_bounds(table, costs), schema
    )
    return segments_df.join(bounds_df, list(_SEGMENT_KEY)).drop("segment")


def _compute_transitions(
    rows: Sequence[Row], costs: EditCosts
) -> list[_SegmentTransition]:
    """Return a segment's transitions, sorted lexicographically by edit sequence.

    Every sequence ends at the segment's last row, so none is a prefix of another and later
    segments cannot change the order.
    """
    candidates = []
    for states in product(STATES, STATES):
        if (edits := find_min_cost_edits(rows, costs, *states)) is not None:
            audit = "".join(edit.letter for edit in edits)
            cost = sum(edit.cost for edit in edits)
            n_rows = len(audit) - audit.count("D")
            candidates.append(
                (audit, _SegmentTransition(*states, cost, len(audit), n_rows))
            )
    return [transition for _, transition in sorted(candidates)]


def _resolve_segment_bounds(summaries: pa.Table, costs: EditCosts) -> pa.Table:
    """Resolve the segment bounds of one conversation.

    A backward pass computes the cost vectors, then a forward pass picks the optimal transitions.
    """
    summaries = summaries.sort_by("segment")
    segments = [
        [_SegmentTransition(**record) for record in records]
        for records in summaries["passages"].to_pylist()
    ]
    cost_vectors = [
        [
            sum(edit.cost for edit in find_min_cost_edits([], costs, state))
            for state in STATES
        ]
    ]
    for transitions in reversed(segments):
        next_costs, current_costs = cost_vectors[-1], [math.inf] * len(STATES)
        for from_state, to_state, cost, _, _ in transitions:
            current_costs[from_state] = min(
                current_costs[from_state], cost + next_costs[to_state]
            )
        cost_vectors.append(current_costs)
    cost_vectors.reverse()

    bounds, state, step, position = [], START, 0, 0
    previous_initials = [None, *summaries["last_initial"].to_pylist()]
    for transitions, next_costs, initial in zip(
        segments, cost_vectors[1:], previous_initials
    ):
        outgoing = (
            transition for transition in transitions if transition.first_state == state
        )
        best = min(
            outgoing,
            key=lambda transition: transition.cost + next_costs[transition.last_state],
        )
        last_state = None if transitions is segments[-1] else best.last_state
        bounds.append((state, last_state, step, position, initial))
        state, step, position = (
            best.last_state,
            step + best.n_steps,
            position + best.n_rows,
        )
    bounds_table = pa.table(list(zip(*bounds)), schema=_BOUNDS_SCHEMA)
    return pa.table(
        [*summaries.select(_SEGMENT_KEY), *bounds_table],
        [*_SEGMENT_KEY, *_BOUNDS_SCHEMA.names],
    )


def _apply_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def plan_edits_udf(
        initials: pa.Array,
        faults: pa.Array,
        first_states: pa.Array,
        last_states: pa.Array,
    ) -> pa.Array:
        segments = zip(
            _iter_segment_rows(initials, faults),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(
            [_plan_segment_edits(rows, costs, *states) for rows, *states in segments],
            _EDITS_TYPE,
        )

    rows, initials = col("rows"), col("initials")

    def apply_edit(edit: Column, step: Column) -> Column:
        row = get(rows, edit["row"])
        emits_row = edit["letter"] != "D"
        role_pair = concat(get(initials, edit["row"]), row["initial"])
        fields = {
            "step": col("first_step") + step,
            "edit": edit["letter"],
            "cost": edit["cost"],
            "turn": row["turn"],
            "fault": row["fault"],
            "illegal": role_pair.isin(*_VALID_ROLE_PAIRS).eqNullSafe(False),
            "position": col("first_position") + edit["position"],
            "role": when(emits_row, coalesce(edit["role"], row["role"])),
            "text": when(emits_row, coalesce(row["text"], lit(""))),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    planned_df = segments_df.withColumns(
        {
            "edits": plan_edits_udf(
                "rows.initial", "rows.fault", "first_state", "last_state"
            ),
            "initials": array_prepend("rows.initial", col("initial_before")),
        }
    )
    return planned_df.select("key.conv_id", inline(transform("edits", apply_edit)))


def _iter_segment_rows(initials: pa.Array, faults: pa.Array) -> Iterator[list[Row]]:
    return (
        list(zip(segment_initials.as_py(), segment_faults.as_py()))
        for segment_initials, segment_faults in zip(initials, faults)
    )


def _plan_segment_edits(
    rows: Sequence[Row], costs: EditCosts, *states: int | None
) -> list[tuple]:
    """Return a segment's edits, each with its input row index and output position."""
    indexed_edits = []
    input_index = 0
    output_index = 0
    for letter, cost, _, role in find_min_cost_edits(rows, costs, *states):
        consumes_row = letter != "I"
        emits_row = letter != "D"
        indexed_edits.append(
            (
                letter,
                cost,
                role,
                input_index if consumes_row else None,
                output_index if emits_row else None,
            )
        )
        input_index = input_index + consumes_row
        output_index = output_index + emits_row
    return indexed_edits


def _build_transcript_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edits = (
        edit
        for batch in batches
        for edit in zip(
            *(batch[name].to_pylist() for name in ("conv_id", "edit", "line"))
        )
    )
    transcripts = (
        _build_transcript(*conversation)
        for conversation in groupby(edits, itemgetter(0))
    )
    for chunk in batched(transcripts, _TRANSCRIPTS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_TRANSCRIPT_SCHEMA)


def _build_transcript(
    conv_id: int | None, edits: Iterator[tuple]
) -> tuple[int | None, str, str]:
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for _, letter, line in edits:
        audit.append(ord(letter))
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return conv_id, audit.decode(), digest.hexdigest()
