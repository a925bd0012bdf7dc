from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecall.frames import create_local_df
from closecall.llm import queries, role_edits
from closecall.llm.conversation_repair import repair_conversations, summarize_repairs
from closecall.llm.role_edits import AFTER_USER, START, EditCosts, find_min_cost_edits
from tests.llm.conversations import (
    EDGE_CASE_TURNS,
    SCHEMA,
    WELL_FORMED_PATTERN,
    find_best_repair,
    group_by_conversation,
    find_violations,
    make_random_turns,
    summarize_conversation,
)
from tests.llm.corpora import get_sample_folder, with_conflicting_columns

# Hypothesis strategies for synthetic chat turns.
ROLES = st.sampled_from(["system", "user", "assistant", "tool"])
TEXTS = st.sampled_from(["", "Cut", "Cut off", *(f"Line {i}." for i in range(9))])


def get_repair_cost_and_audit(rows, costs=EditCosts()) -> tuple[int, str]:
    edits = find_min_cost_edits(rows, costs)
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def enumerate_repairs(rows):
    """Yield the cost and audit string of each valid repair with up to two consecutive inserts."""
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for initial, violation in rows:
        penalty = 3 * (violation == "truncated")
        keep_or_relabel = [
            (penalty, "K", initial),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *keep_or_relabel * (violation != "blank")],
            insertions,
        ]
    for edits in product(*choices):
        costs, ops, initials = zip(*edits)
        if WELL_FORMED_PATTERN.fullmatch("".join(initials)):
            yield sum(costs), "".join(ops)


def assert_matches_brute_force(spark, turns, **repair_kwargs):
    turns_df = with_conflicting_columns(create_local_df(spark, turns, SCHEMA))
    edits_df = repair_conversations(turns_df, **repair_kwargs)
    conversations = group_by_conversation(turns)
    expected = [
        summarize_conversation(*conversation) for conversation in conversations.items()
    ]
    assert Counter(map(tuple, summarize_repairs(edits_df).collect())) == Counter(
        expected
    )
    rows = edits_df.orderBy("step").collect()
    for conv_id, conv_turns in conversations.items():
        actual = [row for row in rows if row.conv_id == conv_id]
        assert [row.step for row in actual] == list(range(len(actual)))
        assert [row.turn for row in actual if row.edit != "I"] == [
            turn[0] for turn in conv_turns
        ]
        repaired = [
            (row.position, (row.role, row.text)) for row in actual if row.edit != "D"
        ]
        assert repaired == list(
            enumerate(find_best_repair([turn[1:] for turn in conv_turns])[2])
        )


def test_repair_of_up_to_two_rows_minimizes_cost_with_lexicographic_tiebreak():
    turn_types = list(product("suat", (None, "truncated", "blank")))
    for rows in [(), *product(turn_types), *product(turn_types, turn_types)]:
        assert get_repair_cost_and_audit(rows) == min(enumerate_repairs(rows))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=30))
def test_checkpointed_repair_matches_best_first_search(rows):
    turn_types = [
        (role[0], violation)
        for (role, _), violation in zip(rows, find_violations(rows))
    ]
    assert get_repair_cost_and_audit(turn_types) == find_best_repair(rows)[:2]


def test_holds_only_sqrt_n_cost_vectors_in_memory(monkeypatch):
    block_sizes = []
    original_vectors = role_edits._vectors

    def vectors_spy(block, checkpoint, costs):
        block_sizes.append(len(block))
        return original_vectors(block, checkpoint, costs)

    monkeypatch.setattr(role_edits, "_vectors", vectors_spy)
    assert get_repair_cost_and_audit([("u", None), ("a", None)] * 5_000) == (
        0,
        "K" * 10_000,
    )
    assert (max(block_sizes), sum(block_sizes)) == (101, 2 * 10_000)


def test_edit_costs_determine_insert_or_delete():
    single_user_turn = [("u", None)]
    assert get_repair_cost_and_audit(single_user_turn) == (3, "KI")
    assert get_repair_cost_and_audit(single_user_turn, EditCosts(insert=4)) == (4, "D")
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_segment_cannot_return_to_start_state():
    assert find_min_cost_edits([("u", None)], EditCosts(), AFTER_USER, START) is None


@pytest.mark.parametrize("segment_bytes", [1 << 20, 1])
def test_edge_case_turns_match_brute_force_with_and_without_segmentation(
    spark, segment_bytes
):
    assert_matches_brute_force(spark, EDGE_CASE_TURNS, segment_bytes=segment_bytes)


def test_skewed_conversation_is_repaired_in_segments(spark):
    turns = make_random_turns(0, 600) + [(0, 300, "user", "The same.")] * 200
    turns += [
        row
        for conv_id in range(1, 40)
        for row in make_random_turns(conv_id, conv_id % 20 + 1)
    ]
    assert_matches_brute_force(spark, turns, segment_bytes=2_000)


def test_gap_count_is_null_on_long_overflow(spark):
    turns = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    row = summarize_repairs(
        repair_conversations(create_local_df(spark, turns, SCHEMA))
    ).first()
    assert (row.gaps, row.audit) == (None, "KK")


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_repairs(
            repair_conversations(create_local_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_query_returns_optimal_repair_for_each_conversation(spark):
    input_rows = spark.read.parquet(
        f"{get_sample_folder()}/conversations.parquet"
    ).collect()
    repaired = (
        queries.repaired_conversations(spark, get_sample_folder())
        .drop("edit")
        .collect()
    )
    actual = group_by_conversation(repaired)
    for conv_id, turns in group_by_conversation(input_rows).items():
        expected = find_best_repair([turn[1:] for turn in turns])[2]
        assert actual[conv_id] == [
            (position, *row) for position, row in enumerate(expected)
        ]
