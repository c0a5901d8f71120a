"""Tests for the recursive prefix trie against a sequential reference. All chat turns are synthetic."""

from random import Random

import pytest

from foldwright.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain_trie import NODE_COLUMNS, build_reference_nodes
from tests.support import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * index - 7, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def collect_trie_nodes(turns_df, **options):
    return collect_sorted_rows(
        with_end_digests(build_prefix_trie(turns_df, **options)).select(*NODE_COLUMNS)
    )


def generate_branching_conversations(
    seed: int, count: int, max_turns: int
) -> dict[int, list]:
    """Generate conversations with sparse IDs, each extending a prefix of an earlier one."""
    rng, conversations = Random(seed), [[]]
    turn_pool = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "two words"),
        ("", ""),
        ("u", "serhi"),
    ]
    for _ in range(count):
        parent = rng.choice(conversations[-10:])
        prefix = parent[: rng.randint(len(parent) // 2, len(parent))]
        conversations.append(
            (prefix + rng.choices(turn_pool, k=rng.randint(0, max_turns // 2)))[
                :max_turns
            ]
        )
    ids = rng.sample(range(-(10**6), 10**6), len(conversations))
    return {conv_id: turns for conv_id, turns in zip(ids, conversations) if turns}


@pytest.mark.parametrize("longest", [2, 7, 8, 37])
def test_nodes_and_totals_match_reference(spark, longest):
    conversations = generate_branching_conversations(longest, 300, longest)
    assert collect_trie_nodes(
        create_turns_df(spark, conversations)
    ) == build_reference_nodes(conversations)


def test_handles_conversations_spanning_multiple_rows(spark, as_on_a_cluster):
    conversations = generate_branching_conversations(1, 120, 19)
    assert collect_trie_nodes(
        create_turns_df(spark, conversations), row_turns=4
    ) == build_reference_nodes(conversations)


def test_handles_deep_trie_and_skewed_prefix(spark):
    turns = [("user", f"turn {i}") for i in range(2500)]
    conversations = {
        -1: turns,
        -2: turns[:1024],
        -3: turns[:1023] + [("bot", "no")],
        -4: turns[:2047],
    }
    conversations |= {i * 37: turns[:1] for i in range(3000)}
    assert collect_trie_nodes(
        create_turns_df(spark, conversations)
    ) == build_reference_nodes(conversations)


def test_edge_case_rows_match_reference(spark):
    long_text = generate_text(Random(0), 40_000)
    rows = [
        (1, None, None, None),
        (1, 5, "user", long_text),
        (2, -3, "", ""),
        (2, 0, "user", long_text),
        (2, 0, "user", long_text),
        (3, 1, "user", "tied"),
        (3, 1, "bot", "tied"),
        (None, 0, "user", "of no conversation"),
    ]
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("bot", "tied"), ("user", "tied")],
        0: [],
    }
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    conv_ids_df = spark.createDataFrame([(0,), (0,), (2,), (None,)], "conv_id long")
    actual = collect_trie_nodes(
        turns_df.selectExpr("*", "1 depth", "2 symbol"), conversations=conv_ids_df
    )
    assert actual == build_reference_nodes(expected)


def test_handles_empty_input_and_conversations_without_turns(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_trie_nodes(empty_df) == []
    conv_ids_df = spark.range(2).toDF("conv_id")
    assert collect_trie_nodes(
        empty_df, conversations=conv_ids_df
    ) == build_reference_nodes({0: [], 1: []})
