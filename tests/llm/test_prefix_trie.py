"""Tests that the prefix trie matches a reference trie keyed by full prefixes. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from cardlens.llm.definitions import PREFIX_TRIE_SQL
from cardlens.llm.jobs import run_conversation_prefixes
from cardlens.llm.prefix_trie import TURNS_PER_RUN, build_prefix_trie
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, create_df, sort_rows, tuples

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return the expected trie nodes for conversations given as lists of (role, text) pairs."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        leaf_count = sum(leaf_count for leaf_count, _ in child_stats) or 1
        saved_chars = sum(chars for _, chars in child_stats) + (len(ids) - 1) * len(
            prefix[-1][1] if prefix else ""
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                len(child_stats),
                leaf_count,
                saved_chars,
                digest,
            )
        )
        children[prefix[:-1]].append((leaf_count, saved_chars))
    return sort_rows(nodes)


def build_trie_rows(
    spark, conversations: dict[int, list[tuple]], run_turns: int = TURNS_PER_RUN
) -> list[tuple]:
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, rows).repartition(3),
        "path",
        "step",
        "depth",
        "key",
    )
    return tuples(
        build_prefix_trie(
            turns,
            create_df(spark, "conv_id bigint", [(c,) for c in conversations]),
            run_turns,
        )
    )


@pytest.mark.parametrize("run_turns", [1, 40, TURNS_PER_RUN])
def test_trie_matches_reference_for_any_run_size(
    spark, as_if_large, scalable_plans, run_turns
):
    rng = random.Random(run_turns)
    turns = [("user", "hi")] * 6 + [
        ("bot", "hi"),
        ("us", "erhi"),
        (None, "é😀"),
        ("", "é😀"),
        ("user", None),
    ]
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(400)]
    conversations = {conv_id: rng.choices(turns, k=rng.randrange(7)) for conv_id in ids}
    assert build_trie_rows(spark, conversations, run_turns) == reference_trie(
        conversations
    )


def test_handles_many_duplicate_conversations_and_edge_case_texts(spark):
    conversations = {
        conv_id: [("user", "hi"), ("bot", "hello")] for conv_id in range(-3000, 9000)
    }
    conversations |= {
        7 * i: [("user", "hi"), ("bot", text)]
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    conversations |= {10_000 + i: [("user", "long " * 400_000)] for i in range(2)}
    assert build_trie_rows(spark, conversations) == reference_trie(conversations)


def test_handles_long_conversations_that_are_prefixes_of_each_other(spark):
    longest = [("user", f"turn {i}") for i in range(500)]
    conversations = {length: longest[:length] for length in range(0, 501, 20)}
    conversations |= {
        -length: [*longest[:length], ("bot", "aside")] for length in range(10, 500, 70)
    }
    assert build_trie_rows(spark, conversations, run_turns=600) == reference_trie(
        conversations
    )


def test_turn_ordering_puts_nulls_first_keeps_duplicates_and_breaks_ties_deterministically(
    spark,
):
    rows = [
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
        (1, None, "b", "y"),
        (None, 0, "a", "no conversation"),
    ]
    rows += [(2, 0, "b", "y"), (2, 1, "a", "x"), (2, 2, "a", "x")]
    expected_turns = [("b", "y"), ("a", "x"), ("a", "x")]
    assert tuples(
        build_prefix_trie(create_df(spark, TURN_SCHEMA, rows))
    ) == reference_trie({1: expected_turns, 2: expected_turns})
    tied_rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")]
    assert tuples(
        build_prefix_trie(create_df(spark, TURN_SCHEMA, tied_rows)).select(
            "depth", "n_convs"
        )
    ) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_returns_no_nodes_and_empty_conversations_return_only_root(spark):
    assert build_trie_rows(spark, {}) == []
    assert build_trie_rows(spark, {3: [], 10: []}) == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,10").hexdigest())
    ]


def test_job_matches_reference_sql(spark, medium_data, tmp_path):
    assert_matches_sql(
        run_conversation_prefixes(spark, medium_data), PREFIX_TRIE_SQL, medium_data
    )
    turns = spark.read.parquet(f"{medium_data}/conversations.parquet")
    shortened = turns.selectExpr(
        "conv_id", "turn", "role", "repeat('x', length(text) % 3) AS text"
    )
    shortened.write.parquet(str(tmp_path / "conversations.parquet"))
    assert_matches_sql(
        run_conversation_prefixes(spark, str(tmp_path)), PREFIX_TRIE_SQL, str(tmp_path)
    )
