"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nearmark.llm import joins, prefix_trie
from nearmark.llm.perfect_hash import ABSENT, PerfectHash
from nearmark.llm.prefix_trie import PrefixTrie, ShardingConfig
from nearmark.llm.prefixes import build_prefix_paths
from nearmark.llm.summaries import describe_trie
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows
from tests.llm import plain_structures as plain

pytestmark = pytest.mark.usefixtures("interpreted")

COLLIDING_COLUMNS = "node parent depth said span n_tokens shard is_last high".split()
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.coalesce(3).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS}
    )


def make_conversation_dfs(
    spark, conversations, turn_number_fn=lambda conv_id, position: position
):
    rows = [
        (conv_id, turn_number_fn(conv_id, i), *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, rows[::-1]), spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )


def make_branching_conversations(n_conversations, max_turns):
    """Generate conversations with mostly identical turns, so that they share prefixes of every length."""
    rng = random.Random(3)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "héllo")]
    conv_ids = rng.sample(range(-(10**6), 10**6), n_conversations)
    return {
        conv_id: rng.choices(choices, [12, 1, 1], k=rng.randint(0, max_turns))
        for conv_id in conv_ids
    }


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    fine = ("assistant", "fine")
    bye = ("assistant", "bye")
    result_df = describe_trie(
        *make_conversation_dfs(
            spark, {10: [hello, fine], 9: [hello, fine], 7: [hello, bye], 8: []}
        )
    )
    expected = [
        (7, 0, None, 4, 1, 2, 14, plain.sha256_hex("8")),
        (7, 1, 7, 3, 2, 2, 14, plain.sha256_hex("")),
        (7, 2, 7, 1, 0, 1, 0, plain.sha256_hex("7")),
        (9, 2, 7, 2, 0, 1, 4, plain.sha256_hex("9,10")),
    ]
    assert_same_rows(result_df, expected)


def test_trie_matches_reference_with_many_duplicate_conversations(spark):
    conversations = make_branching_conversations(600, 9)
    conversations.update(
        dict.fromkeys(
            list(conversations)[::3], [("user", "hi"), ("assistant", "always the same")]
        )
    )
    assert_same_rows(
        describe_trie(*make_conversation_dfs(spark, conversations)),
        plain.trie(conversations),
    )


def test_result_is_independent_of_sharding_and_turn_numbering(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: 0})
    conversations = make_branching_conversations(150, 30)
    turns_df, ids_df = make_conversation_dfs(
        spark,
        conversations,
        lambda conv_id, position: (position - 3) * (1 + conv_id % 2000),
    )
    trie = PrefixTrie.build(
        turns_df,
        ids_df,
        sharding=ShardingConfig(most_members=3, band_depth=4, shard_rows=20),
    )
    assert_same_rows(
        trie.nodes.select(*COLUMNS), [node[:-1] for node in plain.trie(conversations)]
    )


def test_common_prefix_and_long_conversation_do_not_skew_shards(spark):
    conversations = {
        conv_id: [("system", "be kind"), ("user", str(conv_id % 1500 * (conv_id % 2)))]
        for conv_id in range(3000)
    }
    conversations[-1] = [("user", "again")] * 5000
    paths_df = build_prefix_paths(*make_conversation_dfs(spark, conversations), "1")
    sharded_df = prefix_trie._assign_shards(
        paths_df, ShardingConfig(most_members=8, band_depth=16, shard_rows=200)
    )
    assert sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0] < 2 * 200


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None),
        (1, -5, "a", long_text),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (None, 0, "a", "no id"),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "a", long_text + "y"),
        (4, 0, "ab", "c"),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
    ]
    rows += [
        (6, 0, "a", "one"),
        (6, 0, "a", "two"),
        (7, 0, "a", "two"),
        (7, 0, "a", "one"),
    ]
    empty_turn = ("", "")
    tied_turns = [("a", "one"), ("a", "two")]
    normalized = {
        1: [empty_turn, ("a", long_text)],
        2: [empty_turn, ("a", long_text)],
        3: [empty_turn, ("a", long_text + "y")],
    }
    normalized |= {4: [("ab", "c")] * 2, 5: [("a", "bc")], 6: tied_turns, 7: tied_turns}
    assert_same_rows(describe_trie(table(spark, rows)), plain.trie(normalized))


def test_paths_join_to_nodes_with_custom_token_count_expression(spark):
    turns_df, _ = make_conversation_dfs(
        spark, dict.fromkeys([1, 2], [("user", "two words")])
    )
    trie = PrefixTrie.build(turns_df, tokens="size(split(text, ' '))")
    terminal_nodes_df = (
        trie.paths.where("is_last")
        .select("node", "conv_id")
        .join(trie.nodes.drop("conv_id"), "node")
    )
    assert_same_rows(
        terminal_nodes_df.select("conv_id", "n_tokens", "n_ends", "saved_tokens"),
        [(1, 2, 2, 2), (2, 2, 2, 2)],
    )


def test_empty_input(spark):
    assert describe_trie(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_detects_absent_keys(size):
    keys = np.column_stack(
        [np.arange(2 * size + 1) % 7, np.arange(2 * size + 1) // 7]
    ).astype(np.uint64)
    hash_table = PerfectHash(keys[:size])
    assert sorted(hash_table.slots(keys[:size])) == list(range(size)) and set(
        hash_table.slots(keys[size:])
    ) == {ABSENT}


def test_rejects_duplicate_keys_and_digest_collisions():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.zeros((2, 2), np.uint64))
    digests = {
        "node": [b"n" * 16] * 2,
        "parent": [b"p" * 16] * 2,
        "said": [b"a" * 16, b"b" * 16],
    }
    with pytest.raises(ValueError, match="same digest"):
        prefix_trie._NodeTable(pa.table({**digests, "depth": [1, 1]}), 4)


def test_lookup_returns_longest_matching_prefix(spark, configure, monkeypatch):
    conversations = list(make_branching_conversations(90, 9).items())
    indexed = dict(conversations[:40])
    queries = {**dict(conversations[30:]), 1: [("user", "new" * 100_000)], 2: []}
    trie = PrefixTrie.build(*make_conversation_dfs(spark, indexed))
    configure({BROADCAST_LIMIT_SETTING: 0})
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    assert_same_rows(
        trie.look_up(*make_conversation_dfs(spark, queries)),
        list(plain.look_up_prefixes(indexed, queries)),
    )


def test_lookup_in_empty_trie_finds_no_match(spark):
    query_df = table(
        spark,
        [
            (1, None, None, None),
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (None, 0, "user", "hi"),
        ],
    )
    assert_same_rows(
        PrefixTrie.build(table(spark, [])).look_up(query_df), [(1, 3, 4, 0, 0, None)]
    )
