"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from doublebill.llm.prefix_trie import build_trie
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def table(spark, turns):
    turns = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turns], TURNS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(turns).repartition(3))


def assert_matches_reference_trie(trie, conversations):
    expected = brute_force.build_reference_trie(conversations)
    assert rows(trie.nodes) == sorted(expected)
    endings_by_node = defaultdict(list)
    for conv_id, depth, _, page in rows(trie.endings):
        endings_by_node[conv_id, depth] += page
    assert endings_by_node == {
        node[:2]: conv_ids for node, conv_ids in expected.items() if conv_ids
    }


def make_trie(spark, conversations, **options):
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    conv_ids_df = spark.createDataFrame(pa.table({"conv_id": list(conversations)}))
    return build_trie(table(spark, turns), conv_ids_df, **options)


@pytest.mark.parametrize("shard_turns", [1, 37, 250_000])
def test_trie_is_independent_of_shard_size(spark, shard_turns):
    rng, conversations = random.Random(0), {0: []}
    choices = [("user", "yes"), ("user", "no thanks"), ("assistant", "yes"), ("", "")]
    for conv_id in rng.sample(range(-5000, 5000), 400):
        base_turns = rng.choice(list(conversations.values()))
        prefix = base_turns[: rng.choice([0, 1, 7, 8, 15, 16, 99])]
        conversations[conv_id] = prefix + rng.choices(
            choices, k=rng.choice([0, 0, 1, 2, 14])
        )
    assert_matches_reference_trie(
        make_trie(spark, conversations, shard_turns=shard_turns), conversations
    )


def test_heavily_duplicated_conversation_is_not_collected_into_one_row(
    spark, like_a_cluster
):
    shared_prefix = [("system", "be kind"), ("user", "hello there you")]
    conversations = {
        n: shared_prefix + [("user", f"own {n}")] * (n % 3) for n in range(3000)
    }
    trie = make_trie(spark, conversations, shard_turns=300)
    assert_matches_reference_trie(trie, conversations)
    assert trie.endings.agg(F.max(size("ends"))).first()[0] <= 100


def test_skewed_conversation_lengths(spark):
    long_turns = [("user", f"step {n % 7}") for n in range(5000)]
    conversations = {n: long_turns[: n % 5] for n in range(20_000)}
    conversations |= {
        -1: long_turns,
        -2: long_turns[:3000],
        -3: long_turns[:4000] + [("user", "other")],
    }
    assert_matches_reference_trie(make_trie(spark, conversations), conversations)


def test_edge_case_rows(spark):
    turns = [
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "user", LONG_TEXT),
        (3, 0, "", ""),
        (3, 1, "user", f"{LONG_TEXT} more"),
        (4, 0, "a:", "b"),
        (5, 0, "a", ":b"),
        (6, 0, "user", "again"),
        (6, 0, "user", "again"),
        (None, 0, "user", "whose?"),
    ]
    expected = {
        1: [("", ""), ("user", LONG_TEXT)],
        2: [("", ""), ("user", LONG_TEXT)],
        3: [("", ""), ("user", f"{LONG_TEXT} more")],
        4: [("a:", "b")],
        5: [("a", ":b")],
        6: [("user", "again")] * 2,
    }
    assert_matches_reference_trie(build_trie(table(spark, turns)), expected)


def test_deterministic_tie_breaking_and_custom_token_count(spark):
    turns = [
        (conv_id, 0, "user", text)
        for conv_id, text in [(1, "ab"), (1, "cde"), (2, "cde"), (2, "ab")]
    ]
    nodes_df = build_trie(table(spark, turns), n_tokens=length("text")).nodes
    assert rows(nodes_df.select("depth", "n_convs")) == [(0, 2), (1, 2), (2, 2)]
    assert nodes_df.filter("depth = 0").first().saved_tokens == 5


def test_empty_input(spark):
    assert_matches_reference_trie(build_trie(table(spark, [])), {})
