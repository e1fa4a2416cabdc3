"""Build a trie of conversations to find shared prefixes and the tokens saved by reusing them.

1. Each turn is hashed to a 128-bit digest on the map side, so no text is shuffled.
2. Conversations are sorted by their digests and range-partitioned into shards with a bounded number
   of turns. A very common prefix spans multiple shards instead of causing skew.
3. Each shard computes its nodes using padded matrices (``turn_matrices``).
4. Only nodes on the path of a shard's first or last conversation can span shards. Their partial
   aggregates are merged by prefix digest.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    substring,
    unhex,
    when,
)

from doublebill.llm.arrays import lengths_to_offsets
from doublebill.llm.corpus import sanitized_text
from doublebill.llm.turn_matrices import (
    Paths,
    ShardNodes,
    aggregate_nodes,
    lexicographic_order,
)
from doublebill.operators.grouping import collect_sorted
from doublebill.operators.joins import lookup_join
from doublebill.operators.ranking import add_running_totals
from doublebill.session import add_library_to_worker_path, get_shuffle_partitions
from doublebill.sources.scratch import materialize

# A shard holds this many turns plus the remainder of its last conversation, using about 100 MB.
TURNS_PER_SHARD = 250_000
_DIGEST_BYTES = 16
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "n_tokens")
_PARTIAL_NODE_SCHEMA = ", ".join(f"{name} long" for name in (*_NODE_COLUMNS, "shard"))
_PARTIAL_NODE_SCHEMA += ", ends array<long>, prefix binary, parent_prefix binary"


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Nodes are keyed by their minimum ``conv_id`` and ``depth``.

    A node's role and text are those of turn number ``depth`` (1-based) in that conversation.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root); ``n_convs``, the
            number of conversations with this prefix; ``n_children``; ``n_leaves``, the number of
            leaves in its subtree; ``n_ends``, the number of conversations that end here;
            ``n_tokens``, the token count of its last turn; and ``saved_tokens``, the sum of
            ``(n_convs - 1) * n_tokens`` over its subtree. A subtree includes the node itself.
        endings: ``conv_id, depth, page, ends``. Concatenated in ``page`` order, the ``ends`` arrays
            list the ids of the conversations that end at the node, in ascending order. Array length
            is bounded by the shard size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct prefix.

    The root is the empty prefix. ``conversations`` may supply additional ``conv_id`` values; those
    without turns end at the root. ``n_tokens`` computes a turn's token count from its role and
    text; by default it counts words separated by ASCII whitespace.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Turns are
    ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate
    turns. Text is never truncated, and each conversation is collected into a single row at 40 bytes
    per turn. Other columns are ignored, regardless of name. With no conversations, the trie has no
    nodes, including the root.
    """
    add_library_to_worker_path(turns.sparkSession)
    paths = materialize(_build_paths(turns, conversations, n_tokens))
    partial_nodes = materialize(
        _shards(paths, shard_turns)
        .groupBy("shard")
        .applyInArrow(_build_shard_nodes, _PARTIAL_NODE_SCHEMA)
    )

    boundary_nodes = partial_nodes.filter(isnotnull("prefix"))
    merged_nodes = boundary_nodes.groupBy("prefix", "parent_prefix", "depth").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "shard", "n_tokens")),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    merged_nodes = materialize(merged_nodes)
    # Replicate the id mapping per shard to limit skew: no join key below has more rows than a shard.
    global_ids = lookup_join(
        boundary_nodes.select("shard", "prefix"), merged_nodes.drop("shard"), ["prefix"]
    )
    global_ids = materialize(global_ids.select("shard", "prefix", "conv_id"))

    def resolve_global_ids(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        joined = df.join(
            global_ids.toDF("shard", prefix_col, "whole"), ["shard", prefix_col], "left"
        )
        return joined.withColumn(id_col, coalesce("whole", id_col))

    nodes = partial_nodes.filter(isnull("prefix")).unionByName(
        merged_nodes, allowMissingColumns=True
    )
    endings = resolve_global_ids(
        partial_nodes.filter("n_ends > 0"), "prefix", "conv_id"
    )
    return PrefixTrie(
        resolve_global_ids(nodes, "parent_prefix", "parent_conv_id").select(
            *_NODE_COLUMNS
        ),
        endings.select("conv_id", "depth", col("shard").alias("page"), "ends"),
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, n_tokens: Column | None
) -> DataFrame:
    """Return ``conv_id, digests, tokens``, where both arrays start with an entry for the root."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    text = sanitized_text()
    role = coalesce(col("role").cast("string"), lit(""))
    content = concat_ws(":", octet_length(role), role, text)
    if n_tokens is None:
        n_tokens = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    hashed_turns = turns.select(
        conv_id,
        "turn",
        unhex(substring(sha2(content, 256), 1, 2 * _DIGEST_BYTES)).alias("digest"),
        coalesce(n_tokens.cast("int"), lit(0)).alias("n_tokens"),
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    collected = collect_sorted(
        hashed_turns.dropna(subset="conv_id"),
        ["conv_id"],
        hashed_turns.columns[1:],
        "turns",
    )
    non_null_turns = F.filter("turns", lambda turn: turn.digest.isNotNull())
    return collected.withColumn("turns", non_null_turns).select(
        "conv_id",
        concat(array(lit(b"")), "turns.digest").alias("digests"),
        concat(array(lit(0)), "turns.n_tokens").alias("tokens"),
    )


def _shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Range-partition paths by ``shard``.

    The last path of each shard is replicated to the next shard with a null ``conv_id``.
    """
    n_partitions = get_shuffle_partitions(paths.sparkSession)
    assigned = add_running_totals(
        paths, [], ["digests", "conv_id"], turns=size("digests")
    )
    assigned = assigned.selectExpr(
        "*",
        f"least({shard_turns}, turns_total DIV {n_partitions} + 1) AS room",
        "turns_before DIV room AS home",
        "(turns_before + size(digests)) DIV room AS home_of_next",
    )
    shard_ids = array_distinct(array("home", "home_of_next"))
    replicated = assigned.withColumn("shard", explode(shard_ids))
    conv_id_or_null = when(col("shard") == col("home"), col("conv_id")).alias("conv_id")
    return replicated.select("shard", conv_id_or_null, "digests", "tokens").repartition(
        n_partitions, "shard"
    )


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("conv_id", null_placement="at_start")
    digests = shard["digests"]
    has_predecessor = shard["conv_id"].null_count > 0
    lengths = pc.list_value_length(digests).to_numpy()
    # Dense ranks preserve digest order, so all shards sort consistently.
    turn_ids = (
        pc.rank(pc.list_flatten(digests), tiebreaker="dense")
        .to_numpy()
        .astype(np.int32)
    )
    paths = Paths(turn_ids, lengths_to_offsets(lengths)[:-1], lengths)
    order = lexicographic_order(paths)
    conv_ids = shard["conv_id"].fill_null(0).to_numpy()[order]
    token_counts = pc.list_flatten(shard["tokens"]).to_numpy()
    nodes = aggregate_nodes(paths.take(order), conv_ids, token_counts, has_predecessor)

    prefixes = _hash_boundary_prefixes(nodes, digests.take(order), int(has_predecessor))
    parents = pa.array(nodes.parent, mask=nodes.depth == 0)
    return pa.table(
        {
            **{
                name: getattr(nodes, name)
                for name in _NODE_COLUMNS
                if name in nodes._fields
            },
            "parent_conv_id": pa.array(nodes.conv_id).take(parents),
            "shard": pa.repeat(shard["shard"][0], len(parents)),
            "ends": pa.ListArray.from_arrays(
                lengths_to_offsets(nodes.n_ends), nodes.ends
            ),
            "prefix": prefixes,
            "parent_prefix": prefixes.take(parents),
        }
    )


def _hash_boundary_prefixes(
    nodes: ShardNodes, digests: pa.ChunkedArray, first_row: int
) -> pa.Array:
    """Return a prefix digest for each node on the first or last row's path, and null for others."""
    prefixes = [None] * len(nodes.depth)
    for row in {first_row, len(digests) - 1} - {len(digests)}:
        on_path = (nodes.first_row <= row) & (row < nodes.first_row + nodes.n_convs)
        hasher = hashlib.blake2b(digest_size=_DIGEST_BYTES)
        for node, digest in zip(np.flatnonzero(on_path), digests[row].as_py()):
            hasher.update(digest)
            prefixes[node] = hasher.digest()
    return pa.array(prefixes, pa.binary())
