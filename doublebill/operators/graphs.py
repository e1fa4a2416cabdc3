"""Primitives for iterative graph algorithms. Each iteration is materialized to shared storage."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from doublebill.operators.grouping import Transform, collect_sorted
from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import symmetrize_pairs
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

EDGES_PER_SHARD = 100_000
# A task streams the edges of its tile, keeping one block of values and one of sums in memory.
EDGES_PER_TILE = 8_000_000
NODES_PER_BLOCK = 500_000


@contextmanager
def sending_along(edges: DataFrame, width: int | None = None) -> Iterator[Transform]:
    """Prepare a materialized table of ``source, target`` edges for repeated message passing.

    Yields a function that propagates each row of a table keyed by ``node`` along the node's
    outgoing edges. The result has the target as ``node``, plus the edge's other columns. Edges are
    partitioned once, with those of hub nodes split into shards, so that only node tables are
    shuffled afterwards. ``width`` is the partition count and defaults to the session's shuffle
    partitions.
    """
    n_shards = ceil(count("*") / EDGES_PER_SHARD).cast("int")
    hubs = materialize(
        edges.groupBy("source").agg(n_shards.alias("shards")).filter("shards > 1")
    )
    has_hubs = not hubs.isEmpty()

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        if has_hubs:
            df = df.join(hubs, "source", "left").fillna({"shards": 1})
        else:
            df = df.withColumn("shards", lit(1))
        return df.withColumn("shard", shard).drop("shards")

    join_keys = ["source", "shard"]
    width = width or get_shuffle_partitions(edges.sparkSession)
    sharded_edges = with_shard(edges, pmod(F.hash("target"), "shards"))
    sharded_edges = (
        sharded_edges.repartition(width, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    exploded_shards = explode(sequence(lit(0), F.col("shards") - 1))

    def propagate(nodes: DataFrame) -> DataFrame:
        messages = with_shard(
            nodes.withColumnRenamed("node", "source"), exploded_shards
        )
        return (
            sharded_edges.join(messages, join_keys)
            .drop(*join_keys)
            .withColumnRenamed("target", "node")
        )

    try:
        yield propagate
    finally:
        sharded_edges.unpersist()


@contextmanager
def summing_along(edges: DataFrame, n_nodes: int) -> Iterator[Transform]:
    """Prepare materialized ``source, target, weight`` edges for repeated matrix-vector products.

    Nodes must be numbered from 0. Yields a function that takes ``node, value`` for all ``n_nodes``
    and returns the weighted sum of source values for each target. Nodes are assigned to blocks
    round-robin, and edges are partitioned once into a tile per pair of blocks. Each tile receives
    its source values as one array and pre-aggregates its edges before the shuffle.
    """
    n_tiles = max(
        get_shuffle_partitions(edges.sparkSession), edges.count() / EDGES_PER_TILE
    )
    n_blocks = math.ceil(max(math.sqrt(n_tiles), n_nodes / NODES_PER_BLOCK))
    tiled_edges = edges.selectExpr(
        f"int(source % {n_blocks} * {n_blocks} + target % {n_blocks}) AS tile",
        f"int(source DIV {n_blocks}) AS source_at",
        f"int(target DIV {n_blocks}) AS target_at",
        "weight",
    )
    tiled_edges = tiled_edges.repartition(math.ceil(n_tiles), "tile").persist()
    first_tile = F.col("block") * n_blocks
    exploded_tiles = explode(sequence(first_tile, first_tile + n_blocks - 1)).alias(
        "tile"
    )
    target = expr(f"bigint(target_at) * {n_blocks} + tile % {n_blocks} AS node")
    weighted_sum = F.sum(F.col("weight") * get("values", "source_at")).alias("value")

    def propagate(nodes: DataFrame) -> DataFrame:
        nodes_with_block = nodes.withColumn(
            "block", (F.col("node") % n_blocks).cast("int")
        )
        blocks = collect_sorted(nodes_with_block, ["block"], ["node", "value"], "nodes")
        tile_values = blocks.select(
            exploded_tiles, F.col("nodes.value").alias("values")
        )
        return (
            tiled_edges.join(tile_values.hint("shuffle_hash"), "tile")
            .groupBy(target)
            .agg(weighted_sum)
        )

    try:
        yield propagate
    finally:
        tiled_edges.unpersist()


@contextmanager
def sending_through_raters(entries: DataFrame) -> Iterator[Transform]:
    """Propagate values between co-rated movies in two linear hops, without generating movie pairs.

    ``entries`` is a materialized table of ``user_id, movie_id, weight``. The yielded function takes
    ``node, value`` for movies, sums the values per user, and sends that sum times ``weight`` back
    to each of the user's movies, again as ``node, value``.
    """
    movie_to_user = entries.select("movie_id", "user_id").toDF("source", "target")
    user_to_movie = entries.select("user_id", "movie_id", "weight").toDF(
        "source", "target", "weight"
    )
    with sending_along(movie_to_user) as send_to_users, sending_along(
        user_to_movie
    ) as send_to_movies:

        def propagate(movies: DataFrame) -> DataFrame:
            user_sums = (
                send_to_users(movies).groupBy("node").agg(F.sum("value").alias("value"))
            )
            return send_to_movies(user_sums).select(
                "node", expr("weight * value AS value")
            )

        yield propagate


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for ``node_1, node_2`` edges, using the smallest node as label.

    Uses randomized contraction: each node merges into the neighbour with the smallest hash until no
    edges remain. The graph shrinks by a constant factor per iteration, so even a chain of n nodes
    takes O(log n) iterations.
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.)
    """
    edges = materialize(edges.select("node_1", "node_2"))
    parent_maps: list[DataFrame] = []
    while not parent_maps or not edges.isEmpty():
        parent_maps.append(materialize(_choose_parents(edges, seed=len(parent_maps))))
        edges = materialize(_contract_edges(edges, parent_maps[-1]), superseding=edges)

    roots = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        resolved = lookup_join(
            parent_map, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = resolved.select("node", coalesce("root", "parent").alias("parent"))
    roots = materialize(roots)
    labels = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return lookup_join(roots, labels, ["parent"]).select("node", "component")


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (F.col(name).alias("id") for name in ("node", "other"))
    min_hash_endpoint = least(
        *(struct(xxhash64(col, lit(seed)).alias("hash"), col) for col in endpoints)
    )
    directed_edges = symmetrize_pairs(edges, node=("node", "other"))
    return directed_edges.groupBy("node").agg(
        F.min(min_hash_endpoint)["id"].alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for n in (1, 2):
        edges = lookup_join(
            edges, parents.toDF(f"node_{n}", f"parent_{n}"), [f"node_{n}"]
        )
    endpoints = "parent_1", "parent_2"
    contracted = edges.select(
        least(*endpoints).alias("node_1"), greatest(*endpoints).alias("node_2")
    )
    return contracted.filter("node_1 != node_2").distinct()
