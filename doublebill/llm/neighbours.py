"""Approximate nearest neighbour search by inner product, over learned partitions.

Partitions stay small regardless of table size. A router (``routing``) splits the table, another
router splits each child partition, and so on: two levels cover half a million vectors, and five
cover 10^11. Each router is trained in one task, on a bounded sample of its partition, and the
routers are stored as tables.

A partition's probability for a query is the product of the router probabilities along its path. At
each level, the query probes the partitions that are nearly as probable as its best one.

Input tables have ``vec_id`` and ``embedding``; other columns are ignored, whatever their names. Rows
are skipped if the id is null, or if the vector is null, zero, or has a null or non-finite component.
Missing trailing components are treated as 0.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from doublebill.functions.arithmetic import uniform_hash
from doublebill.llm.corpus import Batches
from doublebill.llm.inner_products import (
    to_embedding_matrix,
    select_top_k_hits,
    nearest,
)
from doublebill.llm.routing import Router, fit_router
from doublebill.operators.joins import lookup_join
from doublebill.operators.ranking import top_k
from doublebill.session import add_library_to_worker_path, get_shuffle_partitions
from doublebill.sources.scratch import materialize

# Maximum children per router. Child j of partition p has id p * FAN_OUT + j on the next level.
FAN_OUT = 64
# A task processes about this many indexed vectors at a time, and at most as many queries.
CELL_SIDE = 20_000
_ROWS = "key long, vec_id long, embedding array<double>, partition long"
_HITS = "query_id long, vec_id long, score double"


class IndexLevel(NamedTuple):
    """One index level. ``routers`` has each ``partition``'s ``weights`` and its children's ``sizes``.

    A query probes the children whose log probability is within ``margin`` of its highest.
    """

    routers: DataFrame
    margin: float = math.inf


@dataclass(frozen=True)
class VectorIndex:
    """The valid vectors, each with its ``partition``, and the ``levels`` that route to them.

    ``recall`` is the recall at ``k`` measured on the calibration queries, and ``scores_per_query``
    is the average number of vectors that each of those queries was scored against.
    """

    rows: DataFrame
    levels: Sequence[IndexLevel]
    dimension: int
    k: int
    recall: float
    scores_per_query: float


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    sample_size: int = 8192,
    partition_rows: int = 128,
    n_trials: int = 500,
) -> VectorIndex:
    """Build an index that assigns every vector to a partition of about ``partition_rows`` rows.

    Each router is trained on at most ``sample_size`` vectors. ``n_trials`` rows are then searched by
    brute force against all rows, to find the smallest margins that reach ``target_recall``. Clustered
    vectors need few partitions probed; unstructured vectors need a large fraction of them.
    """
    rows = materialize(_filter_valid_vectors(vectors))
    n_rows, dimension = rows.agg(F.count("*"), F.max(size("embedding"))).first()
    n_levels = next(n for n in count(1) if partition_rows * FAN_OUT**n >= n_rows)
    sizes = rows.groupBy("partition").count()
    levels = []
    dimension = dimension or 1
    for remaining_levels in range(n_levels, 0, -1):
        routers = _fit_routers(
            rows, sizes, dimension, sample_size, partition_rows, remaining_levels
        )
        rows = materialize(
            _assign_partitions(rows, routers, dimension), superseding=rows
        )
        sizes = materialize(rows.groupBy("partition").count())
        child_size = struct((col("partition") % FAN_OUT).alias("part"), "count")
        child_sizes = sizes.groupBy(expr(f"partition DIV {FAN_OUT} AS partition"))
        child_sizes = child_sizes.agg(collect_list(child_size).alias("sizes"))
        levels.append(IndexLevel(routers.join(child_sizes, "partition")))
    trial_queries = materialize(
        rows.orderBy(xxhash64("vec_id", lit("trial"))).limit(n_trials)
    )
    return _calibrate_margins(
        VectorIndex(rows, levels, dimension, k, 1, n_rows), trial_queries, target_recall
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: each query's top ``index.k`` in its probed partitions.

    ``score`` is the inner product in double precision, and ties go to the smaller id. A query never
    matches its own id. It probes more partitions if they hold too few rows, so it gets ``k`` rows,
    or all that exist. Duplicate rows are separate candidates, and queries with the same id share one
    result list. Empty input on either side returns no rows.
    """
    dimension = index.dimension
    k = index.k
    queries = materialize(_filter_valid_vectors(queries))
    probes = _build_root_probes(queries)
    for level in index.levels:
        probes = _route_to_next_level(probes, queries, level, index)

    def rerank(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        probe_lists = query_rows["probed"].combine_chunks()
        leaf_ids = index_rows["own"].to_numpy()
        query_indices = pc.list_parent_indices(probe_lists).to_numpy()
        probed = probe_lists.flatten().to_numpy()
        table_pairs = (
            (
                query_rows.take(query_indices[probed == p]),
                index_rows.filter(leaf_ids == p),
            )
            for p in set(probed)
        )
        return select_top_k_hits(
            (hits for pair in table_pairs for hits in nearest(*pair, dimension, k)), k
        )

    # Search a router's children together, so that a query is shuffled only once per parent.
    parent = expr(f"partition DIV {FAN_OUT}")
    query_rows = probes.groupBy("key", parent.alias("parent")).agg(
        collect_list("partition")
    )
    query_rows = query_rows.toDF("key", "partition", "probed").join(
        queries.drop("partition"), "key"
    )
    index_rows = index.rows.withColumns({"own": col("partition"), "partition": parent})
    top_hits = _top_k_per_query(
        _cogroup_by_partition(query_rows, index_rows, rerank, _HITS), k
    )
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    add_library_to_worker_path(vectors.sparkSession)
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.selectExpr(
        "monotonically_increasing_id() AS key", "*", "0L AS partition"
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)


def _cogroup_by_partition(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``partition`` present on both sides, salted into cells of bounded size."""
    side_counts = left.selectExpr("partition", "1 AS down", "0 AS across")
    side_counts = side_counts.union(right.selectExpr("partition", "0", "1")).groupBy(
        "partition"
    )
    grid_dims = (
        ceil(F.sum(name) / CELL_SIDE).alias(f"n_{name}") for name in ("down", "across")
    )
    grid = materialize(
        side_counts.agg(*grid_dims).filter("n_down > 0 AND n_across > 0")
    )
    cell_keys = ["partition", "down", "across"]
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_replicate(
        rows: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        replicated = lookup_join(rows, grid, ["partition"]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64(key), n_{salt_axis}) AS {salt_axis}",
            f"explode(sequence(0, n_{replica_axis} - 1)) AS {replica_axis}",
        )
        return replicated.repartition(n_partitions, *cell_keys)

    salted_left = salt_and_replicate(left, "down", "across")
    salted_right = salt_and_replicate(right, "across", "down")
    return (
        salted_left.groupBy(*cell_keys)
        .cogroup(salted_right.groupBy(*cell_keys))
        .applyInArrow(func, schema)
    )


def _fit_routers(
    rows: DataFrame,
    sizes: DataFrame,
    dimension: int,
    sample_size: int,
    partition_rows: int,
    n_levels: int,
) -> DataFrame:
    """Fit one router per partition, with a fan-out that reaches ``partition_rows`` in ``n_levels``."""

    def fit_partition(sample: pa.Table) -> pa.Table:
        log2_fan_out = round(
            math.log2(sample["count"][0].as_py() / partition_rows) / n_levels
        )
        vectors = to_embedding_matrix(sample.sort_by("lot")[:sample_size], dimension)
        weights = fit_router(vectors, min(1 << max(log2_fan_out, 0), FAN_OUT)).weights
        return pa.table(
            {"partition": sample["partition"][:1], "weights": [weights.tobytes()]}
        )

    hashed = lookup_join(rows, sizes, ["partition"]).withColumn(
        "lot", uniform_hash("key", "partition")
    )
    # Oversample slightly, so that no partition ends up with an empty sample.
    sample = hashed.filter(col("lot") * col("count") < sample_size + FAN_OUT)
    partitioned = sample.repartition(
        get_shuffle_partitions(rows.sparkSession), "partition"
    )
    routers = partitioned.groupBy("partition").applyInArrow(
        fit_partition, "partition long, weights binary"
    )
    return materialize(routers.withColumn("key", col("partition")))


def _deserialize_router(routers: pa.Table, dimension: int) -> Router:
    return Router(
        np.frombuffer(routers["weights"][0].as_py()).reshape(dimension + 1, -1)
    )


def _assign_partitions(
    rows: DataFrame, routers: DataFrame, dimension: int
) -> DataFrame:
    def assign_children(cell: pa.Table, router: pa.Table) -> pa.Table:
        children = _deserialize_router(router, dimension).place(
            to_embedding_matrix(cell, dimension)
        )
        partition_ids = pa.array(cell["partition"].to_numpy() * FAN_OUT + children)
        return cell.select(["key", "vec_id", "embedding"]).append_column(
            "partition", partition_ids
        )

    return _cogroup_by_partition(rows, routers, assign_children, _ROWS)


def _build_root_probes(queries: DataFrame) -> DataFrame:
    return queries.selectExpr("key", "0L AS partition", "0D AS log_p")


def _route_to_next_level(
    probes: DataFrame, queries: DataFrame, level: IndexLevel, index: VectorIndex
) -> DataFrame:
    """Return ``key, partition, log_p, size, gap``: the next probes, and the margin each requires."""
    dimension = index.dimension
    k = index.k
    margin = level.margin

    def route_queries(cell: pa.Table, router: pa.Table) -> pa.Table:
        children, sizes = (
            column.to_numpy() for column in router["sizes"][0].values.flatten()
        )
        log_p = _deserialize_router(router, dimension).log_probabilities(
            to_embedding_matrix(cell, dimension)
        )[:, children]
        order = np.argsort(-log_p, axis=1)
        log_p = np.take_along_axis(log_p, order, axis=1)
        sizes = sizes[order]
        selected = (log_p[:, :1] - log_p <= margin) | (
            np.cumsum(sizes, axis=1) - sizes <= k
        )
        parent_probes = cell.select(["key", "partition", "log_p"]).take(
            np.nonzero(selected)[0]
        )
        return pa.table(
            {
                "key": parent_probes["key"],
                "partition": parent_probes["partition"].to_numpy() * FAN_OUT
                + children[order][selected],
                "log_p": parent_probes["log_p"].to_numpy() + log_p[selected],
                "size": sizes[selected],
            }
        )

    query_rows = probes.select("key", "partition", "log_p").join(
        queries.drop("partition"), "key"
    )
    schema = "key long, partition long, log_p double, size long"
    candidates = _cogroup_by_partition(query_rows, level.routers, route_queries, schema)
    by_probability = Window.partitionBy("key").orderBy(desc("log_p"), "partition")
    has_enough_rows = F.sum("size").over(by_probability) - col("size") > k
    gap = when(
        has_enough_rows, F.max("log_p").over(by_probability) - col("log_p")
    ).otherwise(0.0)
    return materialize(candidates.withColumn("gap", gap).filter(col("gap") <= margin))


def _calibrate_margins(
    index: VectorIndex, trial_queries: DataFrame, target_recall: float
) -> VectorIndex:
    """Calibrate the margins from the top down, allowing upper levels only a small loss of recall."""
    query_table = trial_queries.toArrow()
    dimension = index.dimension
    k = index.k

    def brute_force_search(batches: Batches) -> Batches:
        batch_hits = (
            hits
            for batch in batches
            for hits in nearest(query_table, batch, dimension, k)
        )
        yield from select_top_k_hits(batch_hits, k).to_batches()

    ground_truth = _top_k_per_query(index.rows.mapInArrow(brute_force_search, _HITS), k)
    ground_truth = ground_truth.join(
        trial_queries.selectExpr("key", "vec_id AS query_id"), "query_id"
    )
    ground_truth = index.rows.select("vec_id", "partition").join(
        broadcast(ground_truth), "vec_id"
    )
    ground_truth = materialize(ground_truth.select("key", "partition"))

    probes = _build_root_probes(trial_queries)
    levels = []
    n_levels = len(index.levels)
    for depth, level in enumerate(index.levels, start=1):
        probes = _route_to_next_level(probes, trial_queries, level, index)
        ancestors = ground_truth.selectExpr(
            "key", f"partition DIV {FAN_OUT ** (n_levels - depth)} partition"
        )
        required_gaps = (
            ancestors.join(probes, ["key", "partition"], "left")
            .select("gap")
            .fillna(math.inf)
        )
        gaps = np.sort([gap for (gap,) in required_gaps.collect()] or [0.0])
        level_recall = 1 - (1 - target_recall) * (depth / n_levels) ** 2
        covered_gaps = gaps[: math.ceil(level_recall * len(gaps))]
        margin = float(covered_gaps[covered_gaps < math.inf].max(initial=0)) + 1e-6
        levels.append(IndexLevel(level.routers, margin))
        probes = probes.filter(col("gap") <= margin)
    n_scores = probes.agg(F.sum("size")).first()[0] or 0
    recall = float(np.mean(gaps <= margin))
    return VectorIndex(
        index.rows, levels, dimension, k, recall, n_scores / max(len(query_table), 1)
    )
