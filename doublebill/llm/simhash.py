"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a grid range join.

Each fingerprint is split into segments, whose popcounts are its coordinates on a grid. Flipping a
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

1. Identical fingerprints are deduplicated into one point, however many documents share them.
2. Each point is replicated to the grid cells within half the maximum distance, so any two points
   in range share at least one cell.
3. Full fingerprints are compared within each cell, keeping only edges that merge components.

The grid resolution scales with the number of points. Points in cells that are still skewed are
reassigned to the finest grid (one bit per segment), where the size of every cell is bounded.
"""

import math
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    shiftleft,
    shiftrightunsigned,
    size,
)

from doublebill.llm.arrays import positions_in_rows
from doublebill.llm.corpus import (
    Batches,
    deduplicate_by_id,
    map_text_batches,
    select_texts,
    exclude_ids,
)
from doublebill.operators.graphs import connected_components
from doublebill.operators.grouping import (
    collect_sorted,
    find_skewed_keys,
    split_by_skewed_keys,
)
from doublebill.operators.joins import lookup_join
from doublebill.sources.scratch import materialize

BITS = 64
SEED = 42
# Approximate number of points above which a cell is treated as skewed.
CELL_POINTS = 512
# Target number of unrelated points that share a cell with a given point by chance.
_CHANCE_VISITORS = 8
_BATCH_BYTES = 1 << 20
# Masks the lowest bit of each 32-bit lane, so one sum counts two bits across up to 2**32 hashes.
_TWO_LANES = np.uint64(1 << 32 | 1)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``, the bitwise majority of each text's shingle hashes.

    A bit is set if it is set in more than half of the hashes. Shingles are all sequences of
    ``shingle_words`` consecutive words, including duplicates, ASCII-lowercased, joined by spaces
    and hashed with XXH64. A shorter text is a single shingle, and a null, empty or blank text has
    fingerprint 0. Each input row yields one output row, even if its id is null or duplicated.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        simhashes = _compute_fingerprints(
            batch["text"].cast(pa.binary()).to_pylist(), shingle_words
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": simhashes.view(np.int64)}
        )

    return map_text_batches(
        select_texts(docs),
        fingerprint_batch,
        "doc_id long, fingerprint long",
        _BATCH_BYTES,
    )


def _compute_fingerprints(batch: list[bytes], shingle_words: int) -> np.ndarray:
    documents = [text.lower().split() for text in batch]
    counts = np.array(
        [max(len(words) - shingle_words + 1, min(len(words), 1)) for words in documents]
    )
    shingles = chain.from_iterable(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        for words in documents
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    hashes = np.fromiter(digests, np.uint64, counts.sum())

    simhashes = np.zeros(len(batch), np.uint64)
    non_empty = counts > 0
    starts = (np.cumsum(counts) - counts)[non_empty]
    for bit in range(BITS // 2):
        lane_sums = np.add.reduceat(hashes >> bit & _TWO_LANES, starts)
        for bit_index, n_set in (
            (bit, lane_sums & 0xFFFFFFFF),
            (bit + 32, lane_sums >> 32),
        ):
            simhashes[non_empty] |= (2 * n_set > counts[non_empty]).astype(
                np.uint64
            ) << bit_index
    return simhashes


def find_simhash_duplicates(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, fingerprint, component_id, kept`` per document.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; no such pair is missed. ``component_id`` is the smallest id in the connected
    component, and that document is marked as kept.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are
    ignored, regardless of name. Empty input returns no rows.
    """
    return _group_duplicates(deduplicate_by_id(docs), max_distance, shingle_words)


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return the rows that ``find_simhash_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _group_duplicates(docs, max_distance, shingle_words).filter("NOT kept")
    )


def _group_duplicates(
    docs: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    points = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_documents")
    )
    points = materialize(points)

    edges = materialize(find_spanning_links(points.select("fingerprint"), max_distance))
    for side in (1, 2):
        node_lookup = points.select("fingerprint", "node").toDF(
            f"fingerprint_{side}", f"node_{side}"
        )
        edges = lookup_join(edges, node_lookup, [f"fingerprint_{side}"])
    grouped = points.join(connected_components(edges), "node", "left")
    grouped = grouped.filter("n_documents > 1 OR component < node")
    canonical_id = coalesce("component", "node").alias("name")
    canonical_ids = materialize(grouped.select("fingerprint", canonical_id))

    component_id = coalesce("name", "doc_id")
    return lookup_join(doc_fingerprints, canonical_ids, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def find_spanning_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint_1, fingerprint_2`` edges that span the near-duplicate graph.

    The edges produce the same connected components as the set of all pairs within
    ``max_distance``. ``points`` must be a materialized table of distinct ``fingerprint`` values.
    """
    radius = -(-max_distance // 2)
    cell_points = explode_to_grid_cells(
        points, choose_segment_count(points.count(), radius), radius
    )
    skewed_cells = find_skewed_keys(cell_points, ["cell"], CELL_POINTS)
    if skewed_cells is None:
        return _verify_candidates(cell_points, max_distance)
    unskewed, skewed = split_by_skewed_keys(cell_points, skewed_cells)
    finest_grid = explode_to_grid_cells(
        materialize(skewed.select("fingerprint").distinct()), BITS, radius
    )
    return _verify_candidates(unskewed, max_distance).union(
        _verify_candidates(finest_grid, max_distance)
    )


def _get_segment_layout(n_segments: int) -> list[tuple[int, int]]:
    """Return the lowest bit and the width of each segment."""
    boundaries = (BITS * n // n_segments for n in range(n_segments + 1))
    return [(low, high - low) for low, high in pairwise(boundaries)]


def choose_segment_count(n_points: int, reach: int) -> int:
    """Return the smallest segment count that keeps collisions of unrelated fingerprints low."""
    for n_segments in range(4, BITS):
        widths = (width for _, width in _get_segment_layout(n_segments))
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            n_points * (2 * n_segments + 1) ** reach * collision_prob
            <= _CHANCE_VISITORS
        ):
            return n_segments
    return BITS


def explode_to_grid_cells(points: DataFrame, n_segments: int, reach: int) -> DataFrame:
    """Return ``fingerprint, cell`` for each cell within ``reach`` steps of a fingerprint's point.

    A cell is encoded as a single integer, with each segment's popcount stored in its bit range.
    """
    segments = _get_segment_layout(n_segments)

    def encode_coordinate(low: int, width: int) -> Column:
        bits = shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)
        return shiftleft(bit_count(bits).cast("long"), low)

    origin_cell = reduce(
        lambda acc, x: acc.bitwiseOR(x), (encode_coordinate(*s) for s in segments)
    )
    cell_points = points.select("fingerprint", origin_cell.alias("cell"))
    moves = [
        (*segments[0], 0),
        *((*segment, step) for segment in segments for step in (-1, 1)),
    ]
    moves_sql = ", ".join(f"struct{move}" for move in moves)
    explode_moves_sql = f"inline(array({moves_sql})) AS (low, width, step)"
    for n_steps in range(1, reach + 1):
        cell_points = (
            cell_points.selectExpr("*", explode_moves_sql)
            .selectExpr(
                "*", "shiftrightunsigned(cell, low) & (shiftleft(1L, width) - 1) AS n"
            )
            .filter("n + step BETWEEN 0 AND width")
            .selectExpr("fingerprint", "cell ^ shiftleft(n ^ (n + step), low) AS cell")
        )
        if n_steps > 1:
            cell_points = cell_points.distinct()
    return cell_points


def _verify_candidates(cell_points: DataFrame, max_distance: int) -> DataFrame:
    cells = collect_sorted(cell_points, ["cell"], ["fingerprint"], "visitors")
    candidates = cells.filter(size("visitors") > 1).select("visitors.fingerprint")
    schema = "fingerprint_1 long, fingerprint_2 long"
    return candidates.mapInArrow(
        partial(_link_within_cells, max_distance=max_distance), schema
    ).distinct()


def _link_within_cells(batches: Batches, max_distance: int) -> Batches:
    """Yield an edge from each fingerprint to the smallest in its component within the batch."""
    for batch in batches:
        cells = batch["fingerprint"]
        members = cells.flatten().to_numpy()
        sizes = cells.value_lengths().to_numpy()
        distinct, nodes = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        parents = np.arange(len(distinct))
        n_preceding = positions_in_rows(sizes)
        active, lag = np.flatnonzero(n_preceding), 1
        while len(active):
            distances = np.bitwise_count(bits[active] ^ bits[active - lag])
            matched = active[distances <= max_distance]
            _union(parents, nodes[matched], nodes[matched - lag])
            active = active[n_preceding[active] > lag]
            lag = lag + 1
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        endpoints = distinct[non_roots], distinct[_find_roots(parents, non_roots)]
        yield pa.record_batch(list(endpoints), ["fingerprint_1", "fingerprint_2"])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
