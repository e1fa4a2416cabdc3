"""Build the prefix trie for one shard of conversations from padded matrices of turn ids.

Each row is a conversation and each column is a depth; column 0 is the root, and id 0 is padding.
With the rows sorted lexicographically, a node is a contiguous run within one column. A new node
starts where a row differs from the previous row in that column or any earlier one.

The matrix is split into column bands, each holding only the rows long enough to reach it, so that
one very long conversation does not force all the others to be padded to its length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from doublebill.llm.arrays import lengths_to_offsets

_NARROWEST_BAND, _WIDEST_BAND = 8, 1024


class Paths(NamedTuple):
    """Conversations stored as slices of the flat ``turn_ids``, by ``starts`` and ``lengths``."""

    turn_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Paths":
        return Paths(self.turn_ids, self.starts[rows], self.lengths[rows])

    def bands(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each band's start depth, the rows that reach it, and their padded matrix."""
        rows = np.arange(len(self.lengths))
        start_depth = 0
        while len(rows := rows[self.lengths[rows] > start_depth]):
            depths = start_depth + np.arange(
                min(max(start_depth, _NARROWEST_BAND), _WIDEST_BAND)
            )
            ids = self.turn_ids.take(self.starts[rows, None] + depths, mode="clip")
            yield start_depth, rows, np.where(depths < self.lengths[rows, None], ids, 0)
            start_depth += len(depths)


def lexicographic_order(paths: Paths) -> np.ndarray:
    """Return the indices that stably sort the rows by turn ids, prefixes before extensions."""
    suffix_rank = np.zeros(len(paths.lengths), np.int64)
    for _, rows, matrix in reversed(list(paths.bands())):
        order = rows[np.lexsort((suffix_rank[rows], *matrix.T[::-1]))]
        suffix_rank[order] = np.arange(1, len(order) + 1)
    return np.argsort(suffix_rank)


def mark_node_starts(paths: Paths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each turn's row, depth and node-start flag for sorted paths, in column-major order."""
    diverged = np.zeros(len(paths.lengths), bool)
    band_results = []
    for start_depth, rows, matrix in paths.bands():
        differs = matrix != np.roll(matrix, 1, axis=0)
        differs[:, 0] |= diverged[rows] | (np.diff(rows, prepend=-2) > 1)
        is_node_start = np.logical_or.accumulate(differs, axis=1)
        diverged[rows] = is_node_start[:, -1]
        col_idx, row_idx = np.nonzero(matrix.T)
        band_results.append(
            (rows[row_idx], start_depth + col_idx, is_node_start[row_idx, col_idx])
        )
    return tuple(map(np.concatenate, zip(*band_results)))


class ShardNodes(NamedTuple):
    """One shard's partial aggregates per node. Counts are additive across shards sharing a node."""

    depth: np.ndarray
    first_row: np.ndarray
    parent: np.ndarray
    conv_id: np.ndarray
    n_tokens: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved_tokens: np.ndarray
    n_ends: np.ndarray
    # Ids of the conversations that end at each node, flattened in node order (``n_ends`` per node).
    ends: np.ndarray


def aggregate_nodes(
    paths: Paths, conv_ids: np.ndarray, token_counts: np.ndarray, has_predecessor: bool
) -> ShardNodes:
    """Aggregate sorted ``paths`` into trie nodes at all depths at once.

    ``token_counts`` is aligned with ``paths.turn_ids``. A row's contribution to its nodes depends
    only on the previous row. If ``has_predecessor`` is set, the first row is the last row of the
    previous shard; it is used for comparison but not counted.
    """
    row, depth, is_node_start = mark_node_starts(paths)
    shared_prefix_len = np.bincount(row[~is_node_start], minlength=len(conv_ids))
    is_branch = np.roll(paths.lengths, 1) > shared_prefix_len
    in_shard = row >= has_predecessor
    row = row[in_shard]
    depth = depth[in_shard]
    is_node_start = is_node_start[in_shard]

    is_group_start = is_node_start | (row == has_predecessor)
    group_starts = np.flatnonzero(is_group_start)
    turn_idx = paths.starts[row] + depth
    turn_to_node = np.zeros(len(token_counts), np.int64)
    turn_to_node[turn_idx] = np.cumsum(is_group_start) - 1
    token_offsets = lengths_to_offsets(token_counts)
    is_last = depth + 1 == paths.lengths[row]
    shared_tokens_left = (
        token_offsets[(paths.starts + shared_prefix_len)[row]] - token_offsets[turn_idx]
    )

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, group_starts, dtype=np.int64)

    return ShardNodes(
        depth=depth[group_starts],
        first_row=row[group_starts],
        parent=turn_to_node[turn_idx[group_starts] - 1],
        conv_id=np.minimum.reduceat(conv_ids[row], group_starts),
        n_tokens=token_counts[turn_idx[group_starts]].astype(np.int64),
        n_convs=np.diff(group_starts, append=len(row)),
        n_children=sum_by_node(~is_last & (depth + 1 >= shared_prefix_len[row])),
        n_leaves=sum_by_node(is_node_start | is_branch[row]),
        saved_tokens=sum_by_node(np.maximum(shared_tokens_left, 0)),
        n_ends=sum_by_node(is_last),
        ends=conv_ids[row[is_last]],
    )
