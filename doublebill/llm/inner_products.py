"""Exact k-nearest-neighbour search within a task, on Arrow tables of ``vec_id, embedding``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doublebill.llm.arrays import to_binary_array, positions_in_rows, mark_run_starts

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SCORE_BATCH_SIZE = 1 << 21


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Return the embeddings as a matrix, truncated or zero-padded to ``dimension`` columns."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return matrix[:, :dimension]


def select_top_k_hits(hit_batches: Iterable[pa.RecordBatch], k: int) -> pa.Table:
    """Return the top ``k`` hits per query, buffering only a bounded number of other hits."""

    def keep_top_k(batches: list[pa.RecordBatch]) -> pa.Table:
        sort_keys = [
            ("query_id", "ascending"),
            ("score", "descending"),
            ("vec_id", "ascending"),
        ]
        hits = pa.Table.from_batches(batches, HITS_SCHEMA).sort_by(sort_keys)
        hits_per_query = np.unique(hits["query_id"].to_numpy(), return_counts=True)[1]
        return hits.filter(positions_in_rows(hits_per_query) < k)

    buffered, n_added = [], 0
    for batch in hit_batches:
        buffered.append(batch)
        if (n_added := n_added + len(batch)) > _SCORE_BATCH_SIZE:
            buffered = keep_top_k(buffered).to_batches()
            n_added = 0
    return keep_top_k(buffered)


def _select_candidate_rows(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that could be among a query's ``k`` nearest neighbours.

    Identical vectors tie, and ties go to the smaller id. Each distinct vector therefore needs only
    its first ``k + 1`` ids (one may be the query's own), and at most ``k`` rows per id.
    """
    vector_bytes = to_binary_array(
        vectors.ravel(), np.arange(len(ids) + 1) * vectors.shape[1]
    )
    vector_codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, vector_codes))
    is_new_vector = mark_run_starts(vector_codes[order])
    group_ids = np.cumsum(is_new_vector | mark_run_starts(ids[order])) - 1
    id_ranks = group_ids - group_ids[is_new_vector][vector_codes[order]]
    return order[(id_ranks <= k) & (positions_in_rows(np.bincount(group_ids)) < k)]


def nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact ``k`` nearest ``rows`` for each query, by inner product.

    A matrix product shortlists candidates within rounding error of the top ``k``. These are
    rescored component by component, so identical vectors get equal scores regardless of position.
    """
    if not len(queries) or not len(rows):
        return
    query_vectors = to_embedding_matrix(queries, dimension)
    vectors = to_embedding_matrix(rows, dimension)
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    candidates = _select_candidate_rows(vectors, ids, k)
    vectors = vectors[candidates]
    ids = ids[candidates]
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(vectors).max(axis=0))
    )
    chunk_size = max(1, _SCORE_BATCH_SIZE // len(ids))
    kth = max(0, len(ids) - k)
    for start in range(0, len(query_vectors), chunk_size):
        chunk = slice(start, start + chunk_size)
        not_self = query_ids[chunk, None] != ids
        approx_scores = np.where(not_self, query_vectors[chunk] @ vectors.T, -np.inf)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[chunk]
        query_idx, row_idx = np.nonzero(not_self & ~(approx_scores < cutoff[:, None]))
        scores = np.zeros(len(row_idx))
        for query_component, row_component in zip(query_vectors[chunk].T, vectors.T):
            scores += query_component[query_idx] * row_component[row_idx]
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            positions_in_rows(np.bincount(query_idx)) < k
        ]
        hits = [query_ids[chunk][query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]]
        yield pa.record_batch(hits, schema=HITS_SCHEMA)
