import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import inner_products, neighbours, queries
from doublebill.llm.neighbours import build_index, search
from doublebill.llm.routing import partition_graph, fit_router, build_knn_graph
from tests.helpers import rows
from tests.llm.corpora import with_conflicting_columns


def table(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def make_clustered_vectors(n, n_clusters=32, spread=0.4):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_clusters, 16))[np.arange(n) % n_clusters]
    vectors = centres + spread * rng.normal(size=(n, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(hits, vectors, k):
    """Return recall@k, counting ties with the true k-th score as correct. Ids index ``vectors``."""
    kth_scores = {
        query_id: np.partition(np.delete(vectors @ vectors[query_id], query_id), -k)[-k]
        for query_id in range(0, len(vectors), 20)
    }
    assert len({(row.query_id, row.vec_id) for row in hits}) == k * len(kth_scores)
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in hits]
    assert [row.score for row in hits] == pytest.approx(exact_scores, abs=1e-12)
    return np.mean([row.score >= kth_scores[row.query_id] - 1e-12 for row in hits])


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = build_knn_graph(make_clustered_vectors(2048))
    labels = partition_graph(graph, halvings=3)
    assert np.bincount(labels).tolist() == [256] * 8
    assert np.mean(labels[graph] != labels[:, None]) < 0.1


def test_router_is_balanced_on_unclustered_vectors():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    assert np.bincount(fit_router(vectors, 8).place(vectors)).max() < 1.75 * 4000 / 8


def test_few_probes_reach_target_recall_with_varied_norms_and_hot_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_SIDE", 100)
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).uniform(
        0.8, 1.2, (3000, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, range(3000), vectors.tolist())
    index = build_index(vectors_df, k=10, sample_size=1500, partition_rows=40)
    assert (index.rows.count(), len(index.levels)) == (3000, 2)
    assert index.scores_per_query <= 3000 / 4
    assert (
        recall(
            search(index, vectors_df.filter("vec_id % 20 = 0")).collect(), vectors, 10
        )
        >= 0.9
    )


def test_quadrupling_rows_at_most_doubles_scores_per_query(
    spark, tmp_path, monkeypatch
):
    score_count = spark.sparkContext.accumulator(0)
    original_nearest = neighbours.nearest
    costs = []

    def nearest_spy(cell_queries, cell_rows, *args):
        score_count.add(len(cell_queries) * len(cell_rows))
        return original_nearest(cell_queries, cell_rows, *args)

    monkeypatch.setattr(neighbours, "nearest", nearest_spy)
    for n in (20_000, 80_000):
        vectors = np.random.default_rng(1).permutation(
            make_clustered_vectors(n, n // 100, 0.25)
        )
        count_before = score_count.value
        embeddings = pa.table({"vec_id": np.arange(n), "embedding": vectors.tolist()})
        pq.write_to_dataset(embeddings, f"{tmp_path}/{n}/embeddings.parquet")
        hits = queries.nearest_embeddings(spark, f"{tmp_path}/{n}").collect()
        assert recall(hits, vectors, 20) >= 0.9
        # Exclude the index's 500 calibration queries, which are scored against every row.
        costs.append((score_count.value - count_before - 500 * n) / (n / 20))
        assert costs[-1] == pytest.approx(hits[0].scores_per_query, rel=0.2)
    assert costs[1] <= 2 * costs[0] < 1000


def test_search_scans_only_probed_partitions_and_is_independent_of_cell_size(
    spark, monkeypatch
):
    vectors_df = table(spark, range(2000), make_clustered_vectors(2000).tolist())
    index = build_index(vectors_df, k=5)
    single_cluster_df = vectors_df.filter("vec_id % 32 = 0")
    rows_scanned = spark.sparkContext.accumulator(0)
    original_nearest = neighbours.nearest

    def nearest_spy(cell_queries, cell_rows, *args):
        rows_scanned.add(len(cell_rows))
        return original_nearest(cell_queries, cell_rows, *args)

    monkeypatch.setattr(neighbours, "nearest", nearest_spy)
    baseline = rows(search(index, single_cluster_df))
    assert len(baseline) == 5 * 63 and 0 < rows_scanned.value < 2000 / 2
    monkeypatch.setattr(neighbours, "CELL_SIDE", 10)
    assert rows(search(index, single_cluster_df)) == baseline


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.sampled_from([[1, 0], [0, 1], [1, -2]])),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_cell_with_ties_and_duplicate_ids_matches_brute_force(records, k):
    cell = pa.table(list(zip(*records)), ["vec_id", "embedding"])
    hits = [
        hit
        for batch in inner_products.nearest(cell, cell, 2, k)
        for hit in batch.to_pylist()
    ]
    expected = []
    for query_id, query in records:
        ranked = sorted(
            (-np.dot(query, vector), vec_id)
            for vec_id, vector in records
            if vec_id != query_id
        )
        expected += [(query_id, vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]
    assert [tuple(hit.values()) for hit in hits] == expected


def test_prunes_duplicate_vectors_that_cannot_reach_top_k():
    ids = np.arange(5000)[::-1]
    assert sorted(
        ids[inner_products._select_candidate_rows(np.ones((5000, 4)), ids, k=3)]
    ) == [0, 1, 2, 3]


def test_query_reaches_target_recall(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    hits = queries.nearest_embeddings(spark, sample_dir).collect()
    assert recall(hits, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.9


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [-np.inf, 1]]
    ids = [0, 3, 2, 1, 1, None, *range(10, 16)]
    vectors_df = table(
        spark, ids, [[1, 1], [2], [0, 2], [-1, 0], [-1, 0], [9, 9], *invalid_vectors]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
        (0, 4, 1, -1.0),
    ]


def test_empty_input(spark):
    vectors_df = table(spark, [], [])
    assert search(build_index(vectors_df), vectors_df).collect() == []
