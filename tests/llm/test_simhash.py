import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from doublebill.llm import queries, simhash
from doublebill.llm.simhash import (
    drop_simhash_duplicates,
    find_simhash_duplicates,
    find_spanning_links,
)
from doublebill.operators.graphs import connected_components
from doublebill.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    edited,
    generate_text,
    split_lowercase_words,
)


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component, comparing all fingerprint pairs."""
    node_ids = sorted(fingerprints)
    unsigned_fps = np.array(
        [fingerprints[node_id] % 2**64 for node_id in node_ids], np.uint64
    )
    labels = np.arange(len(node_ids))
    for fp in unsigned_fps:
        neighbor_labels = np.unique(
            labels[np.bitwise_count(unsigned_fps ^ fp) <= max_distance]
        )
        labels[np.isin(labels, neighbor_labels)] = neighbor_labels[0]
    return {node_id: node_ids[label] for node_id, label in zip(node_ids, labels)}


def brute_force_clusters(texts, max_distance=2):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = brute_force_components(fingerprints, max_distance)
    return [
        (doc_id, fingerprints[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    ]


def to_unsigned_rows(clusters_df):
    return [(doc_id, fp % 2**64, *rest) for doc_id, fp, *rest in rows(clusters_df)]


def make_fingerprints(spark, values):
    signed_fps = np.array(sorted(values), np.uint64).view(np.int64)
    return (
        materialize(spark.createDataFrame(pa.table({"fingerprint": signed_fps}))),
        signed_fps.tolist(),
    )


def test_edge_case_rows(odd_docs):
    expected = brute_force_clusters(EDGE_CASE_TEXTS)
    assert to_unsigned_rows(find_simhash_duplicates(odd_docs)) == expected
    deduplicated_df = drop_simhash_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id, *_, is_kept in expected if is_kept
    ]


def test_skewed_corpus_with_exact_and_near_duplicates(spark):
    original = generate_text(400, seed=1)
    texts = [original] * 300 + [edited(original, 1 + n % 4, seed=n) for n in range(300)]
    texts = dict(enumerate(texts + [generate_text(50, seed=n) for n in range(2, 302)]))
    expected = brute_force_clusters(texts)
    assert 310 < sum(is_kept for *_, is_kept in expected) < 500
    assert (
        to_unsigned_rows(find_simhash_duplicates(make_corpus_df(spark, texts.items())))
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, cell_points", [(1, 512), (2, 512), (2, 6), (3, 512)]
)
def test_spanning_links_match_brute_force_components(
    spark, monkeypatch, max_distance, cell_points
):
    monkeypatch.setattr(simhash, "CELL_POINTS", cell_points)
    rng, values = random.Random(max_distance), set()
    for fp in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))):
        for _ in range(20):
            values.add(fp)
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints_df, signed_fps = make_fingerprints(spark, values)
    edges_df = find_spanning_links(fingerprints_df, max_distance).toDF(
        "node_1", "node_2"
    )
    actual = {fp: fp for fp in signed_fps} | dict(rows(connected_components(edges_df)))
    assert actual == brute_force_components(
        dict(zip(signed_fps, signed_fps)), max_distance
    )


def test_fingerprints_sharing_a_grid_point_avoid_all_pairs_comparison(spark):
    # Every fingerprint sets 7 of the same 14 bits, so coarse grids cannot separate them.
    fingerprints_df, signed_fps = make_fingerprints(
        spark,
        (sum(1 << bit for bit in set_bits) for set_bits in combinations(range(14), 7)),
    )

    def get_max_cell_size(n_segments):
        cell_sizes_df = (
            simhash.explode_to_grid_cells(fingerprints_df, n_segments, reach=1)
            .groupBy("cell")
            .count()
        )
        return cell_sizes_df.groupBy().max("count").first()[0]

    assert (
        get_max_cell_size(4) == len(signed_fps) == 3432
        and get_max_cell_size(simhash.BITS) == 8
    )
    edges_df = find_spanning_links(fingerprints_df, 2).toDF("node_1", "node_2")
    assert rows(connected_components(edges_df).groupBy("component").count()) == [
        (127, 3432)
    ]


def test_segment_count_increases_with_corpus_size():
    segment_counts = [
        simhash.choose_segment_count(10**power, reach=1) for power in (3, 6, 9, 11)
    ]
    assert segment_counts == sorted(set(segment_counts)) and segment_counts[-1] <= 32


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", *rest)
        for doc_id, fp, *rest in brute_force_clusters(texts)
    ]
    assert rows(queries.fingerprint_groups(spark, sample_dir)) == expected


def test_empty_input(no_docs):
    assert find_simhash_duplicates(no_docs).collect() == []
