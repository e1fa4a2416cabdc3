from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from doublebill.llm import near_dedup, queries
from doublebill.llm.corpus import select_texts as only_texts
from doublebill.llm.minhash import MinHash
from doublebill.llm.near_dedup import find_near_duplicates
from doublebill.llm.rare_shingles import build_rare_shingle_buckets
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    edited,
    generate_text,
    split_lowercase_words,
)


def linked(left, right):
    return left and 180 * len(left & right) >= 80 * (len(left) + len(right))


def brute_force_clusters(texts, shingle_size):
    def extract_shingles(words):
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingles = {
        doc_id: extract_shingles(split_lowercase_words(text))
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if linked(shingles[a], shingles[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_edge_case_rows(odd_docs):
    assert rows(find_near_duplicates(odd_docs)) == brute_force_clusters(
        EDGE_CASE_TEXTS, 5
    )


@pytest.mark.parametrize("few_strays", [0, 1000])
def test_groups_exceeding_cell_and_tile_size_match_brute_force(
    spark, monkeypatch, few_strays
):
    monkeypatch.setattr(near_dedup, "FEW_STRAYS", few_strays)
    monkeypatch.setattr(near_dedup, "CELL_DOCS", 8)
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    original = generate_text(100, seed=2)
    passage = generate_text(80, seed=3)
    texts = [
        *(edited(original, 3 + n % 7, seed=n) for n in range(150)),
        *(f"{passage} {generate_text(12 + n, seed=n + 10)}" for n in range(40)),
        *(make_numbered_words("chain", 4 * n, 4 * n + 50) for n in range(30)),
        *[generate_text(30, seed=4)] * 100,
        make_numbered_words("on", 0, 81),
        make_numbered_words("on", 0, 101),
        make_numbered_words("below", 0, 80),
        make_numbered_words("below", 0, 101),
    ]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    expected = brute_force_clusters(texts, 2)
    assert 50 < sum(kept for *_, kept in expected) < len(texts) - 150
    assert (
        rows(
            find_near_duplicates(
                make_corpus_df(spark, texts.items()), MinHash(shingle_words=2)
            )
        )
        == expected
    )


def test_every_similar_pair_shares_a_rare_shingle_bucket(spark):
    rng = np.random.default_rng(0)
    word_sets = [
        set(rng.choice(20, rng.integers(9, 19), replace=False).tolist())
        for _ in range(150)
    ]
    texts = [" ".join(map(str, words)) for words in word_sets] + ["alone in its cell"]
    cell = expr("doc_id DIV 10")
    docs = only_texts(
        make_corpus_df(spark, enumerate(texts)), component=col("doc_id"), cell=cell
    )
    members = rows(build_rare_shingle_buckets(docs, MinHash(shingle_words=1)))
    smaller_side = [
        (bucket, doc_id) for bucket, doc_id, may_be_smaller in members if may_be_smaller
    ]
    candidate_pairs = {
        (a, b)
        for bucket_a, a in smaller_side
        for bucket_b, b, _ in members
        if bucket_a == bucket_b
    }
    ids_by_size = sorted(range(150), key=lambda n: len(word_sets[n]))
    similar_pairs = {
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if linked(word_sets[a], word_sets[b])
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


def test_template_pages_scale_linearly_without_missing_duplicates(spark):
    comparisons = spark.sparkContext.accumulator(0)
    costs = []

    class CountingMinHash(MinHash):
        def plausible(self, signatures, sizes, left, right):
            comparisons.add(len(left) * len(right))
            return MinHash.plausible(self, signatures, sizes, left, right)

    for n_pages in (2000, 8000):
        pages = [
            f"{make_numbered_words('menu', 0, 160)} {make_numbered_words(f'p{n}w', 0, 40)}"
            for n in range(n_pages)
        ]
        duplicates = [edited(page, 9, seed=n) for n, page in enumerate(pages[:50])]
        result_df = find_near_duplicates(
            make_corpus_df(spark, enumerate(pages + duplicates)),
            CountingMinHash(shingle_words=2),
        )
        dropped_df = result_df.filter("NOT kept").select("doc_id", "component_id")
        assert rows(dropped_df) == [(n_pages + n, n) for n in range(50)]
        costs.append(comparisons.value - sum(costs))
    # Each page is in two cells, each holding its own documents plus as many from other cells.
    assert costs[1] < 4.5 * costs[0] and costs[1] < 8000 * 2 * (
        2 * near_dedup.CELL_DOCS
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert rows(queries.near_copy_groups(spark, sample_dir)) == brute_force_clusters(
        texts, 2
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common, own", [(0, 50), (8, 1), (100, 50)])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, common, own):
    minhash = MinHash(shingle_words=1, bits=bits)
    size = common + own
    left, right = (
        minhash.sketch(
            pa.array(
                make_numbered_words(f"pair{n}w", start, start + size)
                for n in range(200)
            )
        )[1]
        for start in (0, own)
    )
    assert left[0].nbytes * 8 == minhash.hashes * bits
    estimates = minhash.estimate(left, right).diagonal()
    assert estimates.mean() == pytest.approx(common / (size + own), abs=0.015)
    assert estimates.std() < 0.075


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
