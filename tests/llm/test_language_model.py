import time
import zlib
from collections import Counter
from math import log10, prod
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from doublebill.llm import language_model, queries
from doublebill.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGramTrie,
    SmoothingConfig,
)
from doublebill.llm.language_model import (
    FAN_OUT,
    plan_hops,
    plan_waves,
    score_documents,
)
from doublebill.sources.scratch import materialize
from tests.helpers import get_final_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    split_lowercase_words,
)


def brute_force_scores(docs, is_training, smoothing):
    def extract_ngrams(text):
        tokens = [" ", *split_lowercase_words(text), " "]
        return [
            tuple(tokens[max(0, n - smoothing.order) : n])
            for n in range(2, len(tokens) + 1)
        ]

    training_ngrams = (
        ngram
        for doc_id, text in docs
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[skip:] for ngram in training_ngrams for skip in range(len(ngram))
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + len(unigram_counts) + 1)
        backoff_mass = smoothing.prior + smoothing.novelty * counts[ngram[:-1]]
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_mass
        )

    for doc_id, text in docs:
        doc_ngrams = extract_ngrams(text)
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        base_score = sum(log10(probability(ngram[-1:])) for ngram in doc_ngrams)
        score = sum(log10(probability(ngram)) for ngram in doc_ngrams)
        yield doc_id, not is_training(doc_id), len(
            doc_ngrams
        ), n_known, total, base_score, score


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the executed plan of each intermediate DataFrame materialized during scoring."""
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    return plans


@pytest.mark.parametrize(
    "order, fan_out", [(1, FAN_OUT), (3, FAN_OUT), (4, FAN_OUT), (3, 7), (2, 3)]
)
def test_edge_case_rows_across_blocks_match_brute_force(
    spark, stored_plans, order, fan_out
):
    docs = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n * 7, seed=n, vocabulary=200)) for n in range(60)
    ]
    smoothing = SmoothingConfig(order)
    training_filter = col("doc_id") % 3 != 0
    scores_df = score_documents(
        make_corpus_df(spark, docs), training_filter, smoothing, 20_000, fan_out
    )
    expected = brute_force_scores(
        docs, lambda doc_id: doc_id is not None and doc_id % 3 != 0, smoothing
    )
    expected = sorted(expected, key=lambda row: (row[0] is None, row[0] or 0, row[2]))
    actual = [(row[0], row[1:]) for row in rows(scores_df)]
    assert actual == [(row[0], pytest.approx(row[1:], rel=1e-9)) for row in expected]
    plan = "".join([*stored_plans, get_final_plan(scores_df)])
    assert "ReusedExchange" in plan and ("relay" in plan) == (fan_out < FAN_OUT)


@pytest.mark.parametrize(
    "n_shards, n_hops",
    [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (16_000_000, 2), (10**8, 3)],
)
def test_hops_cover_all_shards_within_fan_out_limit(n_shards, n_hops):
    splits = plan_hops(n_shards, FAN_OUT)
    assert len(splits) == n_hops and max(splits) <= FAN_OUT
    assert n_shards <= prod(splits) <= 1.05 * n_shards


@pytest.mark.parametrize(
    "n_shards, n_hops", [(2, 5), (3, 3), (65, 2), (465, 3), (FAN_OUT, 2)]
)
def test_waves_are_balanced_and_cover_each_shard_once(n_shards, n_hops):
    waves = plan_waves(n_shards, n_hops)
    assert [shard for wave in waves for shard in wave] == list(range(n_shards))
    assert all(0 < len(wave) < n_shards / n_hops + 1 for wave in waves)


def test_shuffle_files_are_removed_after_each_wave(spark, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    leaked_file_counts = []

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def materialize_spy(df):
        files_before = list_shuffle_files()
        materialized_df = materialize(df)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        leaked_file_counts.append(len(list_shuffle_files() - files_before))
        return materialized_df

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    score_documents(
        make_corpus_df(spark, [(n, generate_text(50, seed=n)) for n in range(20)]),
        fan_out=3,
    )
    assert leaked_file_counts == [0, 0, 0]


def test_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCKS_PER_TASK", 1)

    def count_partitions(n_docs):
        docs = make_corpus_df(spark, [(n, "word " * 180) for n in range(n_docs)])
        return score_documents(docs, block_bytes=1000).rdd.getNumPartitions()

    assert (count_partitions(8), count_partitions(32)) == (8, 32)


@pytest.mark.parametrize("context", [[], [1], [1, 2], [3, 3], [6, 1], [1, 6]])
def test_next_word_probabilities_sum_to_one(context):
    training_tokens = [
        END_TOKEN,
        *np.random.default_rng(0).integers(0, 6, 200),
        END_TOKEN,
    ]
    # Word 6 is out of vocabulary. Each candidate follows the context in a held-out text.
    tokens = np.array(
        training_tokens + [t for word in range(7) for t in (*context, word, END_TOKEN)],
        np.int32,
    )
    trie = NGramTrie(
        tokens,
        np.isin(np.arange(len(tokens)), range(1, len(training_tokens))),
        7,
        order=3,
    )
    automaton = BackoffAutomaton(
        trie, trie.count, len(training_tokens) - 1 + 6 + 1, SmoothingConfig()
    )
    log_probs = automaton.traverse(tokens)[
        len(training_tokens) + len(context) :: len(context) + 2
    ]
    assert (10**log_probs).sum() == pytest.approx(1)


def test_query_matches_brute_force_and_beats_unigram_on_held_out_docs(
    spark, sample_dir
):
    scored = (
        queries.language_model_scores(spark, sample_dir).orderBy("doc_id").collect()
    )
    docs = rows(queries.documents(spark, sample_dir).select("doc_id", "text"))
    expected = brute_force_scores(
        docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2, SmoothingConfig()
    )
    assert list(map(tuple, scored)) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.85


def test_empty_training_set(odd_docs, no_docs):
    assert {row.score for row in score_documents(odd_docs, lit(False)).collect()} == {0}
    assert score_documents(no_docs).collect() == []


def test_relays_with_no_ngrams_do_not_change_scores(spark):
    docs = make_corpus_df(spark, [(1, "one")])
    assert rows(score_documents(docs, fan_out=2)) == rows(score_documents(docs))
