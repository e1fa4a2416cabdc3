import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import queries
from doublebill.llm.encoding import TextEncoder, resolve_vocabulary_path
from doublebill.llm.mixing import WeightedMixture, mix_documents
from doublebill.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from doublebill.llm.packing_plan import (
    best_fit_decreasing,
    build_linear_groups,
    plan_sequences,
)
from doublebill.llm.queries import WORD_VOCABULARY
from doublebill.llm.stream_packing import pack_stream
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text


def count_sequences(runs):
    return sum(run.count for run in runs)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**10)))
def test_plan_packs_each_piece_once_within_capacity(histogram):
    packed = Counter()
    for count, content in plan_sequences(histogram, 60, n_groups=8):
        assert (
            count > 0 and 0 < sum(length * copies for length, copies in content) <= 60
        )
        for length, copies in content:
            packed[length] += count * copies
    assert packed == histogram


def test_linear_groups_have_equal_size_and_round_lengths_up():
    groups = build_linear_groups({9: 1, 8: 4, 5: 2, 4: 2}, 3)
    expected = {9: [(9, 1), (8, 2)], 8: [(8, 2), (5, 1)], 5: [(5, 1), (4, 2)]}
    assert {
        size: list(length_counts) for size, length_counts in groups.items()
    } == expected


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(best_fit_decreasing([], histogram, 100)) == 1100
    assert (
        count_sequences(plan_sequences(histogram, 100, n_groups=5, small_share=0.2))
        == 900
    )


def test_padding_is_under_one_percent_for_typical_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 100_000).astype(int) % 2048 + 1
    )
    runs = plan_sequences(Counter(lengths.tolist()), 2048)
    assert count_sequences(runs) * 2048 < 1.01 * lengths.sum()


@pytest.mark.parametrize("pack", [pack_documents, pack_stream])
def test_edge_case_rows_are_packed_without_gaps(odd_docs, library_ids, pack):
    packed_df = pack(
        odd_docs, TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), 0), capacity=64
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece, piece_tokens in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected[
                doc_id, piece, 64 * piece, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    pieces = packed_df.collect()
    assert Counter(row[:5] for row in pieces) == expected

    sequences = defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def count_best_fit_sequences(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else 2048) - length,
        )
    return len(free_space)


def assert_tightly_packed(pieces, slack):
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= count_best_fit_sequences(row.length for row in pieces) + slack
    )


def test_query_matches_tokenizer_and_packs_as_tightly_as_best_fit(
    spark, sample_dir, library_ids
):
    expected = []
    for doc_id, text in (
        queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    2048 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in pieces) == sorted(expected)
    assert_tightly_packed(pieces, slack=1)


def test_windows_preserve_stream_order_and_order_depends_on_seed(spark):
    texts = [
        (n, generate_text(150 + n if n < 300 else 20 + n % 50, seed=n))
        for n in range(900)
    ]
    docs = make_corpus_df(spark, texts, ["long"] * 300 + ["short"] * 600).checkpoint()
    doc_orders = []
    for seed in (0, 5):
        mixed_df = mix_documents(
            docs, WeightedMixture({"long": 3, "short": 1}), seed=seed
        ).checkpoint()
        encoder = TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), 0)
        pieces = pack_stream(mixed_df, encoder, window_pieces=100).orderBy(
            "sequence_id", "offset"
        )
        pieces, positions = pieces.collect(), dict(
            mixed_df.select("doc_id", "position").collect()
        )
        assert [positions[row.doc_id] // 100 for row in pieces] == [
            n // 100 for n in range(900)
        ]
        assert_tightly_packed(pieces, slack=9)
        for window in range(7):
            window_rows = [row for row in pieces if row.window == window]
            long_share = sum(r.length for r in window_rows if r.doc_id < 300) / sum(
                r.length for r in window_rows
            )
            assert long_share == pytest.approx(0.75, abs=0.05)
        doc_orders.append([row.doc_id for row in pieces])
    assert len(set(doc_orders[0][:100]) & set(doc_orders[1][:100])) < 30


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError):
        assign_pieces_to_sequences(pieces_df, capacity=10)


def test_empty_input(no_docs):
    assert (
        pack_documents(
            no_docs, TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), 0)
        ).collect()
        == []
    )
