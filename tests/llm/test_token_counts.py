import base64
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from doublebill.llm import queries, token_counts
from doublebill.llm.encoding import resolve_vocabulary_path
from doublebill.llm.token_counts import BpeMergeTable, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS

FRAGMENTS = st.sampled_from(
    [" ", " " * 15, "▁", "\n", "aaa", "==", "ing", "the", "<s>", "<0x41>"]
)


@pytest.fixture(scope="module")
def model():
    return resolve_vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library_count(model):
    processor = SentencePieceProcessor(model_file=model)
    return lambda text: len(processor.encode(text or ""))


@pytest.mark.parametrize("stride, overlap", [(1, 1), (5, 3), (64, 32)])
def test_counts_match_sentencepiece_for_any_window_size(
    model, library_count, stride, overlap, monkeypatch
):
    monkeypatch.setattr(token_counts, "STRIDE", stride)
    monkeypatch.setattr(token_counts, "OVERLAP", overlap)
    merge_table = BpeMergeTable(Path(model).read_bytes())

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert merge_table.count(pa.array(texts)).tolist() == list(
            map(library_count, texts)
        )

    assert_counts_match()


def test_very_long_pre_tokens_are_merged_in_bounded_windows(
    model, library_count, monkeypatch
):
    merge_table = BpeMergeTable(Path(model).read_bytes())
    rng = random.Random(0)
    max_lengths = []
    texts = [
        " " * 300_001,
        "ab" * 150_000,
        "日本語のテキスト" * 3000,
        "x" + "=" * 99_999,
        "-" * 77_777,
    ]
    texts += [base64.b64encode(rng.randbytes(75_000)).decode()]
    for parts in ("acgt", ["the", "inter", "nation"]):
        texts.append("".join(rng.choices(parts, k=50_000)))
    original_merge = merge_table._merge_in_step

    def merge_spy(symbols, lengths):
        max_lengths.append(lengths.max())
        return original_merge(symbols, lengths)

    monkeypatch.setattr(merge_table, "_merge_in_step", merge_spy)
    assert merge_table.count(pa.array(texts)).tolist() == list(
        map(library_count, texts)
    )
    assert max(max_lengths) <= 128 and len(max_lengths) < 100


def test_edge_case_rows(odd_docs, model, library_count):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, count_tokens(odd_docs, model).collect())) == Counter(
        expected
    )


def test_query_matches_sentencepiece(spark, sample_dir, library_count):
    docs = queries.documents(spark, sample_dir).collect()
    counts = queries.token_counts(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == {
        row.doc_id: library_count(row.text) for row in docs
    }
    assert all(row.over_limit == (row.n_tokens > 4096) for row in counts)


def test_empty_input(no_docs, model):
    assert count_tokens(no_docs, model).collect() == []
