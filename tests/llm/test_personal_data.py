"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import queries
from doublebill.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    detect_batch_spans,
)
from tests.helpers import rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df

FRAGMENTS = [
    *"@._-+ ()a1é",
    "a@b.c",
    "1.2",
    "255.0.01.",
    "256",
    "4111 1111 1111 1111",
    "+49 30 1234",
]
OBFUSCATIONS = [" dot ", "[at]", " one ", "​", "５", " at "]


def brute_force_matches(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_valid_card(candidate):
        weighted = (
            n * (1 + position % 2)
            for position, n in enumerate(extract_digits(candidate)[::-1])
        )
        return (
            13 <= len(extract_digits(candidate)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), min_size=8).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    [spans] = detect_batch_spans(pa.array([text]))
    assert [span[:3] for span in spans if not span.disguised] == brute_force_matches(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example (dot) org"),
        ("email", "jo dot lee at mail dot example dot org"),
        ("email", "jo AT example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jо＠ex​ample.org"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "４１１１–1111 1111 one one one one"),
        ("phone", "plus one two zero two, five five five 01 four-seven"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, disguised):
    text = f"\U0001f9a9 two​ dot coms say: {disguised}; that is all"
    [[span]] = detect_batch_spans(pa.array([text]))
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguised,
        True,
    )


def test_no_false_positives_on_ordinary_text():
    texts = [
        "look at example.org",
        "one or two at noon",
        "dot the i at once",
        "version 1.2.3",
    ]
    assert not any(detect_batch_spans(pa.array(texts)))


def test_very_long_runs_take_linear_time():
    texts = [
        f"{run * 100_000} one, a@b.c" for run in ("a", "1", " ", "+1(", "a@", "1.1a")
    ]
    assert [len(spans) for spans in detect_batch_spans(pa.array(texts))] == [1] * len(
        texts
    )


def test_detects_spans_for_each_edge_case_row(spark, odd_docs):
    extra_rows = [
        (None, "a@b.c"),
        (9, f"{LONG_TEXT} 1.2.3.4"),
        (9, f"{LONG_TEXT} 1.2.3.4"),
    ]
    actual = find_personal_data(
        odd_docs.union(make_corpus_df(spark, extra_rows))
    ).collect()
    expected = Counter(
        (doc_id, *brute_force_matches(text or ""))
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    )
    assert (
        Counter((doc_id, *(span[:3] for span in spans)) for doc_id, spans in actual)
        == expected
    )


def test_masking_with_edge_case_rows(spark, odd_docs):
    pii_df = make_corpus_df(
        spark, [(20, f"{LONG_TEXT} jоe@example.org or 192[.]0.2.1!")]
    )
    masked_df = make_corpus_df(spark, [(20, f"{LONG_TEXT} [EMAIL] or [IP]!")])
    expected_df = (
        odd_docs.union(masked_df).select("doc_id", "text").fillna({"text": ""})
    )
    assert rows(mask_personal_data(odd_docs.union(pii_df))) == rows(expected_df)


def test_query_counts_and_hashes_unobfuscated_spans(spark, sample_dir):
    texts = dict(
        queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        spans = [
            ":".join(map(str, span))
            for span in brute_force_matches(texts.pop(row.doc_id) or "")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            map(",".join(spans).count, ("email", "ip", "card", "phone"))
        )
        assert set(spans) <= set(row.spans.split(","))
    assert not texts


def test_empty_input(no_docs):
    assert find_personal_data(no_docs).collect() == []
