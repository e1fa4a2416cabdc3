import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import pfair, queries
from doublebill.llm.mixing import (
    MAX_SHARE,
    WeightedMixture,
    mix_documents,
    schedule_documents,
)
from doublebill.llm.pfair import SourceGroup, Slot
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_corpus_df


def reference_schedule(shares, sizes):
    """Build an earliest-deadline-first schedule by scanning every source at every slot."""
    emitted, schedule = [0] * len(sizes), []
    for phase in count():
        active = [source for source, size in enumerate(sizes) if emitted[source] < size]
        if not active:
            return schedule
        start, offsets, total_shares = (
            len(schedule),
            list(emitted),
            sum(shares[source] for source in active),
        )
        weights = {source: Fraction(shares[source], total_shares) for source in active}
        phase_length = min(
            math.ceil((sizes[source] - emitted[source]) / weights[source])
            for source in active
        )
        for slot in range(start, start + phase_length):
            candidates = []
            for source, weight in weights.items():
                release = start + math.floor(
                    (emitted[source] - offsets[source]) / weight
                )
                deadline = start + math.ceil(
                    (emitted[source] - offsets[source] + 1) / weight
                )
                if release <= slot and emitted[source] < sizes[source]:
                    timing = float(weight), release, deadline
                    candidates.append(
                        Slot(slot, source, emitted[source], phase, *timing)
                    )
            schedule.append(min(candidates, key=lambda candidate: candidate.deadline))
            emitted[schedule[-1].seat] += 1
            for source, weight in weights.items():
                assert (
                    abs(emitted[source] - offsets[source] - weight * (slot + 1 - start))
                    < 1
                )


def make_corpus_with_sources(spark, sizes):
    sources = list(Counter(sizes).elements())
    return make_corpus_df(
        spark, ((n, "text") for n in range(len(sources))), sources
    ).checkpoint()


def assert_matches_reference_schedule(schedule):
    """Assert that a complete, ordered schedule matches the reference with square-root weights."""
    assert [row.position for row in schedule] == list(range(len(schedule)))
    block_bytes = max(row.n_bytes for row in schedule)
    sizes = Counter()
    n_blocks = {}
    for row in schedule:
        assert row.block == sizes[row.source] // block_bytes
        sizes[row.source] += row.n_bytes
        n_blocks[row.source] = row.block + 1
    shares = {
        s: round(MAX_SHARE * (n / max(sizes.values())) ** 0.5) for s, n in sizes.items()
    }
    source_order = sorted(
        sizes, key=lambda source: (-shares[source], n_blocks[source], source or "")
    )
    actual = (
        Slot(
            r.slot,
            source_order.index(r.source),
            r.block,
            r.phase,
            r.weight,
            r.release,
            r.deadline,
        )
        for r in schedule
    )
    expected = reference_schedule(
        [shares[s] for s in source_order], [n_blocks[s] for s in source_order]
    )
    assert [slot for slot, _ in groupby(actual)] == expected


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 40), st.integers(1, 12)), max_size=6
    )
)
def test_plan_matches_reference_from_any_start_slot(group_specs):
    groups, shares, sizes = [], [], []
    for n_sources, share, n_blocks in group_specs:
        groups.append(SourceGroup(len(shares), n_sources, share, n_blocks))
        shares += [share] * n_sources
        sizes += [n_blocks] * n_sources
    expected = reference_schedule(shares, sizes)
    for slot in range(sum(sizes) + 1):
        assert list(pfair.plan(groups, slot)) == expected[slot:]


def test_schedule_starts_at_target_weights_and_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(pfair, "MIN_STRETCH", 110)
    sizes = {"web": 10_000, "books": 1000, None: 100}
    schedule = (
        schedule_documents(make_corpus_with_sources(spark, sizes))
        .orderBy("position")
        .collect()
    )
    assert Counter(row.source for row in schedule) == sizes
    assert Counter(row.source for row in schedule[:1000]) == pytest.approx(
        {"web": 706.1, "books": 223.3, None: 70.6}, abs=1
    )
    assert [
        len({row.source for row in schedule if row.phase == n}) for n in range(4)
    ] == [3, 2, 1, 0]
    assert_matches_reference_schedule(schedule)


def test_query_matches_reference_schedule(spark, sample_dir):
    schedule = queries.source_schedule(spark, sample_dir).orderBy("position").collect()
    docs = queries.documents(spark, sample_dir).collect()
    expected = [
        (doc.doc_id, doc.source, len((doc.text or "").encode()) + 1) for doc in docs
    ]
    assert sorted(row[:3] for row in schedule) == sorted(expected)
    assert_matches_reference_schedule(schedule)


@pytest.mark.parametrize("block_bytes", [None, 100])
def test_weights_apply_to_bytes_and_sources_without_shares_are_unscheduled(
    spark, block_bytes
):
    lengths = {
        "books": [500 + 7 * n for n in range(60)],
        "chat": [5 + n % 20 for n in range(3000)],
    }
    lengths |= {"spam": [9] * 7, None: [9] * 2}
    sources, texts = zip(
        *(
            (source, "x" * n)
            for source, doc_lengths in lengths.items()
            for n in doc_lengths
        )
    )
    docs = make_corpus_df(spark, enumerate(texts), sources)
    mixture = WeightedMixture({"books": 1, "chat": 1})
    schedule = (
        schedule_documents(docs, mixture, block_bytes).orderBy("position").collect()
    )
    assert len(schedule) == len(texts)
    assert {row.source for row in schedule if row.position is None} == {"spam", None}
    byte_imbalance = 0
    for row in (row for row in schedule if row.phase == 0):
        assert row.release <= row.slot < row.deadline
        byte_imbalance += row.n_bytes if row.source == "books" else -row.n_bytes
        assert abs(byte_imbalance) < (block_bytes or 914) + 914


def test_weights_and_deadlines_are_per_source_with_thousands_of_sources(spark):
    docs = make_corpus_with_sources(
        spark, {f"site{n}": 10 for n in range(4998)} | {"": 10, None: 10}
    )
    schedule = schedule_documents(docs).collect()
    assert sorted(row.slot for row in schedule) == list(range(50_000))
    assert len({(row.source, row.block) for row in schedule}) == 50_000
    assert {(row.phase, row.weight) for row in schedule} == {(0, 1 / 5000)}
    for row in schedule:
        assert (
            5000 * row.block
            == row.release
            <= row.slot
            < row.deadline
            == row.release + 5000
        )


def test_unlisted_sources_share_the_others_weight(spark):
    docs = make_corpus_with_sources(spark, {"a": 9, "b": 4, "c": 3, None: 2})
    positions = defaultdict(set)
    for row in mix_documents(docs, WeightedMixture({"a": 9}, others=9)).collect():
        positions[row.source == "a"].add(row.position)
    assert positions == {False: set(range(0, 18, 2)), True: set(range(1, 18, 2))}


def test_edge_case_rows(odd_docs):
    schedule_df = schedule_documents(odd_docs)
    assert sorted(row.position for row in schedule_df.collect()) == list(
        range(len(EDGE_CASE_ROWS))
    )
    mixed_df = mix_documents(odd_docs)
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    assert rows(mixed_df.select("doc_id", "text")) == sorted(EDGE_CASE_TEXTS.items())
    assert rows(mixed_df.select("position")) == list(zip(range(len(EDGE_CASE_TEXTS))))


@pytest.mark.parametrize("sources", [["a", "b", "c"], ["c", "b", "a"], ["b", "c", "a"]])
def test_document_in_multiple_sources_gets_deterministic_source(spark, sources):
    docs = make_corpus_df(spark, [(1, "text")] * 3, sources)
    assert rows(mix_documents(docs).select("doc_id", "source")) == [(1, "c")]


def test_empty_input(no_docs):
    assert mix_documents(no_docs).collect() == []


@pytest.mark.parametrize("shares", [{}, {"a": 0.5}, {"a": -1, "b": 2}, {"a": 10**7}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError):
        WeightedMixture(shares)
