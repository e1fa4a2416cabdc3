from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from doublebill.llm.periodic_runs import find_runs, most_repeated_run
from doublebill.llm.square_catching import RunFinder
from tests.helpers import get_final_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text

# Word sequences with nested repetitions, drawn from a small vocabulary.
NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=5),
    lambda children: st.builds(
        "".join,
        st.lists(st.builds(str.__mul__, children, st.integers(1, 6)), max_size=3),
    ),
    max_leaves=6,
).map(lambda text: list(text[:1500]))


def sort_by_start(runs):
    return sorted(runs, key=lambda run: run[::2])


@settings(deadline=None, max_examples=500)
@given(NESTED_REPEATS, st.integers(4, 6), st.integers(0, 9), st.integers(1, 40))
def test_finds_all_runs_for_any_chunk_size(words, min_repeats, min_length, chunk_size):
    finder = RunFinder(min_repeats, min_length)
    starts = range(0, len(words), chunk_size)
    runs = [
        run
        for start in starts
        for run in finder.read(words[start : start + chunk_size])
    ]
    assert sort_by_start(runs + finder.unfinished()) == brute_force.runs(
        words, min_repeats, min_length
    )


@pytest.mark.parametrize("period", [2, 3, 7, 8, 9, 31, 32, 33, 64])
def test_detects_exactly_four_repeats_at_any_offset(period):
    for start in range(4 * period + 3):
        finder = RunFinder()
        assert finder.read([*range(-start, 0), *list(range(period)) * 4][:-1]) == []
        assert finder.unfinished() == []
        assert finder.read([period - 1]) == []
        assert (
            finder.unfinished() == finder.read(["end"]) == [(start, 4 * period, period)]
        )


class ComparisonCountingWord(str):
    """A string that counts equality comparisons across all instances."""

    comparisons = 0
    __hash__ = str.__hash__

    def __eq__(self, other):
        ComparisonCountingWord.comparisons += 1
        return str.__eq__(self, other)


@pytest.mark.parametrize("text", ["a" * 20_000, ("a" * 3000 + "b") * 5 + "a" * 4995])
def test_comparisons_per_word_are_bounded_for_long_runs_and_near_misses(text):
    finder, ComparisonCountingWord.comparisons = RunFinder(), 0
    runs = finder.read(map(ComparisonCountingWord, text)) + finder.unfinished()
    assert ComparisonCountingWord.comparisons < 20 * len(text)
    assert sort_by_start(runs) == brute_force.runs(list(text))


def test_collapses_nested_runs_and_selects_first_most_repeated_run(spark):
    text = "so\t" + ("ha " * 6 + "no\n") * 5 + "Ha ha"
    runs_df = find_runs(make_corpus_df(spark, [(1, text)])).withColumn(
        "best", most_repeated_run(col("runs"))
    )
    (row,) = runs_df.collect()
    assert row.runs == [
        (1, 6, 1),
        (1, 35, 7),
        *((start, 6, 1) for start in (8, 15, 22, 29)),
    ]
    assert (row.best, row.collapsed) == ((1, 6, 1), "so ha no Ha ha")


def test_edge_case_rows(spark, odd_docs):
    repetitive_rows = [
        (11, f"{generate_text(9, seed=1)} " + f"{generate_text(3000, seed=2)} " * 5)
    ]
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS + repetitive_rows:
        words = brute_force.split_words(text)
        runs = brute_force.runs([hash(word) for word in words])
        collapsed = brute_force.collapse_runs(words, runs)
        expected[
            doc_id, len(words), tuple(runs), len(collapsed), " ".join(collapsed)
        ] += 1
    actual = find_runs(odd_docs.union(make_corpus_df(spark, repetitive_rows))).collect()
    assert (
        Counter((*row[:2], tuple(map(tuple, row.runs)), *row[3:]) for row in actual)
        == expected
    )
    assert "Exchange" not in get_final_plan(find_runs(odd_docs))


def test_empty_input_and_invalid_min_repeats(no_docs):
    assert find_runs(no_docs).collect() == []
    with pytest.raises(ValueError):
        find_runs(no_docs, min_repeats=2)
