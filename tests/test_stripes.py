"""Tests that jobs grouping by movie pair generate each pair in the task that aggregates it."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from doublebill.operators import pairs, stripes
from doublebill.operators.lists import co_ratings
from doublebill.schemas import PAIR_KEY, RATINGS_SCHEMA
from doublebill.sources.scratch import materialize
from tests.helpers import expected_rater_lists, get_final_plan, rows


@pytest.fixture(scope="module")
def triples():
    """Return (user, movie, rating) tuples with repeats; every user rates the movie that sorts first."""
    rng = random.Random(0)
    return [
        (f"u{user}", movie, rng.randint(1, 10))
        for user in range(60)
        for movie in ["", *(str(rng.randrange(40)) for _ in range(user % 15))]
    ]


@pytest.fixture(scope="module")
def ratings(spark, triples):
    return materialize(spark.createDataFrame(triples, RATINGS_SCHEMA))


def get_plan_after_last_shuffle(df):
    return get_final_plan(df).split("Exchange")[0]


def test_rater_lists_are_built_without_shuffling_pair_rows(ratings, like_a_cluster):
    assert "Generate" in get_plan_after_last_shuffle(co_ratings(ratings))


@pytest.mark.parametrize("long_history", [10, 1000])
def test_popular_movie_spans_partitions_but_each_pair_is_colocated(
    ratings, triples, monkeypatch, long_history
):
    monkeypatch.setattr(stripes, "ROWS_PER_TASK", 80)
    monkeypatch.setattr(pairs, "LONG_HISTORY", long_history)
    pair_partitions = set(
        rows(
            pairs.build_partitioned_rating_pairs(ratings).select(
                *PAIR_KEY, spark_partition_id()
            )
        )
    )
    assert len(pair_partitions) == len(
        {(movie_1, movie_2) for movie_1, movie_2, _ in pair_partitions}
    )
    assert len({partition_id for *_, partition_id in pair_partitions}) > 8
    assert (
        len(
            {
                partition_id
                for movie_1, _, partition_id in pair_partitions
                if movie_1 == ""
            }
        )
        > 1
    )
    assert rows(co_ratings(ratings)) == expected_rater_lists(triples)
