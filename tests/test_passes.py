"""Check the shuffle size and numerical correctness of one iteration of each iterative model."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doublebill.analytics import graph
from doublebill.models import factors
from doublebill.schemas import RATINGS_SCHEMA
from doublebill.sources.scratch import materialize
from tests.helpers import rows, get_shuffle_metric

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_als_iteration_does_not_shuffle_per_rating_partial_sums(
    spark, tmp_path, monkeypatch
):
    input_rows = [(f"u{n % 199}", f"m{n % 211}", 1 + n % 10) for n in range(1200)]
    input_rows += [(f"u{n}", "hit", 1 + n % 7) for n in range(199)]
    shuffle_sizes = []

    def materialize_spy(df, **options):
        shuffle_sizes.append(get_shuffle_metric(df, "dataSize"))
        return materialize(df, **options)

    monkeypatch.setattr(factors, "materialize", materialize_spy)
    train_df = materialize(spark.createDataFrame(input_rows, RATINGS_SCHEMA))
    factors.fit_factors(train_df, str(tmp_path), iterations=1, penalty=0.3)
    assert max(shuffle_sizes) < 170 * len(input_rows)

    user_factors, movie_factors = (
        {
            entity_id: np.array([bias, *vector])
            for entity_id, bias, vector in rows(spark.read.parquet(path))
        }
        for path in (f"{tmp_path}/users", f"{tmp_path}/movies")
    )
    global_mean = np.mean([rating for *_, rating in input_rows])
    assert len(movie_factors) == 212
    for movie_id, fitted in movie_factors.items():
        observations = [
            (user_factors[user], rating)
            for user, movie, rating in input_rows
            if movie == movie_id
        ]
        features = np.array([[1, *user_vector[1:]] for user_vector, _ in observations])
        targets = np.array(
            [
                rating - global_mean - user_vector[0]
                for user_vector, rating in observations
            ]
        )
        penalties = np.diag([factors.BIAS_PENALTY] + [0.3 * len(observations)] * 6)
        expected = np.linalg.solve(
            features.T @ features + penalties, features.T @ targets
        )
        np.testing.assert_allclose(fitted, expected, atol=1e-9)


def test_pagerank_iteration_aggregates_edges_before_shuffle(
    spark, configured, monkeypatch
):
    input_rows = [(user, f"m{n:02}", 1) for user in ("ann", "bob") for n in range(80)]
    ratings_df = materialize(
        spark.createDataFrame([*input_rows, ("cat", "unlinked", 1)], RATINGS_SCHEMA)
    )
    shuffle_sizes, original_solve = [], graph.solve

    def solve_spy(system, coupling):
        terms_df = coupling(system.select("node", lit(1.0).alias("value")))
        shuffle_sizes.append(get_shuffle_metric(terms_df.groupBy("node").sum("value")))
        return original_solve(system, coupling)

    monkeypatch.setattr(graph, "solve", solve_spy)
    with configured({"spark.sql.shuffle.partitions": "25"}):
        movies, degrees, ranks = zip(*rows(graph.pagerank(ratings_df)))
    unnormalized_ranks = np.array([1 / 0.15] * 80 + [1])
    assert (movies[-1], degrees) == ("unlinked", (79,) * 80 + (0,))
    np.testing.assert_allclose(ranks, unnormalized_ranks / unnormalized_ranks.sum())
    assert max(shuffle_sizes) < 10 * len(movies)
