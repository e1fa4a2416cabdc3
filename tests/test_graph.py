"""Check graph metrics against dense linear algebra and loop-based reference implementations."""

import numpy as np
import pytest

from doublebill.analytics.graph import extract_k_core
from doublebill.queries import shared_sql as sql
from tests.helpers import query_dense_matrix, make_ratings_df, rows


@pytest.fixture(scope="module")
def rated(larger_duck):
    """Return the binary movie-by-user matrix and each movie's row index."""
    entries_sql = (
        f"WITH {sql.HIGHEST_RATINGS_CTE} SELECT movie_id, user_id, 1 FROM entries"
    )
    return query_dense_matrix(larger_duck, entries_sql)[:2]


def count_common_raters(incidence_matrix):
    cooccurrence = (incidence_matrix @ incidence_matrix.T).astype(float)
    np.fill_diagonal(cooccurrence, 0)
    return cooccurrence


def test_k_core_of_path_graph_is_empty(spark):
    path_df = make_ratings_df(
        spark, **{f"u{n}": f"m{n}:1 m{n + 1}:1" for n in range(6)}
    )
    assert extract_k_core(path_df, min_movies=2, min_users=2).isEmpty()
