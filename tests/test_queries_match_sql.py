import pytest

from doublebill.queries.catalogue import catalogue
from tests.helpers import assert_matches_sql, connect_duckdb, run_concurrently

QUERIES_WITH_SQL = {name: query for name, query in catalogue().items() if query.sql}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare_with_sql(name):
        query = QUERIES_WITH_SQL[name]
        return assert_matches_sql(
            query.run(spark, data_dir), connect_duckdb(data_dir), query.sql
        )

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    return run_concurrently(
        compare_with_sql, [test.callspec.params["name"] for test in selected_tests]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, comparisons):
    assert comparisons[name].result() > 0


@pytest.mark.parametrize(
    "name", ["co_ratings", "pair_rating_similarity", "recency_weighted_pairs"]
)
def test_results_unchanged_with_low_long_history_threshold(
    name, spark, data_dir, duck, monkeypatch
):
    monkeypatch.setattr("doublebill.operators.pairs.LONG_HISTORY", 10)
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, data_dir), duck, QUERIES_WITH_SQL[name].sql
    )
