"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from doublebill.analytics.pair_measures import compute_pairwise_preferences
from doublebill.functions.arithmetic import sum_of_products
from doublebill.operators import graphs
from doublebill.operators.grouping import find_skewed_keys, split_by_skewed_keys
from doublebill.operators.joins import tiled_join, with_group_size
from doublebill.operators.ranking import add_running_totals, top_k
from doublebill.operators.solver import solve
from tests.helpers import INT_MAX, INT_MIN, get_final_plan, make_ratings_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id % 50 + 1) AS key", "id"
    )


def test_tiled_join_matches_inner_join(spark):
    left = make_skewed_df(spark, 1800)
    right = make_skewed_df(spark, 900).toDF("key", "other")
    assert rows(tiled_join(left, right, ["key"])) == rows(left.join(right, "key"))


def test_aqe_skew_join_applies_when_joining_to_own_aggregate(spark, configured):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(low_skew_thresholds):
        sized_df = with_group_size(make_skewed_df(spark, 90_000), "key", "size")
        assert "skew=true" in get_final_plan(
            sized_df.groupBy("key").agg(F.sum("id"), F.max("size"))
        )


def test_split_isolates_only_skewed_keys(spark):
    df = make_skewed_df(spark, 90_000)
    assert find_skewed_keys(df, ["key"], 60_000) is None
    non_skewed_df, skewed_df = split_by_skewed_keys(
        df, find_skewed_keys(df, ["key"], 10_000)
    )
    assert rows(skewed_df.groupBy("key").count()) == [(0, 30_000)]
    assert non_skewed_df.count() == 60_000


def test_heavy_user_avoids_quadratic_cost_when_pairs_require_two_raters(spark):
    bot_ratings = spark.range(200_000).selectExpr("'bot'", "string(id)", "int(id % 10)")
    ratings = make_ratings_df(spark, ann="1:5 2:3 unknown:1", bob="2:3 7:3 2:1").union(
        bot_ratings
    )
    expected = [("1", "2", 2, 1, 1, 0, 0.5), ("2", "7", 2, 0, 1, 1, -2.5)]
    assert rows(compute_pairwise_preferences(ratings)) == expected


def test_top_k_applies_limit_before_shuffle(spark):
    top_df = top_k(make_skewed_df(spark, 9000), ["key"], [desc("id")], 2)
    after_shuffle, before_shuffle = get_final_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle
    assert rows(top_df.where("key = 0")) == [(0, 8994, 2), (0, 8997, 1)]


@pytest.mark.parametrize("within", [["key"], []])
def test_running_totals_for_groups_spanning_partitions(spark, within):
    df = make_skewed_df(spark, 3000)
    actual = add_running_totals(df, within, [desc("id")], ids=col("id")).toPandas()
    actual = actual.sort_values("id", ascending=False).assign(everything=0)
    groups = actual.groupby(within or "everything")["id"]
    assert len(actual) == 3000
    assert (actual.ids_before == groups.cumsum() - actual.id).all()
    assert (actual.ids_total == groups.transform("sum")).all()


def test_sum_of_products_does_not_overflow(spark):
    values = [(INT_MIN, INT_MIN)] * 9 + [
        (INT_MAX, INT_MIN),
        (-3, 7),
        (INT_MAX, INT_MAX),
    ]
    (total,) = (
        spark.createDataFrame(values, "x int, y int")
        .agg(sum_of_products("x", "y"))
        .first()
    )
    assert total == sum(x * y for x, y in values)


def test_connected_components_on_long_chain_star_and_single_edge(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(300, n) for n in range(200, 250)]
        + [(401, 400)]
    )
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "node_1 int, node_2 int")
    )
    expected = {
        **dict.fromkeys(range(151), 0),
        **dict.fromkeys([*range(200, 250), 300], 200),
    }
    assert dict(rows(actual)) == {**expected, 400: 400, 401: 400}


def test_solver_matches_numpy_with_sharded_hub_node(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 4)
    weights = np.zeros((20, 20))
    weights[0, 1:] = weights[1:, 0] = np.arange(1, 20)
    diagonal = weights.sum(axis=1) + 1
    target = np.arange(20.0)
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges = spark.createDataFrame(edges, "source int, target int, weight double")
    system = [(n, float(diagonal[n]), float(target[n]), 1e-9) for n in range(20)]
    system = spark.createDataFrame(system, ["node", "diagonal", "target", "tolerance"])
    with graphs.sending_along(edges) as send_messages:
        actual = solve(
            system,
            lambda x: send_messages(x).selectExpr("node", "weight * value AS value"),
        )
    expected = np.linalg.solve(np.diag(diagonal) - weights, target)
    np.testing.assert_allclose(
        [value for _, value in rows(actual)], expected, atol=1e-8
    )
