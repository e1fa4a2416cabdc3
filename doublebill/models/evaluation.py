"""Offline evaluation of ranked lists against each user's held-out movie."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from doublebill.models.holdout import Split
from doublebill.models.neighbours import score_unseen
from doublebill.models.popularity import popular_unseen, popularity_chart
from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import generate_partitioned_pairs
from doublebill.operators.ranking import top_k
from doublebill.operators.support import count_common_raters, top_k_neighbours
from doublebill.schemas import USER_MOVIE_KEY
from doublebill.sources.scratch import materialize


def compute_ranking_metrics(
    recommendations: Mapping[str, DataFrame], test: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute hits, mean reciprocal rank and distinct movies recommended, per method and cutoff.

    ``recommendations`` maps each method's name to its ``user_id, place, movie_id`` rows.
    """
    n_users = lit(test.count()).cast("long")
    exploded_cutoffs = explode(lit(list(cutoffs)))
    labelled = (
        df.select(lit(name), "place", *USER_MOVIE_KEY)
        for name, df in recommendations.items()
    )
    is_hit = col("movie_id") == col("target_id")
    metrics = (
        reduce(DataFrame.union, labelled)
        .toDF("method", "place", *USER_MOVIE_KEY)
        .join(test.select("user_id", col("movie_id").alias("target_id")), "user_id")
        .withColumn("cutoff", exploded_cutoffs)
        .filter("place <= cutoff")
        .groupBy("method", "cutoff")
        .agg(
            count_if(is_hit).alias("n_hits"),
            F.sum(when(is_hit, 1 / col("place"))).alias("credit"),
            count_distinct("movie_id").alias("n_movies"),
        )
    )
    methods = test.sparkSession.tvf.explode(lit(list(recommendations))).toDF("method")
    return (
        methods.withColumn("cutoff", exploded_cutoffs)
        .join(metrics, ["method", "cutoff"], "left")
        .fillna(0)
        .withColumns({"n_users": n_users, "mrr": try_divide("credit", n_users)})
        .select("method", "cutoff", "n_users", "n_hits", "mrr", "n_movies")
    )


def find_top_co_rated(user_movies: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbours by common raters, breaking ties by lowest id.

    Most pairs have a single rater. Such a neighbour ranks below every neighbour with a lower id, so
    it can reach the top ``k`` only if it is among the ``k + 1`` lowest ids in that rater's history.
    All other single-rater pairs are pruned before ranking.
    """
    multi_rater_pairs = count_common_raters(
        generate_partitioned_pairs(user_movies, min_groups=2), at_least=2
    )
    top_neighbours = materialize(top_k_neighbours(multi_rater_pairs, "n_raters", k))
    movies_with_k = top_neighbours.filter(col("place") == k).select("movie_id")
    lowest_ids = top_k(user_movies, ["user_id"], ["movie_id"], k + 1).groupBy("user_id")
    lowest_ids = lowest_ids.agg(collect_list("movie_id").alias("firsts"))
    rank_by_id = dense_rank().over(
        Window.partitionBy("movie_id").orderBy("neighbour_id")
    )
    fallback_neighbours = (
        lookup_join(
            lookup_join(user_movies, movies_with_k, ["movie_id"], "left_anti"),
            lowest_ids,
            ["user_id"],
        )
        .hint("rebalance", "movie_id")
        .select("movie_id", explode("firsts").alias("neighbour_id"))
        .filter("movie_id != neighbour_id")
        .withColumns({"place": rank_by_id, "n_raters": lit(1)})
        .filter(col("place") <= k)
    )
    candidates = top_neighbours.unionByName(fallback_neighbours).groupBy(
        "movie_id", "neighbour_id"
    )
    candidates = candidates.agg(F.max("n_raters").alias("n_raters"))
    return top_k(candidates, ["movie_id"], [desc("n_raters"), "neighbour_id"], k)


def compare_with_popularity(
    split: Split, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute ranking metrics for the ``co_rated`` recommender and the ``popular`` baseline.

    For ``co_rated``, each of a user's movies adds to the scores of its ten most co-rated movies,
    weighted by the number of common raters.
    """
    train = split.train.select(*USER_MOVIE_KEY)
    max_cutoff = max(cutoffs)
    seen = materialize(
        lookup_join(train, split.test.select("user_id"), ["user_id"], "left_semi")
    )
    neighbours = materialize(find_top_co_rated(train, k=10))
    scores = score_unseen(seen, neighbours, "n_raters")
    recommendations = {
        "popular": popular_unseen(seen, popularity_chart(train), max_cutoff),
        "co_rated": top_k(scores, ["user_id"], [desc("score"), "movie_id"], max_cutoff),
    }
    return compute_ranking_metrics(recommendations, split.test, cutoffs)
