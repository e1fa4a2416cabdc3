"""Frequent itemset mining over the movies each user rated."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import generate_pairs
from doublebill.operators.ratings import get_distinct_user_movies
from doublebill.operators.support import with_audience_size
from doublebill.schemas import PAIR_KEY, USER_MOVIE_KEY
from doublebill.sources.scratch import materialize


def find_frequent_itemsets(
    ratings: DataFrame, max_size: int = 4, min_users: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Return ``set_size, movie_id_1 .. movie_id_<max_size>, n_users`` for frequent itemsets of size 2+.

    Itemsets are mined level by level, as in Apriori. Candidates are generated per user by joining
    two of their frequent itemsets that differ only in the last movie, so the cost of a long history
    is bounded by the frequent itemsets it contains.
    """
    user_movies = materialize(get_distinct_user_movies(ratings))
    n_users = user_movies.select("user_id").distinct().count()
    min_support = max(
        min_users, math.ceil(n_users * Fraction(min_share).limit_denominator())
    )

    user_itemsets = with_audience_size(user_movies, min_support).select(*USER_MOVIE_KEY)
    levels: list[DataFrame] = []
    for size in range(2, max_size + 1):
        item_cols = [f"movie_id_{n + 1}" for n in range(size)]
        prefix_cols = ["user_id", *(f"stem_{n}" for n in range(size - 2))]
        user_itemsets = materialize(user_itemsets.toDF(*prefix_cols, "movie_id"))
        if size == 2:
            candidates = generate_pairs(user_itemsets, min_groups=min_support)
        else:
            candidates = lookup_join(
                generate_pairs(user_itemsets, prefix_cols),
                levels[0].select(*PAIR_KEY),
                PAIR_KEY,
                "left_semi",
            )
        candidates = candidates.select(*prefix_cols, *PAIR_KEY).toDF(
            "user_id", *item_cols
        )
        support_counts = candidates.groupBy(*item_cols).agg(count("*").alias("n_users"))
        frequent = support_counts.filter(col("n_users") >= min_support).withColumn(
            "set_size", lit(size)
        )
        levels.append(materialize(frequent))
        user_itemsets = lookup_join(
            candidates, levels[-1].select(*item_cols), item_cols, "left_semi"
        ).select("user_id", *item_cols)

    all_itemsets = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), levels
    )
    return all_itemsets.select("set_size", *item_cols, "n_users")
