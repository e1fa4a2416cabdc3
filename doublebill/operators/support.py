"""Pair support (the number of users who rated both movies) and similarities derived from it.

``entries`` must be unique by ``user_id, movie_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least

from doublebill.functions.arithmetic import meets_min_ratio
from doublebill.operators.grouping import find_skewed_keys, split_by_skewed_keys
from doublebill.operators.joins import with_group_size
from doublebill.operators.pairs import symmetrize_pairs, generate_partitioned_pairs
from doublebill.operators.ranking import top_k
from doublebill.operators.stripes import (
    SHARD,
    get_pair_grouping_keys,
    estimate_num_tasks,
)
from doublebill.schemas import USER_MOVIE_KEY
from doublebill.sources.scratch import materialize

# Approximate maximum number of ratings per movie to count in a single task.
LARGE_AUDIENCE_THRESHOLD = 500_000


def with_audience_size(entries: DataFrame, at_least: int = 1) -> DataFrame:
    """Add ``audience``, the movie's rater count, and drop movies with fewer than ``at_least``."""
    return with_group_size(entries, "movie_id", "audience", at_least)


def _deduplicate_with_audience_size(user_movies: DataFrame, at_least: int) -> DataFrame:
    """Deduplicate ``user_movies`` and add ``audience`` as in ``with_audience_size``.

    Both steps share one shuffle, except for skewed movies.
    """

    def deduplicate_and_count(df: DataFrame) -> DataFrame:
        entries = df.repartition(
            estimate_num_tasks(user_movies, user_movies.count()), "movie_id"
        ).distinct()
        audience_size = count("*").over(Window.partitionBy("movie_id"))
        return entries.withColumn("audience", audience_size).filter(
            col("audience") >= at_least
        )

    skewed_keys = find_skewed_keys(user_movies, ["movie_id"], LARGE_AUDIENCE_THRESHOLD)
    if skewed_keys is None:
        return deduplicate_and_count(user_movies)
    other_rows, skewed_rows = split_by_skewed_keys(user_movies, skewed_keys)
    return deduplicate_and_count(other_rows).unionByName(
        with_audience_size(skewed_rows.distinct(), at_least)
    )


def count_common_raters(
    pairs: DataFrame, at_least: int = 1, **aggregations: Column
) -> DataFrame:
    """Compute ``n_raters`` and ``aggregations`` per movie pair with ``at_least`` common raters."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    pair_counts = pairs.groupBy(*get_pair_grouping_keys(pairs)).agg(
        count("*").alias("n_raters"), *agg_exprs
    )
    return pair_counts.filter(col("n_raters") >= at_least).drop(SHARD)


def compute_audience_overlaps(
    ratings: DataFrame, min_raters: int, min_similarity: float = 0.0
) -> DataFrame:
    """Compute ``n_raters``, ``audience_1``, ``audience_2`` and Jaccard ``similarity`` per pair.

    Movies with too few raters are pruned before pairing, and pairs whose audience sizes differ too
    much are pruned before aggregation, as neither could qualify. ``ratings`` must have no null ids
    and is read several times. A user's duplicate ratings of a movie count once.
    """
    entries = materialize(
        _deduplicate_with_audience_size(ratings.select(*USER_MOVIE_KEY), min_raters)
    )
    pairs = generate_partitioned_pairs(entries, min_groups=min_raters)
    sizes = col("audience_1"), col("audience_2")
    union_size = sum(sizes) - col("n_raters")
    candidate_pairs = pairs.filter(
        meets_min_ratio(least(*sizes), greatest(*sizes), min_similarity)
    )
    return (
        count_common_raters(
            candidate_pairs,
            min_raters,
            audience_1=F.max(sizes[0]),
            audience_2=F.max(sizes[1]),
        )
        .filter(meets_min_ratio(col("n_raters"), union_size, min_similarity))
        .withColumn("similarity", col("n_raters") / union_size)
    )


def top_k_neighbours(pairs: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbours by ``score_col``, breaking ties by lowest id."""
    directed_pairs = symmetrize_pairs(pairs, movie_id=("movie_id", "neighbour_id"))
    return top_k(directed_pairs, ["movie_id"], [desc(score_col), "neighbour_id"], k)
