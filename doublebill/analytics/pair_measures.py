"""Metrics for movie pairs. Ratings are deduplicated to the highest per user and movie.

All metrics use sums and counts, which are aggregated before the shuffle; rater lists are never built.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    row_number,
    when,
)

from doublebill.functions.arithmetic import (
    meets_min_ratio,
    cosine,
    scaled_covariance,
    sum_of_products,
)
from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import (
    symmetrize_pairs,
    generate_partitioned_pairs,
    pair_highest_ratings,
    pair_rated_movies,
    generate_pairs,
)
from doublebill.operators.ratings import get_highest_ratings, get_distinct_user_movies
from doublebill.operators.support import (
    compute_audience_overlaps,
    count_common_raters,
    with_audience_size,
)
from doublebill.schemas import PAIR_KEY, RATINGS_SCHEMA
from doublebill.sources.scratch import materialize


def compute_support_distribution(ratings: DataFrame) -> DataFrame:
    """Return the pair count per support value, and the pairs and movies retained at that threshold."""
    pairs = count_common_raters(pair_rated_movies(ratings))
    movie_supports = pairs.select(
        "n_raters", explode(array(*PAIR_KEY)).alias("movie_id")
    )
    is_max_support = col("n_raters") == F.max("n_raters").over(
        Window.partitionBy("movie_id")
    )
    histogram = (
        movie_supports.groupBy("movie_id", "n_raters")
        .count()
        .withColumn("is_best", is_max_support)
        .groupBy("n_raters")
        .agg(expr("sum(count) div 2 AS n_pairs"), count_if("is_best").alias("n_movies"))
    )
    # n distinct support values require at least n(n+1)/2 pair rows, so this table stays small.
    cumulative_window = Window.orderBy(desc("n_raters"))
    return histogram.select(
        "n_raters",
        "n_pairs",
        F.sum("n_pairs").over(cumulative_window).alias("n_pairs_kept"),
        F.sum("n_movies").over(cumulative_window).alias("n_movies_kept"),
    )


def find_top_pairs(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` pairs with the most common raters, with titles and those raters' mean ratings.

    Pairs among the ``k`` most rated movies give a lower bound on the support of the k-th pair.
    Movies with fewer raters than that are pruned before pairing, which does not change the result.
    """
    deduped_ratings = materialize(with_audience_size(get_highest_ratings(ratings)))
    most_rated = deduped_ratings.select("movie_id", "audience").distinct()
    most_rated = most_rated.orderBy(desc("audience"), "movie_id").limit(k)
    seed_pairs = count_common_raters(
        generate_pairs(
            deduped_ratings.join(broadcast(most_rated), "movie_id", "left_semi")
        )
    )
    top_supports = seed_pairs.select("n_raters").orderBy(desc("n_raters")).take(k)
    min_support = top_supports[-1].n_raters if len(top_supports) == k else 1

    sort_cols = [desc("n_raters"), *PAIR_KEY]
    mean_aggs = {f"mean_rating_{n}": avg(f"rating_{n}") for n in (1, 2)}
    pairs = generate_pairs(
        deduped_ratings.filter(col("audience") >= min_support), min_groups=min_support
    )
    top_pairs = (
        count_common_raters(pairs, min_support, **mean_aggs)
        .orderBy(*sort_cols)
        .limit(k)
    )
    top_pairs = materialize(
        top_pairs.withColumn("place", row_number().over(Window.orderBy(*sort_cols)))
    )

    top_movie_ids = top_pairs.select(explode(array(*PAIR_KEY)).alias("movie_id"))
    titles = movies.select("movie_id", "title").join(
        broadcast(top_movie_ids), "movie_id", "left_semi"
    )
    for n, join_key in enumerate(PAIR_KEY, start=1):
        top_pairs = top_pairs.join(
            broadcast(titles.toDF(join_key, f"title_{n}")), join_key, "left"
        )
    return top_pairs.select(
        "place", *PAIR_KEY, "title_1", "title_2", "n_raters", *mean_aggs
    )


def compute_pairwise_preferences(ratings: DataFrame, min_raters: int = 2) -> DataFrame:
    """Return, per pair, how many common raters preferred each movie and their mean rating difference."""
    difference = col("rating_1").cast("long") - col("rating_2")
    return count_common_raters(
        pair_highest_ratings(ratings, min_raters),
        min_raters,
        n_prefer_1=count_if(difference > 0),
        n_prefer_2=count_if(difference < 0),
        n_equal=count_if(difference == 0),
        mean_difference=F.sum(difference) / count("*"),
    )


def compute_rating_similarities(ratings: DataFrame, min_raters: int = 3) -> DataFrame:
    """Return ``cosine``, ``pearson`` and ``adjusted_cosine`` over each pair's common raters.

    Mean-centring uses exact integer arithmetic, so constant ratings yield null rather than
    floating-point noise.
    """
    deduped_ratings = get_highest_ratings(ratings)
    user_stats = deduped_ratings.groupBy("user_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    deduped_ratings = lookup_join(
        with_audience_size(deduped_ratings, min_raters), user_stats, ["user_id"]
    )
    deduped_ratings = materialize(
        deduped_ratings.select(*RATINGS_SCHEMA.names, "n", "total")
    )
    centred_cols = {
        f"offset_{n}": expr(f"(rating_{n} * n - total) / n") for n in (1, 2)
    }

    suffix_pairs = ((1, 2), (1, 1), (2, 2))
    operands = [(f"rating_{a}", f"rating_{b}") for a, b in suffix_pairs]
    return count_common_raters(
        generate_partitioned_pairs(
            deduped_ratings, user_stats.columns, min_groups=min_raters
        ).withColumns(centred_cols),
        min_raters,
        cosine=cosine(*starmap(sum_of_products, operands)),
        pearson=cosine(*starmap(scaled_covariance, operands)),
        adjusted_cosine=cosine(
            *(expr(f"sum(offset_{a} * offset_{b})") for a, b in suffix_pairs)
        ),
    )


def mine_association_rules(
    ratings: DataFrame,
    like_threshold: int = 8,
    min_support: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Return rules "users who liked ``movie_id`` also liked ``also_liked_id``", with confidence and lift."""
    likes = materialize(
        get_distinct_user_movies(ratings.filter(col("rating") >= like_threshold))
    )
    n_users = likes.agg(count_distinct("user_id")).scalar()
    rules = symmetrize_pairs(
        compute_audience_overlaps(likes, min_support),
        movie_id=("movie_id", "also_liked_id"),
        audience=("n_liking", "n_also_liking"),
    )
    support = col("n_raters")
    antecedent_support = col("n_liking")
    return rules.filter(
        meets_min_ratio(support, antecedent_support, min_confidence)
    ).select(
        "movie_id",
        "also_liked_id",
        support.alias("n_both"),
        (support / antecedent_support).alias("confidence"),
        (support / antecedent_support * n_users / col("n_also_liking")).alias("lift"),
    )


def find_significant_pairs(
    ratings: DataFrame, min_raters: int = 3, min_g: float = 10.83
) -> DataFrame:
    """Return pairs with more common raters than expected by chance, by a G-test (default: p < 0.001)."""
    user_movies = materialize(get_distinct_user_movies(ratings))
    n_users = lit(float(user_movies.select("user_id").distinct().count()))
    n_both, n_first, n_second = (
        col(name).cast("double") for name in ("n_raters", "audience_1", "audience_2")
    )

    def compute_g_term(
        observed: Column, row_total: Column, column_total: Column
    ) -> Column:
        ratio = observed * n_users / (row_total * column_total)
        return when(observed > 0, observed * log(ratio)).otherwise(0.0)

    g_score = 2 * (
        compute_g_term(n_both, n_first, n_second)
        + compute_g_term(n_first - n_both, n_first, n_users - n_second)
        + compute_g_term(n_second - n_both, n_users - n_first, n_second)
        + compute_g_term(
            n_users - n_first - n_second + n_both, n_users - n_first, n_users - n_second
        )
    )
    scored_pairs = compute_audience_overlaps(user_movies, min_raters).select(
        *PAIR_KEY,
        "n_raters",
        (n_first * n_second / n_users).alias("expected_raters"),
        g_score.alias("g_score"),
    )
    return scored_pairs.filter("n_raters > expected_raters").filter(
        col("g_score") >= min_g
    )
