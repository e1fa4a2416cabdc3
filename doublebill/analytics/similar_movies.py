"""Movie similarity search, by Jaccard similarity of audiences or cosine similarity of rating vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, sqrt

from doublebill.operators.joins import lookup_join, with_group_size
from doublebill.operators.overlap import (
    candidate_pairs,
    exact_overlaps,
    minhash_signatures,
)
from doublebill.operators.pairs import generate_partitioned_pairs, generate_pairs
from doublebill.operators.ranking import add_running_totals
from doublebill.operators.ratings import (
    get_highest_ratings,
    filter_in_range,
    get_distinct_user_movies,
)
from doublebill.operators.support import count_common_raters
from doublebill.schemas import PAIR_KEY, RATINGS_SCHEMA, USER_MOVIE_KEY
from doublebill.sources.scratch import materialize


def find_jaccard_similar_pairs(
    ratings: DataFrame,
    min_similarity: float = 0.3,
    min_raters: int = 5,
    bands: int = 64,
) -> DataFrame:
    """Find pairs with a Jaccard ``similarity`` of at least ``min_similarity``, using MinHash LSH.

    With the defaults, recall at the threshold is 99%. Values are exact, with no false positives.
    """
    user_movies = materialize(
        with_group_size(
            get_distinct_user_movies(ratings), "movie_id", "size", min_raters
        )
    )
    signatures = minhash_signatures(user_movies, "movie_id", "user_id", bands)
    candidates = candidate_pairs(signatures, "movie_id", min_similarity)
    return (
        exact_overlaps(candidates, user_movies, "movie_id", "user_id")
        .filter(col("similarity") >= min_similarity)
        .select(*PAIR_KEY, col("n_common").alias("n_raters"), "similarity")
    )


def find_cosine_similar_pairs(
    ratings: DataFrame, min_cosine: float = 0.4, min_raters: int = 5
) -> DataFrame:
    """Find all pairs whose rating vectors (zero where unrated) have ``est_cosine >= min_cosine``.

    Dot products are summed over the pairs in each user's history, so the cost does not grow with
    audience size. Very long histories are only probed for candidate pairs that can reach
    ``min_cosine``. There are no false negatives, and values are exact.
    """
    deduped_ratings = get_highest_ratings(filter_in_range(ratings))
    movie_stats = deduped_ratings.groupBy("movie_id").agg(
        count("*").alias("size"), expr("sum(rating * rating) AS squares")
    )
    vector_entries = lookup_join(
        deduped_ratings, movie_stats.filter(col("size") >= min_raters), ["movie_id"]
    )
    vector_entries = materialize(
        vector_entries.select(*RATINGS_SCHEMA.names, "squares")
    )
    pairs = generate_partitioned_pairs(
        vector_entries,
        wanted=lambda: _find_cosine_candidates(vector_entries, min_cosine),
    )
    cosine = expr("sum((rating_1 / sqrt(squares_1)) * (rating_2 / sqrt(squares_2)))")
    scored_pairs = count_common_raters(pairs, est_cosine=cosine)
    return scored_pairs.filter(col("est_cosine") >= min_cosine).drop("n_raters")


def _find_cosine_candidates(vector_entries: DataFrame, min_cosine: float) -> DataFrame:
    """Return candidate pairs whose cosine can reach ``min_cosine``. May contain duplicates.

    Each rating vector is ordered from its most to its least active rater. Two vectors have no
    overlap after their last common rater, so their cosine is at most the product of their prefix
    norms up to that rater. A rater generates only the pairs for which this bound meets the
    threshold, so longer histories are pruned more heavily (Anastasiu and Karypis, "L2AP", 2014).
    """
    threshold = min_cosine - 1e-9
    normalized_square = expr("rating * rating / squares")
    with_history_length = with_group_size(
        vector_entries, "user_id", "n_movies", at_least=2
    )
    running_totals = add_running_totals(
        with_history_length,
        ["movie_id"],
        [desc("n_movies"), "user_id"],
        square=normalized_square,
    )
    prefix_norm = sqrt(col("square_before") + normalized_square)
    # If the product of two norms meets the threshold, at least one is >= its square root.
    candidate_entries = running_totals.filter(prefix_norm >= threshold).select(
        *USER_MOVIE_KEY,
        prefix_norm.alias("reach"),
        (prefix_norm**2 >= threshold).alias("leads")
    )
    pairs = generate_pairs(materialize(candidate_entries), touching="leads")
    return pairs.filter(col("reach_1") * col("reach_2") >= threshold).select(*PAIR_KEY)
