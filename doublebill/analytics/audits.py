"""Data quality checks to run on ratings before pair generation. None of them generates pairs."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    ltrim,
    median,
    sqrt,
    struct,
    translate,
    trim,
    try_divide,
)

from doublebill.functions.arithmetic import scaled_covariance
from doublebill.operators.joins import lookup_join, with_group_size
from doublebill.operators.ranking import add_row_positions, add_running_totals
from doublebill.operators.ratings import complete, get_highest_ratings
from doublebill.schemas import USER_MOVIE_KEY
from doublebill.sources.scratch import materialize


def compute_pair_fanout(ratings: DataFrame) -> DataFrame:
    """Return the number of pair rows each user generates and their share of the total.

    Each rating is the second element of one pair per distinct movie with a smaller id that the
    same user rated.
    """
    rating_counts = complete(ratings).groupBy(*USER_MOVIE_KEY).count()
    user_stats = materialize(
        add_row_positions(rating_counts, ["user_id"], ["movie_id"])
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_ratings"),
            count("*").alias("n_movies"),
            F.sum(col("count") * col("position")).alias("n_pair_rows"),
        )
    )
    total_pair_rows = user_stats.agg(F.sum("n_pair_rows")).scalar()
    return user_stats.withColumn(
        "pair_share", try_divide("n_pair_rows", total_pair_rows)
    )


def build_movie_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rater counts and rating statistics for every movie in ``ratings`` or ``movies``."""
    deduped_ratings = with_group_size(
        get_highest_ratings(ratings), "user_id", "n_movies"
    )
    rating_stats = deduped_ratings.groupBy("movie_id").agg(
        count("*").alias("n_raters"),
        count_if(col("n_movies") == 1).alias("n_lone_raters"),
        avg("rating").alias("mean_rating"),
        # The median merges per-task counts of each rating value rather than the raw ratings.
        median("rating").alias("median_rating"),
        (sqrt(scaled_covariance("rating", "rating")) / count("*")).alias(
            "stddev_rating"
        ),
    )
    catalogue = movies.select("movie_id", lit(True).alias("in_catalogue"))
    defaults = {"in_catalogue": False, "n_raters": 0, "n_lone_raters": 0}
    return catalogue.join(rating_stats, "movie_id", "full").fillna(defaults)


def find_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return duplicated (user, movie) keys and the number of report entries each adds or skips."""
    user_movie_stats = (
        complete(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            count("*").alias("n_copies"),
            count_distinct("rating").alias("n_values"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )
    n_copies = col("n_copies")
    running_totals = add_running_totals(
        user_movie_stats, ["user_id"], ["movie_id"], movies=lit(1), rows=n_copies
    )
    rows_after = col("rows_total") - col("rows_before") - n_copies
    return running_totals.filter(n_copies > 1).select(
        *user_movie_stats.columns,
        ((n_copies - 1) * col("movies_before")).alias("n_entries_added"),
        ((n_copies - 1) * rows_after).alias("n_entries_skipped"),
    )


def find_id_variants(ratings: DataFrame) -> DataFrame:
    """Return ids that differ from another id only by padding, ASCII case or leading zeros.

    ``main_id`` is the most frequent variant and the suggested canonical id.
    """
    ids = ratings.select(col("user_id").alias("user"), col("movie_id").alias("movie"))
    lowercase_id = translate(
        trim("raw_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    id_counts = (
        ids.unpivot([], ["user", "movie"], "id_kind", "raw_id")
        .dropna()
        .groupBy("id_kind", "raw_id")
        .agg(count("*").alias("n_rows"))
        .withColumn("plain_id", ltrim(lowercase_id, lit("0")))
    )
    most_frequent_id = F.min(struct(-col("n_rows"), "raw_id"))["raw_id"]
    ambiguous_ids = (
        id_counts.groupBy("id_kind", "plain_id")
        .agg(most_frequent_id.alias("main_id"), count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    id_variants = lookup_join(id_counts, ambiguous_ids, ["id_kind", "plain_id"])
    return id_variants.select("id_kind", "raw_id", "plain_id", "n_rows", "main_id")


def canonicalize_ids(ratings: DataFrame, id_variants: DataFrame) -> DataFrame:
    """Return ``ratings`` with every id listed in ``id_variants`` replaced by its ``main_id``.

    ``id_variants`` is the output of ``find_id_variants`` with any false positives removed.
    """
    result = ratings
    for kind in ("user", "movie"):
        id_col = f"{kind}_id"
        non_canonical = id_variants.filter(col("id_kind") == kind).filter(
            "raw_id != main_id"
        )
        id_mapping = non_canonical.select(col("raw_id").alias(id_col), "main_id")
        result = lookup_join(result, id_mapping, [id_col], "left")
        result = result.withColumn(id_col, coalesce("main_id", id_col)).select(
            *ratings.columns
        )
    return result
