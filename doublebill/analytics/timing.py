"""Time-based co-rating analytics. Rows with a null ``rated_at`` are ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    trunc,
    unix_micros,
)

from doublebill.functions.times import micros, time_slot, utc_date
from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import generate_partitioned_pairs, generate_pairs
from doublebill.operators.ranking import add_row_positions
from doublebill.operators.ratings import get_first_rating_times, filter_timestamped
from doublebill.operators.stripes import SHARD, get_pair_grouping_keys
from doublebill.operators.support import count_common_raters
from doublebill.schemas import USER_MOVIE_KEY
from doublebill.sources.scratch import materialize


def compute_monthly_growth(ratings: DataFrame) -> DataFrame:
    """Count the new and cumulative common raters of each movie pair per UTC month."""
    month = trunc(utc_date("rated_at"), "month").alias("month")
    pairs = generate_partitioned_pairs(
        materialize(get_first_rating_times(ratings).select(*USER_MOVIE_KEY, month))
    )
    group_keys = get_pair_grouping_keys(pairs)
    return (
        pairs.groupBy(*group_keys, greatest("month_1", "month_2").alias("month_start"))
        .agg(count("*").alias("n_new"))
        .withColumn(
            "n_total",
            F.sum("n_new").over(Window.partitionBy(group_keys).orderBy("month_start")),
        )
        .drop(SHARD)
    )


def find_pairs_rated_within(
    ratings: DataFrame, max_gap: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Find pairs that users first rated at most ``max_gap`` apart, with counts by rating order.

    Ratings are paired within sliding windows of two time slots rather than across a user's full
    history. Each pair is counted only in the window that starts at its earlier rating's slot.
    """
    first_ratings = materialize(get_first_rating_times(ratings))
    slot = time_slot("rated_at", max_gap)
    first_ratings = first_ratings.withColumn("stretch", explode(array(slot - 1, slot)))
    is_pair_window = col("stretch") == time_slot(
        least("rated_at_1", "rated_at_2"), max_gap
    )
    gap_micros = unix_micros("rated_at_2") - unix_micros("rated_at_1")
    return count_common_raters(
        generate_pairs(first_ratings, ["user_id", "stretch"]).filter(
            is_pair_window & (F.abs(gap_micros) <= micros(max_gap))
        ),
        n_first_1=count_if(gap_micros > 0),
        n_first_2=count_if(gap_micros < 0),
        mean_gap_seconds=avg(F.abs(gap_micros)) / micros(timedelta(seconds=1)),
    )


def compute_transition_probabilities(ratings: DataFrame) -> DataFrame:
    """Compute the transition probability from each movie to the movies its raters rated next."""
    ordered_ratings = add_row_positions(
        get_first_rating_times(ratings), ["user_id"], ["rated_at", "movie_id"]
    )
    next_ratings = ordered_ratings.selectExpr(
        "user_id", "position - 1 AS position", "movie_id AS next_movie_id"
    )
    transitions = materialize(
        ordered_ratings.join(next_ratings, ["user_id", "position"])
        .groupBy("movie_id", "next_movie_id")
        .agg(count("*").alias("n_users"))
    )
    outgoing_totals = transitions.groupBy("movie_id").agg(
        F.sum("n_users").alias("n_leaving")
    )
    probability = expr("n_users / n_leaving AS probability")
    return lookup_join(transitions, outgoing_totals, ["movie_id"]).select(
        *transitions.columns, probability
    )


def compute_recency_scores(
    ratings: DataFrame, half_life: timedelta = timedelta(days=365), min_raters: int = 2
) -> DataFrame:
    """Score each pair by its common raters, weighted by exponential time decay.

    A rater's weight decays with the age of their latest rating of either movie.
    """
    timestamped_ratings = filter_timestamped(ratings).select(
        *USER_MOVIE_KEY, "rated_at"
    )
    reference_time = timestamped_ratings.agg(F.max("rated_at")).scalar()
    last_rated_at = greatest("rated_at_1", "rated_at_2")
    weight = F.pow(
        0.5,
        (unix_micros(reference_time) - unix_micros(last_rated_at)) / micros(half_life),
    )
    pairs = generate_partitioned_pairs(
        timestamped_ratings, min_groups=min_raters
    ).withColumn("weight", weight)
    return count_common_raters(
        pairs, min_raters, score=F.sum("weight"), last_rated_at=F.max(last_rated_at)
    )
