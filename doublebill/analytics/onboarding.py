"""Selection of movies for new users to rate. A user needs two rated movies to appear in co-ratings."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
)

from doublebill.operators.joins import lookup_join
from doublebill.operators.ratings import get_distinct_user_movies
from doublebill.sources.scratch import materialize

# Number of candidates whose gains are updated after each selection. One bitmask bit each, so at most 63.
SHORTLIST_SIZE = 48


class _Selection(NamedTuple):
    movie_id: str
    n_raters: int
    gain: int
    n_newly_paired: int


def select_onboarding_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Greedily select ``k`` movies and return ``place, movie_id, n_raters, gain, n_users_paired``.

    A user is paired once they have rated two selected movies. Each step selects the movie with the
    highest ``gain``, its number of unpaired raters. Ties are broken by the smallest id.

    Gains never increase, so the ratings are scanned once to build a shortlist and rescanned only if
    a movie outside it could have become the best. The result is the same as without a shortlist.
    """
    user_movies, selections = materialize(get_distinct_user_movies(ratings)), []
    while batch := list(
        islice(
            _select_from_shortlist(user_movies, [s.movie_id for s in selections]),
            k - len(selections),
        )
    ):
        selections += batch
    rows, n_paired = [], 0
    for rank, selection in enumerate(selections, start=1):
        n_paired += selection.n_newly_paired
        rows.append(
            (rank, selection.movie_id, selection.n_raters, selection.gain, n_paired)
        )
    schema = "place int, movie_id string, n_raters long, gain long, n_users_paired long"
    return ratings.sparkSession.createDataFrame(rows, schema)


def _gain_sort_key(movie: _Selection | Row) -> tuple[int, str]:
    return -movie.gain, movie.movie_id


def _select_from_shortlist(
    user_movies: DataFrame, selected_ids: list[str]
) -> Iterator[_Selection]:
    """Yield the next selections until a movie outside the shortlist could rank higher."""
    movie_id = col("movie_id")
    is_selected = col("movie_id").isin(selected_ids)
    paired_users = (
        user_movies.filter(is_selected).groupBy("user_id").count().filter("count >= 2")
    )
    gains = lookup_join(
        user_movies.filter(~is_selected), paired_users, ["user_id"], "left"
    ).groupBy(movie_id)
    gains = gains.agg(
        count("*").alias("n_raters"), count_if(isnull("count")).alias("gain")
    )
    top_movies = gains.orderBy(desc("gain"), movie_id).take(SHORTLIST_SIZE + 1)
    shortlist = dict(enumerate(top_movies[:SHORTLIST_SIZE]))
    runners_up = top_movies[SHORTLIST_SIZE:]
    if not shortlist:
        return

    # Aggregate users with the same shortlist bitmask and number of earlier selections into one row.
    shortlist_ids = [row.movie_id for row in shortlist.values()]
    tracked_ratings = user_movies.filter(is_selected | movie_id.isin(shortlist_ids))
    tracked_ratings = tracked_ratings.withColumn(
        "bit", array_position(lit(shortlist_ids), movie_id).cast("int") - 1
    )
    user_masks = tracked_ratings.groupBy("user_id").agg(
        bit_or(expr("if(bit < 0, 0L, shiftleft(1L, bit))")).alias("rated"),
        count_if(is_selected).alias("n_earlier"),
    )
    mask_counts = materialize(user_masks.groupBy("rated", "n_earlier").count())
    selected_mask = 0
    while shortlist:
        counts_by_bit = _count_unpaired_raters(mask_counts, selected_mask)
        candidates = {
            bit: _Selection(*row[:2], *counts_by_bit.get(bit, (0, 0)))
            for bit, row in shortlist.items()
        }
        bit, best = min(candidates.items(), key=lambda item: _gain_sort_key(item[1]))
        if any(_gain_sort_key(other) < _gain_sort_key(best) for other in runners_up):
            return
        yield best
        selected_mask |= 1 << bit
        del shortlist[bit]


def _count_unpaired_raters(
    mask_counts: DataFrame, selected_mask: int
) -> dict[int, tuple[int, int]]:
    """Map each bit to its number of unpaired raters and how many of them rated one selected movie."""
    with_selected_count = mask_counts.withColumn(
        "n_picks", expr(f"n_earlier + bit_count(rated & {selected_mask}L)")
    )
    bits = explode(sequence(lit(0), lit(SHORTLIST_SIZE - 1)))
    unpaired_raters = (
        with_selected_count.filter("n_picks < 2")
        .withColumn("bit", bits)
        .filter("getbit(rated, bit) = 1")
    )
    totals = unpaired_raters.groupBy("bit").agg(
        F.sum("count"), F.sum(col("count") * col("n_picks"))
    )
    return {
        bit: (gain, n_newly_paired) for bit, gain, n_newly_paired in totals.collect()
    }
