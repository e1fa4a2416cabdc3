"""Convert tables to the ratings schema, handle nulls and deduplicate ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from doublebill.functions.evaluation import assert_condition
from doublebill.schemas import (
    RATINGS_SCHEMA,
    TIMESTAMPED_RATINGS_SCHEMA,
    USER_MOVIE_KEY,
    require_columns,
)

# The rating scale that the models assume. Co-rating lists accept any 32-bit integer.
LOWEST_RATING, HIGHEST_RATING = 1, 10


def as_ratings(
    df: DataFrame, user_col: str, item_col: str, rating_col: str
) -> DataFrame:
    """Map three columns of any table to ``user_id, movie_id, rating``.

    Keys are cast to strings, so 10 sorts before 9. The numeric rating is floored; it becomes null
    if it is NaN or overflows a 32-bit integer.
    """
    rating = col(rating_col)
    fits_int32 = (rating >= -(2**31)) & (rating < 2**31)
    return df.select(
        col(user_col).cast("string").alias("user_id"),
        col(item_col).cast("string").alias("movie_id"),
        when(fits_int32, floor(rating).try_cast("int")).alias("rating"),
    )


def is_complete() -> Column:
    """Return a predicate that is true when ``user_id, movie_id, rating`` are all non-null."""
    return isnotnull("user_id") & isnotnull("movie_id") & isnotnull("rating")


def complete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, ``movie_id`` or ``rating``."""
    require_columns(ratings, RATINGS_SCHEMA)
    return ratings.filter(is_complete())


def filter_timestamped(ratings: DataFrame) -> DataFrame:
    """Keep complete rows that also have a non-null ``rated_at``."""
    require_columns(ratings, TIMESTAMPED_RATINGS_SCHEMA)
    return ratings.filter(is_complete() & isnotnull("rated_at"))


def filter_in_range(ratings: DataFrame) -> DataFrame:
    """Keep rows whose rating is within the rating scale."""
    return ratings.filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))


def clamp_to_scale(estimate: Column) -> Column:
    """Clamp an estimated rating to the bounds of the rating scale."""
    return least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def require_complete(ratings: DataFrame) -> DataFrame:
    """Select ``user_id, movie_id, rating``, failing at evaluation time if any of them is null."""
    require_columns(ratings, RATINGS_SCHEMA)
    message = concat(
        lit("Null in the rating "), struct(*RATINGS_SCHEMA.names).cast("string")
    )
    return ratings.withColumn(
        "_checked", assert_condition(is_complete(), message)
    ).select(*RATINGS_SCHEMA.names)


def get_distinct_user_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` keys that have a rating."""
    return complete(ratings).select(*USER_MOVIE_KEY).distinct()


def get_highest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the highest rating for each user and movie."""
    return (
        complete(ratings).groupBy(*USER_MOVIE_KEY).agg(F.max("rating").alias("rating"))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie.

    Ties are broken by the highest rating. A null timestamp is treated as the earliest.
    """
    latest = F.max(struct("rated_at", "rating")).alias("latest")
    grouped = complete(ratings).groupBy(*USER_MOVIE_KEY).agg(latest)
    return grouped.select(*USER_MOVIE_KEY, "latest.rating", "latest.rated_at")


def get_first_rating_times(ratings: DataFrame) -> DataFrame:
    """Return the earliest ``rated_at`` for each ``user_id, movie_id``."""
    return (
        filter_timestamped(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.min("rated_at").alias("rated_at"))
    )
