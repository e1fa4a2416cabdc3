"""Rating histories: one row per user, with an array of ``(movie_id, rating)`` entries.

A history must fit in one row, so jobs that do not output histories never build them and generate
pairs from the flat ratings instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    posexplode,
    sort_array,
)

from doublebill.functions.rendering import history_text
from doublebill.operators.grouping import collect_sorted
from doublebill.operators.ratings import require_complete
from doublebill.schemas import HISTORIES_SCHEMA, require_columns


def user_histories(ratings: DataFrame) -> DataFrame:
    """Build each user's sorted history, keeping duplicates and users with a single rating."""
    return collect_sorted(
        require_complete(ratings), ["user_id"], ["movie_id", "rating"], "history"
    )


def clean_histories(histories: DataFrame) -> DataFrame:
    """Drop history entries that are null or contain a null field."""
    require_columns(histories, HISTORIES_SCHEMA)
    valid_entries = F.filter(
        "history", lambda e: e.movie_id.isNotNull() & e.rating.isNotNull()
    )
    return histories.withColumn("history", valid_entries)


def sort_histories(histories: DataFrame) -> DataFrame:
    """Clean each history and sort it ascending by movie id (byte order), then by rating."""
    return clean_histories(histories).withColumn("history", sort_array("history"))


def first_movie_candidates(history: Column, item_field: str = "movie_id") -> Column:
    """Return the entries of a sorted history that can be the first movie of a pair.

    These are the entries followed by a different movie, so only the highest rating of a duplicated
    movie is kept, and the last movie is excluded.
    """
    return F.filter(
        history, lambda entry, i: entry[item_field] != get(history, i + 1)[item_field]
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into ``user_id, entry_no, movie_id, rating`` rows, numbered from 1."""
    entries = histories.select("user_id", posexplode("history").alias("index", "entry"))
    return entries.select("user_id", (col("index") + 1).alias("entry_no"), "entry.*")


def extend_histories(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the histories in ``additions``, each merged with its user's stored history, if any."""
    existing = stored.select("user_id", col("history").alias("_stored"))
    merged = sort_array(concat(coalesce("_stored", array()), "history"))
    return (
        additions.join(existing, "user_id", "left")
        .withColumn("history", merged)
        .drop("_stored")
    )


def format_histories(histories: DataFrame) -> DataFrame:
    """Format histories as ``user_id, history_text``, with valid entries in their stored order."""
    return clean_histories(histories).select(
        "user_id", history_text().alias("history_text")
    )
