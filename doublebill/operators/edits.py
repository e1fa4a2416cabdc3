"""Change logs: ``set`` a rating, ``delete`` a rating or ``forget`` a user, in ``edit_id`` order.

Only the latest edit of a rating and the latest ``forget`` of a user affect the result, so a log is
applied with aggregations and joins rather than replayed sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import generate_pairs
from doublebill.schemas import EDITS_SCHEMA, PAIR_KEY, USER_MOVIE_KEY, require_columns
from doublebill.sources.scratch import materialize


def is_valid_edit() -> Column:
    """Return whether an edit has a known kind and all the fields that kind requires."""
    kind = col("edit_kind")
    has_movie = isnotnull("movie_id")
    return isnotnull("user_id") & (
        kind.eqNullSafe("forget")
        | (kind.eqNullSafe("delete") & has_movie)
        | (kind.eqNullSafe("set") & has_movie & isnotnull("rating"))
    )


def find_erasure_requests(edits: DataFrame) -> DataFrame:
    """Return each ``user_id`` that requested erasure, with its latest request as ``forget_id``."""
    requests = edits.filter(is_valid_edit() & (col("edit_kind") == "forget"))
    return requests.groupBy("user_id").agg(F.max("edit_id").alias("forget_id"))


def compute_edit_outcomes(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute the effect of ``edits`` on ``current``, which has one rating per user and movie.

    Returns one row per user and movie found in either input, with ``before`` and ``after`` columns.
    Each is a struct of ``rating, rated_at``, or null if there is no rating.
    """
    require_columns(edits, EDITS_SCHEMA)
    kind = col("edit_kind")
    new_value = when(
        kind == "set", struct("rating", col("edited_at").alias("rated_at"))
    )
    latest_edits = (
        edits.filter(is_valid_edit() & (kind != "forget"))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.max("edit_id").alias("edit_id"),
            max_by(new_value, "edit_id").alias("edited"),
        )
    )
    existing = current.select(
        *USER_MOVIE_KEY, struct("rating", "rated_at").alias("before")
    )
    merged = existing.join(latest_edits, USER_MOVIE_KEY, "full")
    edit_id = col("edit_id")
    forget_id = col("forget_id")
    after = (
        when(edit_id.isNull() & forget_id.isNull(), col("before"))
        .when(forget_id.isNull() | (edit_id > forget_id), col("edited"))
        .alias("after")
    )
    merged = lookup_join(merged, find_erasure_requests(edits), ["user_id"], "left")
    return merged.select(*USER_MOVIE_KEY, "before", after)


def compute_pair_changes(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Count the raters added, removed and updated for each movie pair affected by ``edits``."""
    outcomes = compute_edit_outcomes(current, edits).filter(
        "before IS NOT NULL OR after IS NOT NULL"
    )
    rating_states = materialize(
        outcomes.withColumns(
            {"before": col("before.rating"), "after": col("after.rating")}
        )
    )
    edited_movies = rating_states.filter("NOT before <=> after").select(
        "movie_id", lit(True).alias("edited")
    )
    entries = lookup_join(
        rating_states, edited_movies.distinct(), ["movie_id"], "left"
    ).fillna({"edited": False})

    exists_before = isnotnull("before_1") & isnotnull("before_2")
    exists_after = isnotnull("after_1") & isnotnull("after_2")
    rating_changed = expr("before_1 != after_1 OR before_2 != after_2")
    return (
        generate_pairs(entries, touching="edited")
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(exists_before).alias("n_before"),
            count_if(exists_after).alias("n_after"),
            count_if(exists_after & ~exists_before).alias("n_joined"),
            count_if(exists_before & ~exists_after).alias("n_left"),
            count_if(exists_before & exists_after & rating_changed).alias("n_changed"),
        )
        .filter("n_joined + n_left + n_changed > 0")
    )
