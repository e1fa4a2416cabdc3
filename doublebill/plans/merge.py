"""Maintain the current ratings table by merging in a change log."""

from pyspark.sql import DataFrame

from doublebill.operators.edits import compute_edit_outcomes, is_valid_edit
from doublebill.operators.ratings import get_latest_ratings
from doublebill.schemas import EDITS_SCHEMA, TIMESTAMPED_RATINGS_SCHEMA, USER_MOVIE_KEY
from doublebill.sources.scratch import materialize, scratch_scope
from doublebill.sources.store import Table, updating

CURRENT_RATINGS = Table(
    "current_ratings",
    TIMESTAMPED_RATINGS_SCHEMA,
    key=USER_MOVIE_KEY,
    bucket_by=["user_id"],
)
APPLIED_EDITS = Table(
    "applied_edits", EDITS_SCHEMA, key=["user_id", "edit_id"], bucket_by=["user_id"]
)
QUARANTINED_EDITS = Table(
    "quarantined_edits", EDITS_SCHEMA, key=["edit_id"], n_buckets=1
)


def create_current_ratings(ratings: DataFrame, store_path: str) -> None:
    """Initialize a new store with each user's latest rating of each movie."""
    with updating(ratings.sparkSession, store_path) as txn:
        if not txn.is_new:
            raise FileExistsError(f"{store_path} already holds a store")
        txn.replace(CURRENT_RATINGS, get_latest_ratings(ratings))


def merge_edits(edits: DataFrame, store_path: str) -> DataFrame:
    """Atomically merge a change log into the store and return the current ratings.

    New edits are reconciled with those already applied to the same users, so logs may overlap and
    arrive out of order. Invalid edits are quarantined.
    """
    spark = edits.sparkSession
    with scratch_scope(spark), updating(spark, store_path) as txn:
        edits = materialize(edits.distinct())
        txn.upsert(QUARANTINED_EDITS, edits.filter(~is_valid_edit()))
        applied_edits = txn.read(APPLIED_EDITS, matching=edits.select("user_id"))
        new_edits = materialize(
            edits.filter(is_valid_edit()).join(applied_edits, "edit_id", "left_anti")
        )
        txn.upsert(APPLIED_EDITS, new_edits)
        affected_user_ratings = txn.read(
            CURRENT_RATINGS, matching=new_edits.select("user_id")
        )
        affected_user_edits = txn.read(
            APPLIED_EDITS, matching=new_edits.select("user_id")
        )
        outcomes = compute_edit_outcomes(affected_user_ratings, affected_user_edits)
        changes = materialize(outcomes.filter("NOT before <=> after"))
        txn.upsert(
            CURRENT_RATINGS,
            changes.filter("after IS NOT NULL").select(*USER_MOVIE_KEY, "after.*"),
            deleting=changes.filter("after IS NULL"),
        )
    return txn.read(CURRENT_RATINGS)
