"""Incrementally maintained tables. Each message counts exactly once, however late it arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from doublebill.functions.arithmetic import WIDE_INTEGER, cosine, sum_of_products
from doublebill.operators.grouping import collect_sorted
from doublebill.operators.joins import lookup_join
from doublebill.operators.lines import malformed_lines, well_formed_ratings
from doublebill.operators.pairs import generate_pairs_from_lists
from doublebill.operators.ranking import top_k
from doublebill.operators.ratings import complete
from doublebill.plans.maintenance import refresh_co_ratings
from doublebill.schemas import (
    DOUBLE,
    HISTORIES_SCHEMA,
    INT,
    LONG,
    PAIR_KEY,
    RATER_SCHEMA,
    TEXT,
    TIMESTAMP,
    USER_MOVIE_KEY,
    make_struct,
)
from doublebill.sources.scratch import materialize
from doublebill.sources.store import Table, updating
from doublebill.streaming.state import IS_NEW, deduplicate_messages, accumulate_lists
from doublebill.streaming.writers import LiveTable, append_to_table, for_each_batch

LIVE_HISTORIES = LiveTable(
    "live_histories",
    StructType([*HISTORIES_SCHEMA, *make_struct(last_received_at=TIMESTAMP)]),
    key=["user_id"],
)
LIVE_RATINGS = LiveTable(
    "live_ratings",
    make_struct(
        user_id=TEXT,
        movie_id=TEXT,
        feed_id=LONG,
        rating=INT,
        rated_at=TIMESTAMP,
        n_messages=LONG,
    ),
    key=USER_MOVIE_KEY,
)
LIST_ENTRIES = LiveTable(
    "list_entries",
    StructType(
        [*make_struct(movie_id_1=TEXT, movie_id_2=TEXT, feed_id_2=LONG), *RATER_SCHEMA]
    ),
    key=[*PAIR_KEY, "feed_id_2"],
)
_PRODUCTS = {"xy": (1, 2), "xx": (1, 1), "yy": (2, 2)}
PAIR_SUMS = LiveTable(
    "pair_sums",
    make_struct(
        movie_id_1=TEXT,
        movie_id_2=TEXT,
        n_raters=LONG,
        **dict.fromkeys(_PRODUCTS, WIDE_INTEGER),
    ),
    key=PAIR_KEY,
)
SUGGESTIONS = LiveTable(
    "suggestions",
    make_struct(
        feed_id=LONG, place=INT, user_id=TEXT, suggested_id=TEXT, similarity=DOUBLE
    ),
)
SEEN = Table(
    "seen",
    make_struct(user_id=TEXT, movie_id=TEXT),
    key=USER_MOVIE_KEY,
    bucket_by=["user_id"],
    sifted=True,
)


def ingest_lines(lines: DataFrame, output: str) -> list[DataStreamWriter]:
    """Append incoming log lines to ``ratings`` in ``output``, or to ``quarantine`` if malformed."""
    return [
        append_to_table(well_formed_ratings(lines), output, "ratings"),
        append_to_table(malformed_lines(lines), output, "quarantine"),
    ]


def keep_histories(feed: DataFrame, output: str) -> list[DataStreamWriter]:
    """Maintain ``LIVE_HISTORIES``: each message adds an entry to its user's sorted history."""
    histories = deduplicate_messages(complete(feed)).groupBy("user_id")
    histories = histories.agg(
        sort_array(collect_list(struct("movie_id", "rating"))).alias("history"),
        F.max("received_at").alias("last_received_at"),
    )
    return [LIVE_HISTORIES.writer(histories, output)]


def keep_co_ratings(feed: DataFrame, output: str) -> list[DataStreamWriter]:
    """Maintain the co-rating lists in ``LIST_ENTRIES``. Read them with ``read_co_ratings``.

    An entry is upserted when its second rating arrives, and again if a higher first rating arrives.
    The rest of its list is not rewritten, so a popular pair costs no more per batch than any other.
    """
    fields = ["movie_id", "rating", "feed_id", IS_NEW]
    histories = accumulate_lists(
        deduplicate_messages(complete(feed)), ["user_id"], fields
    )
    changed_pairs = generate_pairs_from_lists(
        histories, ["user_id"], keep_repeats=True, touching=IS_NEW
    )
    return [LIST_ENTRIES.writer(changed_pairs, output)]


def read_co_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Return ``movie_id_1, movie_id_2, raters``, equivalent to a full rebuild from all messages."""
    entries = LIST_ENTRIES.read(spark, output, together=PAIR_KEY)
    return collect_sorted(
        entries, PAIR_KEY, RATER_SCHEMA.names, "raters", shuffle=False
    )


def refresh_store(feed: DataFrame, store: str) -> list[DataStreamWriter]:
    """Run the batch job ``refresh_co_ratings`` on ``store`` for each micro-batch of messages.

    Every affected bucket is rewritten, so use a trigger interval of hours rather than seconds.
    """
    return [
        for_each_batch(
            feed,
            store,
            "refresh",
            lambda batch_df, _: refresh_co_ratings(batch_df, store),
        )
    ]


def _version_key() -> Column:
    """Return the ordering key whose maximum identifies a user's current rating of a movie."""
    return struct("rated_at", "feed_id", "rating")


def keep_current_ratings(feed: DataFrame, output: str) -> list[DataStreamWriter]:
    """Maintain ``LIVE_RATINGS``: keep the latest ``rated_at``, then the highest ``feed_id``."""
    ratings = deduplicate_messages(complete(feed)).groupBy(*USER_MOVIE_KEY)
    ratings = ratings.agg(
        F.max(_version_key()).alias("winner"), count("*").alias("n_messages")
    )
    return [
        LIVE_RATINGS.writer(
            ratings.select(*USER_MOVIE_KEY, "winner.*", "n_messages"), output
        )
    ]


def keep_pair_sums(feed: DataFrame, output: str) -> list[DataStreamWriter]:
    """Maintain ``PAIR_SUMS`` over current ratings, for use by ``read_similarities``.

    The sums are exact integers, so retracting a superseded rating leaves no rounding error.
    """
    messages = deduplicate_messages(complete(feed)).withColumn(
        "version", _version_key()
    )
    histories = accumulate_lists(messages, ["user_id"], ["movie_id", IS_NEW, "version"])

    def sum_product_deltas(side_a: int, side_b: int) -> Column:
        new_sum, old_sum = (
            sum_of_products(f"{prefix}_{side_a}", f"{prefix}_{side_b}")
            for prefix in ("after", "counted")
        )
        return new_sum - old_sum

    had_rated_both = isnotnull("before_1") & isnotnull("before_2")
    counted_cols = {
        f"counted_{side}": when(had_rated_both, col(f"before_{side}")).otherwise(0)
        for side in (1, 2)
    }
    sums = (
        generate_pairs_from_lists(
            _get_rating_changes(histories), ["user_id"], touching="changed"
        )
        .withColumns(counted_cols)
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(~had_rated_both).alias("n_raters"),
            *(
                sum_product_deltas(*sides).alias(name)
                for name, sides in _PRODUCTS.items()
            ),
        )
    )
    return [PAIR_SUMS.writer(sums, output)]


def _get_rating_changes(histories: DataFrame) -> DataFrame:
    """Return lists whose last entry per movie has its rating ``before`` and ``after`` the batch."""
    entries = col("entries")

    def is_latest_in_group(entry: Column, index: Column) -> Column:
        next_entry = get(entries, index + 1)
        same_group = (entry["movie_id"] == next_entry["movie_id"]) & (
            entry[IS_NEW] == next_entry[IS_NEW]
        )
        return ~same_group.eqNullSafe(True)

    def to_rating_change(entry: Column, index: Column) -> Column:
        prev_entry = get(entries, index - 1)
        old_version = when(~entry[IS_NEW], entry["version"])
        old_version = old_version.when(
            prev_entry["movie_id"] == entry["movie_id"], prev_entry["version"]
        )
        before = old_version["rating"]
        after = greatest(entry["version"], old_version)["rating"]
        return struct(
            entry["movie_id"].alias("movie_id"),
            before.alias("before"),
            after.alias("after"),
            (~before.eqNullSafe(after)).alias("changed"),
        )

    latest_versions = histories.withColumn(
        "entries", F.filter(entries, is_latest_in_group)
    )
    return latest_versions.withColumn("entries", transform(entries, to_rating_change))


def read_similarities(
    spark: SparkSession, output: str, min_raters: int = 2
) -> DataFrame:
    """Return ``movie_id_1, movie_id_2, n_raters, cosine``, computed from ``PAIR_SUMS``."""
    sums = PAIR_SUMS.read(spark, output).filter(col("n_raters") >= min_raters)
    return sums.select(
        *PAIR_KEY, "n_raters", cosine(*map(col, _PRODUCTS)).alias("cosine")
    )


def suggest_similar(
    feed: DataFrame, output: str, neighbours: DataFrame, seen: DataFrame, k: int = 3
) -> list[DataStreamWriter]:
    """Append the top ``k`` neighbours of each message's movie to ``SUGGESTIONS``.

    ``neighbours`` is a stored neighbour table; ``seen`` lists the ``user_id, movie_id`` to exclude.
    ``seen`` is first copied to a bucketed table, so each batch reads only its own users' buckets.
    """
    candidates = neighbours.select("movie_id", "neighbour_id", "place", "similarity")
    candidates = candidates.toDF("movie_id", "suggested_id", "rank", "similarity")
    with updating(feed.sparkSession, output) as seen_store:
        seen_store.replace(SEEN, seen)

    def build_suggestions(batch_df: DataFrame) -> DataFrame:
        messages = materialize(batch_df.select("feed_id", *USER_MOVIE_KEY))
        batch_seen = seen_store.read(SEEN, messages.select("user_id")).toDF(
            "user_id", "suggested_id"
        )
        unseen = lookup_join(
            lookup_join(messages, candidates, ["movie_id"]),
            batch_seen,
            batch_seen.columns,
            "left_anti",
        )
        return top_k(unseen, ["feed_id"], ["rank"], k)

    return [
        SUGGESTIONS.writer(
            deduplicate_messages(complete(feed)), output, build_suggestions
        )
    ]
