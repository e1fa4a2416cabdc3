"""Event-time streaming jobs. They process on-time messages and quarantine the rest.

An on-time message is always included, no matter how far out of order it is delivered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lag,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DateType

from doublebill.functions.times import micros, time_slot, utc_date
from doublebill.operators.pairs import generate_pairs_from_lists
from doublebill.operators.ranking import top_k
from doublebill.schemas import (
    INT,
    LONG,
    PAIR_KEY,
    TEXT,
    TIMESTAMP,
    USER_MOVIE_KEY,
    make_struct,
)
from doublebill.sources.scratch import materialize
from doublebill.sources.store import Store, Table, updating
from doublebill.streaming.feed import is_on_time
from doublebill.streaming.state import IS_NEW, deduplicate_messages, accumulate_lists
from doublebill.streaming.writers import (
    LiveTable,
    for_each_batch,
    quarantine_untimely_messages,
)

ACTIVITY = LiveTable(
    "activity",
    make_struct(
        movie_id=TEXT,
        window_start=TIMESTAMP,
        n_ratings=LONG,
        n_users=LONG,
        rating_sum=LONG,
    ),
    key=["movie_id", "window_start"],
)
CLOSE_PAIRS = LiveTable(
    "close_pairs",
    make_struct(
        feed_id_1=LONG,
        feed_id_2=LONG,
        user_id=TEXT,
        movie_id_1=TEXT,
        movie_id_2=TEXT,
        rating_1=INT,
        rating_2=INT,
    ),
)
SESSION_PARTS = LiveTable(
    "session_parts",
    make_struct(
        user_id=TEXT,
        slot=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        open_until=TIMESTAMP,
        n_ratings=LONG,
        movies=ArrayType(TEXT),
    ),
    key=["user_id", "slot"],
)
DAILY_CHARTS = Table(
    "daily_charts",
    make_struct(
        rated_on=DateType(), place=INT, movie_id_1=TEXT, movie_id_2=TEXT, n_users=LONG
    ),
    key=["rated_on", "place"],
    n_buckets=1,
)


def track_activity(
    feed: DataFrame, output: str, length: str = "24 hours", slide: str = "6 hours"
) -> list[DataStreamWriter]:
    """Maintain ``ACTIVITY`` for ``read_activity``: aggregates per movie and sliding window.

    Each window holds three numbers regardless of the movie's popularity. Distinct users are counted
    on their first appearance in a window; that state is keyed by user, so it spreads across tasks.
    """

    def assign_windows(messages: DataFrame, column: str) -> DataFrame:
        windowed = messages.select(
            "movie_id", window("rated_at", length, slide), column
        )
        return windowed.select(
            "movie_id", col("window.start").alias("window_start"), column
        )

    on_time_messages = feed.filter(is_on_time())
    ratings = assign_windows(deduplicate_messages(on_time_messages), "rating")
    distinct_users = assign_windows(on_time_messages, "user_id").dropDuplicates()
    sums = ratings.unionByName(distinct_users, allowMissingColumns=True).groupBy(
        *ACTIVITY.key
    )
    sums = sums.agg(
        count("rating").alias("n_ratings"),
        count("user_id").alias("n_users"),
        F.sum("rating").alias("rating_sum"),
    )
    return [ACTIVITY.writer(sums, output), quarantine_untimely_messages(feed, output)]


def read_activity(spark: SparkSession, output: str) -> DataFrame:
    """Return ``movie_id, window_start, n_ratings, n_users, mean_rating``."""
    sums = ACTIVITY.read(spark, output)
    return sums.withColumn("mean_rating", expr("rating_sum / n_ratings")).drop(
        "rating_sum"
    )


def emit_close_pairs(
    feed: DataFrame, output: str, span: timedelta = timedelta(hours=1)
) -> list[DataStreamWriter]:
    """Append to ``CLOSE_PAIRS`` a user's ratings of two different movies at most ``span`` apart.

    Each message is stored in its own time slot and the next, and a pair is emitted from the slot of
    its later rating. Pair generation is tiled, so a user's busy slot is spread over more tasks.
    """
    event_slot = time_slot("rated_at", span)
    fields = ("movie_id", "feed_id", "rating", "rated_at")
    slotted_ratings = deduplicate_messages(feed.filter(is_on_time())).select(
        "user_id",
        explode(array(event_slot, event_slot + 1)).alias("slot"),
        struct(*fields).alias("vote"),
    )
    user_slot_key = ["user_id", "slot"]
    candidates = generate_pairs_from_lists(
        accumulate_lists(slotted_ratings, user_slot_key, ["vote", IS_NEW]),
        user_slot_key,
        touching=IS_NEW,
    )
    candidates = candidates.withColumns(
        {
            f"{field}_{side}": col(f"vote_{side}.{field}")
            for side in (1, 2)
            for field in fields
        }
    )
    pairs = candidates.filter(
        (col("movie_id_1") != col("movie_id_2"))
        & (F.abs(unix_micros("rated_at_1") - unix_micros("rated_at_2")) <= micros(span))
        & (time_slot(greatest("rated_at_1", "rated_at_2"), span) == col("slot"))
    )
    return [
        CLOSE_PAIRS.writer(pairs, output),
        quarantine_untimely_messages(feed, output),
    ]


def track_sessions(
    feed: DataFrame, output: str, gap: timedelta = timedelta(minutes=30)
) -> list[DataStreamWriter]:
    """Maintain ``SESSION_PARTS`` for ``read_sessions``. Inactivity over ``gap`` ends a session.

    A user's ratings in one time slot of length ``gap`` always share a session, so they are
    pre-aggregated into one row. A late rating then updates a single row, even if it merges two long
    sessions. Spark's native session windows would require a watermark and would not emit a session
    until a day after it ends.
    """
    slot = time_slot("rated_at", gap).alias("slot")
    session_parts = deduplicate_messages(feed.filter(is_on_time())).groupBy(
        "user_id", slot
    )
    session_parts = session_parts.agg(
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        count("*").alias("n_ratings"),
        collect_set("movie_id").alias("movies"),
    )
    open_until = timestamp_micros(unix_micros("last_at") + micros(gap))
    session_parts = session_parts.withColumn("open_until", open_until)
    return [
        SESSION_PARTS.writer(session_parts, output),
        quarantine_untimely_messages(feed, output),
    ]


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return ``user_id, started_at, ended_at, n_ratings, n_movies, n_pairs`` for each session.

    Sessions that are still open are included.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    first_at = col("first_at")
    session_start = when(
        first_at <= lag("open_until").over(user_window), None
    ).otherwise(first_at)
    return (
        SESSION_PARTS.read(spark, output)
        .withColumn("opening", session_start)
        .withColumn("started_at", F.max("opening").over(user_window))
        .select("*", posexplode("movies").alias("nth", "movie_id"))
        .repartition("user_id", "started_at", "movie_id")
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum(when(col("nth") == 0, col("n_ratings"))).alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
        )
        .withColumn("n_pairs", expr("n_movies * (n_movies - 1) div 2"))
    )


def chart_daily_pairs(
    feed: DataFrame, output: str, k: int = 10
) -> list[DataStreamWriter]:
    """Maintain ``DAILY_CHARTS``: the ``k`` movie pairs co-rated by the most users per UTC day."""
    user_day_key = ["rated_on", "user_id"]
    rated_movies = feed.filter(is_on_time()).select(
        utc_date("rated_at").alias("rated_on"), *USER_MOVIE_KEY
    )
    daily_histories = accumulate_lists(
        rated_movies.dropDuplicates(), user_day_key, ["movie_id", IS_NEW]
    )
    counts = generate_pairs_from_lists(
        daily_histories, user_day_key, touching=IS_NEW
    ).groupBy("rated_on", *PAIR_KEY)
    counts = counts.agg(count("*").alias("n_users"))

    def get_daily_top_k(pairs: DataFrame) -> DataFrame:
        return materialize(top_k(pairs, ["rated_on"], [desc("n_users"), *PAIR_KEY], k))

    def upsert_charts(updated_counts: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so the new top k can only hold updated pairs or the previous top k.
        batch_top_k = get_daily_top_k(updated_counts)
        with updating(updated_counts.sparkSession, output) as update:
            candidates = batch_top_k.unionByName(
                update.read(DAILY_CHARTS, batch_top_k.select("rated_on"))
            )
            latest_counts = candidates.groupBy("rated_on", *PAIR_KEY).agg(
                F.max("n_users").alias("n_users")
            )
            update.upsert(DAILY_CHARTS, get_daily_top_k(latest_counts))

    return [
        for_each_batch(counts, output, DAILY_CHARTS.name, upsert_charts),
        quarantine_untimely_messages(feed, output),
    ]


def read_charts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``rated_on, place, movie_id_1, movie_id_2, n_users``."""
    return Store(spark, output).read(DAILY_CHARTS)
