"""Streaming jobs that replay the full archived feed or logs and return their final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, size

from doublebill.functions.rendering import history_text
from doublebill.models.neighbours import neighbour_table
from doublebill.operators.lists import summarize_lists
from doublebill.operators.ratings import get_distinct_user_movies
from doublebill.queries import shared_sql as sql
from doublebill.queries.inputs import read_feed_stream, prepare_log_folder
from doublebill.schemas import LOGGED_RATINGS_SCHEMA
from doublebill.sources.logs import watch_logs
from doublebill.sources.scratch import create_scratch_folder
from doublebill.sources.tables import overwrite_table, read_table
from doublebill.streaming import tables, windows
from doublebill.streaming.writers import run

_CURRENT_RATINGS_CTE = f"""{sql.MESSAGES_CTE}, entries AS (
    SELECT user_id, movie_id, feed_id, rating, rated_at, count(*) OVER same AS n_messages
    FROM messages WINDOW same AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (same ORDER BY rated_at DESC NULLS LAST, feed_id DESC) = 1)"""

_ON_TIME_MESSAGES_CTE = f"""{sql.MESSAGES_CTE}, entries AS (
    SELECT *, epoch_us(rated_at) AS us FROM messages
    WHERE epoch_us(received_at) - us BETWEEN 0 AND 86400 * 1e6)"""


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as they arrive into a typed table that includes rating timestamps."""
    output = create_scratch_folder(spark)
    run(
        spark,
        tables.ingest_lines(
            watch_logs(spark, prepare_log_folder(spark, data_dir)), output
        ),
    )
    return spark.read.schema(LOGGED_RATINGS_SCHEMA).parquet(f"{output}/ratings")


STREAM_INGEST_LINES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT file_name, user_id, movie_id, rating,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{{1,10}}')
            THEN to_timestamp(fields[4]::BIGINT) END AS rated_at
FROM parsed WHERE rating IS NOT NULL
"""


def stream_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's history from the feed."""
    output = create_scratch_folder(spark)
    run(spark, tables.keep_histories(read_feed_stream(spark, data_dir), output))
    histories = tables.LIVE_HISTORIES.read(spark, output)
    return histories.select(
        "user_id",
        size("history").cast("long").alias("n_entries"),
        size(array_distinct("history.movie_id")).cast("long").alias("n_movies"),
        "last_received_at",
        history_text().alias("history_text"),
    )


STREAM_USER_HISTORIES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT user_id, count(*) AS n_entries, count(DISTINCT movie_id) AS n_movies,
       max(received_at) AS last_received_at, {sql.HISTORY_TEXT_EXPR} AS history_text
FROM messages GROUP BY 1
"""


def stream_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rater list of each movie pair from the feed."""
    output = create_scratch_folder(spark)
    run(spark, tables.keep_co_ratings(read_feed_stream(spark, data_dir), output))
    return summarize_lists(tables.read_co_ratings(spark, output))


STREAM_CO_RATINGS_SQL = (
    f"WITH {sql.MESSAGES_CTE} SELECT * FROM {sql.rater_lists_subquery('messages')}"
)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and out-of-order events."""
    output = create_scratch_folder(spark)
    run(spark, tables.keep_current_ratings(read_feed_stream(spark, data_dir), output))
    return tables.LIVE_RATINGS.read(spark, output)


STREAM_CURRENT_RATINGS_SQL = f"WITH {_CURRENT_RATINGS_CTE} SELECT * FROM entries"


def stream_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie pair's cosine similarity from the feed, retracting superseded ratings."""
    output = create_scratch_folder(spark)
    run(spark, tables.keep_pair_sums(read_feed_stream(spark, data_dir), output))
    return tables.read_similarities(spark, output)


STREAM_PAIR_SIMILARITY_SQL = f"""
WITH {_CURRENT_RATINGS_CTE}
SELECT {sql.PAIR_ID_COLUMNS}, count(*) AS n_raters,
       sum(a.rating::BIGINT * b.rating)
           / nullif(sqrt(sum(pow(a.rating, 2)) * sum(pow(b.rating, 2))), 0) AS cosine
FROM {sql.PAIR_SELF_JOIN} GROUP BY 1, 2 HAVING count(*) >= 2
"""


def stream_movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count and mean over one-day windows sliding every six hours."""
    output = create_scratch_folder(spark)
    run(spark, windows.track_activity(read_feed_stream(spark, data_dir), output))
    return windows.read_activity(spark, output)


STREAM_MOVIE_ACTIVITY_SQL = f"""
WITH {_ON_TIME_MESSAGES_CTE}
SELECT movie_id, to_timestamp((floor(us / 21600e6) - back) * 21600) AS window_start,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM entries) GROUP BY 1, 2
"""


def stream_pairs_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a co-rating whenever a user rates two movies within an hour of each other."""
    output = create_scratch_folder(spark)
    run(spark, windows.emit_close_pairs(read_feed_stream(spark, data_dir), output))
    return windows.CLOSE_PAIRS.read(spark, output)


STREAM_PAIRS_WITHIN_HOUR_SQL = f"""
WITH {_ON_TIME_MESSAGES_CTE}
SELECT a.feed_id AS feed_id_1, b.feed_id AS feed_id_2, a.user_id, {sql.PAIR_ID_COLUMNS},
       a.rating AS rating_1, b.rating AS rating_2
FROM {sql.PAIR_SELF_JOIN} WHERE abs(a.us - b.us) <= 3600 * 1e6
"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's rating events and count the movie pairs in each session."""
    output = create_scratch_folder(spark)
    run(spark, windows.track_sessions(read_feed_stream(spark, data_dir), output))
    return windows.read_sessions(spark, output)


STREAM_RATING_SESSIONS_SQL = f"""
WITH {_ON_TIME_MESSAGES_CTE},
pauses AS (SELECT *, us - lag(us) OVER (PARTITION BY user_id ORDER BY us) AS pause FROM entries),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800 * 1e6) OVER (PARTITION BY user_id ORDER BY us) AS n
    FROM pauses)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, n_movies * (n_movies - 1) // 2 AS n_pairs
FROM numbered GROUP BY user_id, n
"""


def stream_trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 10 movie pairs by the number of users who rated both."""
    output = create_scratch_folder(spark)
    run(spark, windows.chart_daily_pairs(read_feed_stream(spark, data_dir), output))
    return windows.read_charts(spark, output)


STREAM_TRENDING_PAIRS_SQL = f"""
WITH {_ON_TIME_MESSAGES_CTE}, daily AS (
    SELECT make_timestamp(a.us)::DATE AS rated_on, {sql.PAIR_ID_COLUMNS},
           count(DISTINCT a.user_id) AS n_users
    FROM {sql.PAIR_SELF_JOIN} WHERE rated_on = make_timestamp(b.us)::DATE GROUP BY 1, 2, 3)
SELECT rated_on,
       row_number() OVER (PARTITION BY rated_on ORDER BY n_users DESC, movie_id_1, movie_id_2)
           AS place,
       movie_id_1, movie_id_2, n_users
FROM daily QUALIFY place <= 10
"""


def stream_also_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three similar, unseen movies for each rating event."""
    output = create_scratch_folder(spark)
    ratings = read_table(spark, data_dir, "ratings")
    neighbours = overwrite_table(neighbour_table(ratings), f"{output}/neighbours")
    seen = get_distinct_user_movies(ratings)
    run(
        spark,
        tables.suggest_similar(
            read_feed_stream(spark, data_dir), output, neighbours, seen
        ),
    )
    return tables.SUGGESTIONS.read(spark, output)


STREAM_ALSO_RATED_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.HIGHEST_RATINGS_CTE}, {sql.NEIGHBOURS_CTE}
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY n.place) AS place, m.user_id,
       neighbour_id AS suggested_id, similarity
FROM messages m JOIN neighbours n USING (movie_id)
ANTI JOIN entries e ON e.user_id = m.user_id AND e.movie_id = neighbour_id
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY n.place) <= 3
"""
