"""Data quality audits and size estimates to review before running a job on the ratings."""

from pyspark.sql import DataFrame, SparkSession

from doublebill.analytics import audits, estimates
from doublebill.queries import shared_sql as sql
from doublebill.sources.scratch import materialize
from doublebill.sources.tables import read_table


def user_pair_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pair rows generated per user, to identify users who cause data skew."""
    return audits.compute_pair_fanout(read_table(spark, data_dir, "ratings"))


USER_PAIR_FANOUT_SQL = f"""
WITH {sql.ALL_RATINGS_CTE}
SELECT user_id, n_ratings, n_movies, coalesce(n, 0) AS n_pair_rows,
       coalesce(n, 0) / sum(n) OVER () AS pair_share
FROM (SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
      FROM entries GROUP BY 1)
LEFT JOIN (SELECT user_id, count(*) AS n FROM {sql.pair_rows_subquery()} GROUP BY 1) USING (user_id)
"""


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rater counts and rating statistics per movie, even if unrated or uncatalogued."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return audits.build_movie_profiles(ratings, movies)


MOVIE_RATING_PROFILE_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}
SELECT movie_id, count(movies.movie_id) > 0 AS in_catalogue, count(rating) AS n_raters,
       count(*) FILTER (n_movies = 1) AS n_lone_raters, avg(rating) AS mean_rating,
       median(rating::DOUBLE) AS median_rating, stddev_pop(above_lowest) AS stddev_rating
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_movies,
             rating::BIGINT - min(rating) OVER (PARTITION BY movie_id) AS above_lowest
      FROM entries)
FULL JOIN movies USING (movie_id) GROUP BY 1
"""


def repeated_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ratings per user and movie, and measure their effect on the report."""
    return audits.find_duplicate_ratings(read_table(spark, data_dir, "ratings"))


REPEATED_RATING_AUDIT_SQL = f"""
WITH {sql.ALL_RATINGS_CTE}, repeats AS (
    SELECT user_id, movie_id, count(*) AS n_copies, count(DISTINCT rating) AS n_values,
           min(rating) AS lowest, max(rating) AS highest
    FROM entries GROUP BY 1, 2 HAVING count(*) > 1)
SELECT *,
       (n_copies - 1) * (SELECT count(DISTINCT e.movie_id) FROM entries e
                         WHERE e.user_id = r.user_id AND e.movie_id < r.movie_id)
           AS n_entries_added,
       (n_copies - 1) * (SELECT count(*) FROM entries e
                         WHERE e.user_id = r.user_id AND e.movie_id > r.movie_id)
           AS n_entries_skipped
FROM repeats r
"""


def id_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ only by padding, case or leading zeros and split histories and pairs."""
    return audits.find_id_variants(read_table(spark, data_dir, "ratings"))


ID_SPELLING_AUDIT_SQL = """
WITH spellings AS (
    SELECT id_kind, raw_id,
           ltrim(translate(trim(raw_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz'), '0') AS plain_id,
           count(*) AS n_rows
    FROM (SELECT 'user' AS id_kind, user_id AS raw_id FROM ratings
          UNION ALL SELECT 'movie', movie_id FROM ratings)
    WHERE raw_id IS NOT NULL GROUP BY ALL)
SELECT *, first_value(raw_id) OVER (alike ORDER BY n_rows DESC, raw_id) AS main_id
FROM spellings WINDOW alike AS (PARTITION BY id_kind, plain_id) QUALIFY count(*) OVER alike > 1
"""


def merge_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with each user and movie id canonicalized to its most frequent variant."""
    ratings = read_table(spark, data_dir, "ratings")
    return audits.canonicalize_ids(
        ratings, materialize(audits.find_id_variants(ratings))
    )


MERGE_ID_SPELLINGS_SQL = f"""
WITH audit AS ({ID_SPELLING_AUDIT_SQL})
SELECT coalesce(u.main_id, user_id) AS user_id, coalesce(m.main_id, movie_id) AS movie_id,
       rating, rated_at
FROM ratings LEFT JOIN audit u ON u.id_kind = 'user' AND u.raw_id = user_id
             LEFT JOIN audit m ON m.id_kind = 'movie' AND m.raw_id = movie_id
"""


def approx_report_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the report in entries, lines and bytes."""
    return estimates.estimate_report_size(read_table(spark, data_dir, "ratings"))


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct movies co-rated with each movie."""
    return estimates.estimate_partner_counts(read_table(spark, data_dir, "ratings"))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: the movie pairs with the most raters."""
    return estimates.find_heavy_hitter_pairs(read_table(spark, data_dir, "ratings"))


APPROX_HEAVY_PAIRS_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}
SELECT * FROM (SELECT {sql.PAIR_ID_COLUMNS}, count(*) AS est_raters FROM {sql.PAIR_SELF_JOIN} GROUP BY ALL)
QUALIFY est_raters >= greatest(10, sum(est_raters) OVER () / 100000)
"""


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of movies per user, raters per movie and raters per pair to show skew."""
    return estimates.compute_size_quantiles(read_table(spark, data_dir, "ratings"))


APPROX_SIZE_QUANTILES_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}, sizes AS (
    SELECT 'user_movies' AS measure, count(*) AS size FROM entries GROUP BY user_id
    UNION ALL SELECT 'movie_raters', count(*) FROM entries GROUP BY movie_id
    UNION ALL SELECT 'pair_raters', count(*) FROM {sql.PAIR_SELF_JOIN} GROUP BY a.movie_id, b.movie_id)
SELECT measure, per_mille, sorted[(len(sorted) * per_mille + 999) // 1000] AS est_size,
       len(sorted) AS n_values, sorted[-1] AS max_size
FROM (SELECT measure, list(size ORDER BY size) AS sorted, unnest([500, 900, 990, 999]) AS per_mille
      FROM sizes GROUP BY measure)
"""
