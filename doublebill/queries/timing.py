"""Time-based co-rating queries."""

from pyspark.sql import DataFrame, SparkSession

from doublebill.analytics import timing
from doublebill.plans.tables import backfill_pair_growth
from doublebill.queries import shared_sql as sql
from doublebill.sources.scratch import create_scratch_folder
from doublebill.sources.tables import read_table


def monthly_pair_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the table of new and cumulative raters per pair, partitioned by month."""
    return backfill_pair_growth(
        read_table(spark, data_dir, "ratings"), create_scratch_folder(spark)
    )


MONTHLY_PAIR_GROWTH_SQL = f"""
WITH {sql.RATING_TIMES_CTE}, joined AS (
    SELECT {sql.PAIR_ID_COLUMNS},
           date_trunc('month', make_timestamp(greatest(a.first_us, b.first_us)))::DATE
               AS month_start,
           count(*) AS n_new
    FROM {sql.PAIR_SELF_JOIN} GROUP BY ALL)
SELECT *, (sum(n_new) OVER (PARTITION BY movie_id_1, movie_id_2 ORDER BY month_start))::BIGINT
              AS n_total
FROM joined
"""


def pairs_rated_within_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs rated by the same user within a week, counting how often each movie came first."""
    return timing.find_pairs_rated_within(read_table(spark, data_dir, "ratings"))


PAIRS_RATED_WITHIN_WEEK_SQL = f"""
WITH {sql.RATING_TIMES_CTE}
SELECT {sql.PAIR_ID_COLUMNS}, count(*) AS n_raters,
       count(*) FILTER (a.first_us < b.first_us) AS n_first_1,
       count(*) FILTER (a.first_us > b.first_us) AS n_first_2,
       avg(abs(a.first_us - b.first_us)) / 1e6 AS mean_gap_seconds
FROM {sql.PAIR_SELF_JOIN} WHERE abs(a.first_us - b.first_us) <= 604800 * 1e6 GROUP BY 1, 2
"""


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities from each movie to the next movie a user rates."""
    return timing.compute_transition_probabilities(
        read_table(spark, data_dir, "ratings")
    )


NEXT_MOVIE_TRANSITIONS_SQL = f"""
WITH {sql.RATING_TIMES_CTE}, moves AS (
    SELECT movie_id,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY first_us, movie_id) AS next_movie_id
    FROM entries)
SELECT movie_id, next_movie_id, count(*) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS probability
FROM moves WHERE next_movie_id IS NOT NULL GROUP BY 1, 2
"""


def recency_weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs by their co-ratings, using exponential decay with a one-year half-life."""
    return timing.compute_recency_scores(read_table(spark, data_dir, "ratings"))


RECENCY_WEIGHTED_PAIRS_SQL = f"""
WITH {sql.RATING_TIMES_CTE}, aged AS (
    SELECT {sql.PAIR_ID_COLUMNS}, greatest(a.last_at, b.last_at) AS later,
           ((SELECT epoch_us(max(last_at)) FROM entries) - epoch_us(later)) / 86400e6 AS age_days
    FROM {sql.PAIR_SELF_JOIN})
SELECT movie_id_1, movie_id_2, count(*) AS n_raters, sum(pow(0.5, age_days / 365)) AS score,
       max(later) AS last_rated_at
FROM aged GROUP BY 1, 2 HAVING count(*) >= 2
"""
