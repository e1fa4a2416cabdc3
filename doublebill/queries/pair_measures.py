"""Co-occurrence counts, similarity metrics and association rules for movie pairs and itemsets."""

from pyspark.sql import DataFrame, SparkSession

from doublebill.analytics import pair_measures
from doublebill.analytics.genres import genre_affinity
from doublebill.analytics.itemsets import find_frequent_itemsets
from doublebill.analytics.similar_movies import (
    find_jaccard_similar_pairs,
    find_cosine_similar_pairs,
)
from doublebill.queries import shared_sql as sql
from doublebill.sources.tables import read_table


def pair_support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and movies retained at each minimum support (number of common raters)."""
    return pair_measures.compute_support_distribution(
        read_table(spark, data_dir, "ratings")
    )


PAIR_SUPPORT_DISTRIBUTION_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}, {sql.OVERLAPS_CTE},
levels AS (SELECT n_raters, count(*) AS n_pairs FROM shared WHERE movie_id < other_id GROUP BY 1),
reached AS (SELECT DISTINCT movie_id, n_raters FROM shared)
SELECT *, (SELECT sum(n_pairs) FROM levels WHERE n_raters >= l.n_raters)::BIGINT AS n_pairs_kept,
       (SELECT count(DISTINCT movie_id) FROM reached WHERE n_raters >= l.n_raters) AS n_movies_kept
FROM levels l
"""


def top_pairs_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently co-rated pairs, with titles and mean ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return pair_measures.find_top_pairs(ratings, movies)


TOP_PAIRS_WITH_TITLES_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}, chart AS (
    SELECT *, row_number() OVER (ORDER BY n_raters DESC, movie_id_1, movie_id_2) AS place
    FROM (SELECT {sql.PAIR_ID_COLUMNS}, count(*) AS n_raters, avg(a.rating) AS mean_rating_1,
                 avg(b.rating) AS mean_rating_2
          FROM {sql.PAIR_SELF_JOIN} GROUP BY ALL)
    QUALIFY place <= 100)
SELECT place, movie_id_1, movie_id_2, x.title AS title_1, y.title AS title_2, n_raters,
       mean_rating_1, mean_rating_2
FROM chart LEFT JOIN movies x ON x.movie_id = movie_id_1
           LEFT JOIN movies y ON y.movie_id = movie_id_2
"""


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-rating counts and the mean absolute rating difference for each genre pair."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return genre_affinity(ratings, movies)


GENRE_PAIR_AFFINITY_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE},
labels AS (SELECT movie_id, unnest(list_distinct(genres)) AS genre FROM movies),
co_ratings AS (
    SELECT DISTINCT a.user_id, {sql.PAIR_ID_COLUMNS}, abs(a.rating::BIGINT - b.rating) AS gap,
           least(x.genre, y.genre) AS genre_1, greatest(x.genre, y.genre) AS genre_2
    FROM {sql.PAIR_SELF_JOIN}
    JOIN labels x ON x.movie_id = a.movie_id JOIN labels y ON y.movie_id = b.movie_id)
SELECT genre_1, genre_2, count(*) AS n_co_ratings, count(DISTINCT user_id) AS n_users,
       avg(gap) AS mean_gap
FROM co_ratings GROUP BY ALL
"""


def pair_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preference counts and the mean rating difference among each pair's common raters."""
    return pair_measures.compute_pairwise_preferences(
        read_table(spark, data_dir, "ratings")
    )


PAIR_HEAD_TO_HEAD_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}
SELECT {sql.PAIR_ID_COLUMNS}, count(*) AS n_raters, count(*) FILTER (a.rating > b.rating) AS n_prefer_1,
       count(*) FILTER (a.rating < b.rating) AS n_prefer_2,
       count(*) FILTER (a.rating = b.rating) AS n_equal,
       avg(a.rating::BIGINT - b.rating) AS mean_difference
FROM {sql.PAIR_SELF_JOIN} GROUP BY 1, 2 HAVING count(*) >= 2
"""


def pair_rating_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine, Pearson and adjusted cosine similarity of each pair."""
    return pair_measures.compute_rating_similarities(
        read_table(spark, data_dir, "ratings")
    )


PAIR_RATING_SIMILARITY_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE},
means AS (SELECT user_id, sum(rating) AS total, count(*) AS n FROM entries GROUP BY 1),
terms AS (
    SELECT {sql.PAIR_ID_COLUMNS}, a.rating::DOUBLE AS x, b.rating::DOUBLE AS y,
           (a.rating * count(*) OVER pair - sum(a.rating) OVER pair)::DOUBLE AS px,
           (b.rating * count(*) OVER pair - sum(b.rating) OVER pair)::DOUBLE AS py,
           (a.rating * n - total) / n AS ux, (b.rating * n - total) / n AS uy
    FROM {sql.PAIR_SELF_JOIN} JOIN means ON means.user_id = a.user_id
    WINDOW pair AS (PARTITION BY a.movie_id, b.movie_id))
SELECT movie_id_1, movie_id_2, count(*) AS n_raters,
       sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS cosine,
       sum(px * py) / nullif(sqrt(sum(px * px) * sum(py * py)), 0) AS pearson,
       sum(ux * uy) / nullif(sqrt(sum(ux * ux) * sum(uy * uy)), 0) AS adjusted_cosine
FROM terms GROUP BY 1, 2 HAVING count(*) >= 3
"""


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules ("users who liked X also liked Y") with confidence and lift."""
    return pair_measures.mine_association_rules(read_table(spark, data_dir, "ratings"))


LIKED_TOGETHER_RULES_SQL = f"""
WITH entries AS (
    SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY 1, 2 HAVING max(rating) >= 8), {sql.OVERLAPS_CTE}
SELECT movie_id, other_id AS also_liked_id, n_raters AS n_both, n_raters / audience AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM entries) / other_audience AS lift
FROM shared WHERE n_raters >= 3 AND 10 * n_raters >= audience
"""


def surprising_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs co-rated significantly more often than their popularity predicts (G-test)."""
    return pair_measures.find_significant_pairs(read_table(spark, data_dir, "ratings"))


SURPRISING_PAIRS_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE}, {sql.OVERLAPS_CTE}, totals AS (
    SELECT movie_id, other_id, n_raters AS k, audience AS a, other_audience AS b,
           (SELECT count(DISTINCT user_id) FROM entries) AS n
    FROM shared WHERE movie_id < other_id AND n_raters >= 3),
cells AS (
    SELECT *, unnest([k, a - k, b - k, n - a - b + k]) AS observed,
           unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM totals WHERE k * n > a * b)
SELECT movie_id AS movie_id_1, other_id AS movie_id_2, k AS n_raters, a * b / n AS expected_raters,
       2 * sum(observed * ln(observed / expected)) AS g_score
FROM cells WHERE observed > 0 GROUP BY ALL HAVING g_score >= 10.83
"""


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to four movies rated by the same users."""
    return find_frequent_itemsets(read_table(spark, data_dir, "ratings"))


FREQUENT_MOVIE_SETS_SQL = f"""
WITH {sql.HIGHEST_RATINGS_CTE},
needed AS (SELECT greatest(10, count(DISTINCT user_id) / 1000) FROM entries),
twos AS (
    SELECT a.user_id, a.movie_id AS m1, b.movie_id AS m2 FROM {sql.PAIR_SELF_JOIN}
    QUALIFY count(*) OVER (PARTITION BY m1, m2) >= (FROM needed)),
threes AS (
    SELECT s.*, t.m2 AS m3 FROM twos s JOIN twos t ON s.user_id = t.user_id AND s.m2 = t.m1
    QUALIFY count(*) OVER (PARTITION BY s.m1, s.m2, m3) >= (FROM needed)),
fours AS (
    SELECT s.*, t.m2 AS m4 FROM threes s JOIN twos t ON s.user_id = t.user_id AND s.m3 = t.m1)
SELECT set_size, m1 AS movie_id_1, m2 AS movie_id_2, m3 AS movie_id_3, m4 AS movie_id_4,
       count(*) AS n_users
FROM (SELECT 2 AS set_size, * FROM twos
      UNION ALL BY NAME SELECT 3 AS set_size, * FROM threes
      UNION ALL BY NAME SELECT 4 AS set_size, * FROM fours)
GROUP BY ALL HAVING count(*) >= (FROM needed)
"""


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose rater sets have a Jaccard similarity of at least 0.3; may miss a few."""
    return find_jaccard_similar_pairs(read_table(spark, data_dir, "ratings"))


def approx_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose full rating vectors have a high cosine similarity; may miss a few."""
    return find_cosine_similar_pairs(read_table(spark, data_dir, "ratings"))
