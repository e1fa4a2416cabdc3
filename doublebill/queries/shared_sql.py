"""Common table expressions shared by the queries' reference DuckDB statements.

They use plain self-joins and window functions, favouring easy verification over scalability.
"""

_IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"

# Alternative views of the ratings table; each defines the `entries` CTE.
ALL_RATINGS_CTE = f"entries AS (SELECT * FROM ratings WHERE {_IS_COMPLETE})"

HIGHEST_RATINGS_CTE = f"""entries AS (
    SELECT user_id, movie_id, max(rating) AS rating FROM ratings WHERE {_IS_COMPLETE} GROUP BY ALL)"""

LATEST_RATINGS_CTE = f"""entries AS (
    SELECT * FROM ratings WHERE {_IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

RATING_TIMES_CTE = f"""entries AS (
    SELECT user_id, movie_id, epoch_us(min(rated_at)) AS first_us, max(rated_at) AS last_at
    FROM ratings WHERE {_IS_COMPLETE} AND rated_at IS NOT NULL GROUP BY ALL)"""

# Here `entries` is the training set and `test` is the holdout set.
TRAIN_TEST_SPLIT_CTE = """kept AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND rating BETWEEN 1 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
test AS (
    SELECT user_id, movie_id, rating FROM kept WINDOW own AS (PARTITION BY user_id)
    QUALIFY count(*) OVER own >= 5
        AND row_number() OVER (own ORDER BY rated_at DESC, movie_id DESC) = 1),
entries AS (SELECT * FROM kept ANTI JOIN test USING (user_id, movie_id)),
means AS (SELECT user_id, avg(rating) AS mean FROM entries GROUP BY 1)"""

# CTEs over the other input tables.
PARSED_LINES_CTE = """parsed AS (
    SELECT line_id, file_name, line_text, fields, fields[1] AS user_id, fields[2] AS movie_id,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
                THEN try_cast(fields[3] AS INTEGER) END AS rating
    FROM (SELECT *, string_split(line_text, '::') AS fields FROM rating_lines))"""

ACCEPTED_FILES_CTE = f"""{PARSED_LINES_CTE}, entries AS (
    SELECT * FROM parsed
    WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE rating IS NULL))"""

STORED_HISTORIES_CTE = f"""stored AS (
    SELECT * FROM (
        SELECT user_id, entry.movie_id, entry.rating, stored_no
        FROM (SELECT user_id, unnest(history) AS entry, generate_subscripts(history, 1) AS stored_no
              FROM stored_histories))
    WHERE {_IS_COMPLETE})"""

STORED_ENTRIES_CTE = f"{STORED_HISTORIES_CTE}, entries AS (SELECT * FROM stored)"

MESSAGES_CTE = f"messages AS (SELECT DISTINCT * FROM rating_feed WHERE {_IS_COMPLETE})"

# SQL fragments that build on `entries`.
PAIR_SELF_JOIN = (
    "entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id < b.movie_id"
)

PAIR_ID_COLUMNS = "a.movie_id AS movie_id_1, b.movie_id AS movie_id_2"

RATERS_TEXT_EXPR = """'[' || string_agg('(' || user_id || ',' || rating_1 || ',' || rating_2 || ')', ','
                         ORDER BY user_id, rating_2) || ']'"""

HISTORY_TEXT_EXPR = (
    "string_agg(' ' || movie_id || ',' || rating, '' ORDER BY movie_id, rating)"
)

OVERLAPS_CTE = """audiences AS (SELECT movie_id, count(*) AS audience FROM entries GROUP BY ALL),
shared AS (
    SELECT c.*, x.audience, y.audience AS other_audience,
           n_raters / (x.audience + y.audience - n_raters) AS similarity
    FROM (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_raters
          FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
          GROUP BY ALL) c
    JOIN audiences x ON x.movie_id = c.movie_id JOIN audiences y ON y.movie_id = c.other_id)"""

NEIGHBOURS_CTE = f"""{OVERLAPS_CTE}, neighbours AS (
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS place,
           other_id AS neighbour_id, n_raters, similarity
    FROM shared WHERE n_raters >= 2 QUALIFY place <= 10)"""


def pair_rows_subquery(table_name: str = "entries") -> str:
    """Return a subquery that self-joins ``table_name`` on user to generate movie pair rows.

    Only the first movie of each pair is deduplicated, keeping the user's highest rating.
    """
    return f"""(
        SELECT {PAIR_ID_COLUMNS}, a.user_id, a.rating AS rating_1, b.rating AS rating_2
        FROM (SELECT user_id, movie_id, max(rating) AS rating FROM {table_name} GROUP BY ALL) a
        JOIN {table_name} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)"""


def rater_lists_subquery(table_name: str = "entries") -> str:
    """Return a subquery that aggregates ``table_name`` into co-rating lists formatted as text."""
    return f"""(
        SELECT movie_id_1, movie_id_2, count(*) AS n_entries, {RATERS_TEXT_EXPR} AS raters
        FROM {pair_rows_subquery(table_name)} GROUP BY movie_id_1, movie_id_2)"""


REPORT_SUBQUERY = f"""(
    SELECT row_number() OVER (ORDER BY movie_id_1 DESC, movie_id_2 DESC) AS line_no,
           '(' || movie_id_1 || ',' || movie_id_2 || ')' || chr(9) || raters AS report_line
    FROM {rater_lists_subquery()})"""
