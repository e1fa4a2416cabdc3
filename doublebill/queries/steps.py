"""Individual steps of the co-rating job, each run on a full table for debugging or benchmarking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from doublebill.functions.rendering import history_text, format_raters
from doublebill.operators import histories, lines, lists, pairs
from doublebill.operators.ratings import complete
from doublebill.plans import report
from doublebill.queries import shared_sql as sql
from doublebill.queries.inputs import prepare_log_folder
from doublebill.schemas import RATINGS_SCHEMA
from doublebill.sources import tables
from doublebill.sources.logs import read_logs
from doublebill.sources.scratch import create_scratch_folder
from doublebill.sources.tables import read_table, table_path


def _read_complete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(read_table(spark, data_dir, "ratings"))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_histories(spark, table_path(data_dir, "stored_histories"))


def _build_stored_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.collect_raters(pairs.pair_histories(_stored(spark, data_dir)))


def _read_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_lines = read_table(spark, data_dir, "rating_lines")
    return report.filter_accepted_lines(raw_lines, lines.malformed_lines(raw_lines))


def scan_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the log files along with its file name."""
    return read_logs(spark, prepare_log_folder(spark, data_dir))


SCAN_RATING_LINES_SQL = "SELECT file_name, line_text FROM rating_lines"


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed ratings from the log files that contain no malformed lines."""
    return lines.parse_ratings(_read_accepted_lines(spark, data_dir)).select(
        *RATINGS_SCHEMA.names
    )


INGEST_RATINGS_SQL = (
    f"WITH {sql.ACCEPTED_FILES_CTE} SELECT user_id, movie_id, rating FROM entries"
)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and return the lines of the accepted log files, failing on any malformed line."""
    validated = lines.require_well_formed(_read_accepted_lines(spark, data_dir))
    return validated.select("line_id", "file_name", "line_text")


VALIDATE_RATINGS_SQL = f"""
WITH {sql.ACCEPTED_FILES_CTE} SELECT line_id, file_name, line_text FROM entries
"""


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's history as text, along with its entry count."""
    return histories.user_histories(_read_complete_ratings(spark, data_dir)).select(
        "user_id",
        size("history").alias("n_entries"),
        history_text().alias("history_text"),
    )


USER_HISTORIES_SQL = f"""
WITH {sql.ALL_RATINGS_CTE}
SELECT user_id, count(*) AS n_entries, {sql.HISTORY_TEXT_EXPR} AS history_text FROM entries GROUP BY 1
"""


def save_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all histories as a nested table, then read them back as one row per entry."""
    path = f"{create_scratch_folder(spark)}/histories"
    tables.save_histories(
        histories.user_histories(_read_complete_ratings(spark, data_dir)), path
    )
    return histories.explode_histories(tables.load_histories(spark, path))


_SORTED_ENTRIES_SELECT = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS entry_no,
       movie_id, rating
FROM entries
"""
SAVE_HISTORIES_SQL = f"WITH {sql.ALL_RATINGS_CTE} {_SORTED_ENTRIES_SELECT}"


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the stored histories in their stored order."""
    return histories.explode_histories(
        histories.clean_histories(_stored(spark, data_dir))
    )


LOAD_HISTORIES_SQL = f"""
WITH {sql.STORED_HISTORIES_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY stored_no) AS entry_no,
       movie_id, rating
FROM stored
"""


def sort_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the stored histories, sorted by movie within each history."""
    return histories.explode_histories(
        histories.sort_histories(_stored(spark, data_dir))
    )


SORT_HISTORIES_SQL = f"WITH {sql.STORED_ENTRIES_CTE} {_SORTED_ENTRIES_SELECT}"


def skip_repeated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored entries that can be the first movie of a pair.

    Each sorted history is deduplicated by movie, and its last movie is excluded.
    """
    sorted_df = histories.sort_histories(_stored(spark, data_dir))
    return sorted_df.select(
        "user_id", inline(histories.first_movie_candidates(col("history")))
    )


SKIP_REPEATED_MOVIES_SQL = f"""
WITH {sql.STORED_HISTORIES_CTE}
SELECT * FROM (SELECT user_id, movie_id, max(rating) AS rating FROM stored GROUP BY ALL)
QUALIFY movie_id < max(movie_id) OVER (PARTITION BY user_id)
"""


def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the pair rows for the stored histories."""
    return pairs.pair_histories(_stored(spark, data_dir))


PAIR_RATINGS_SQL = (
    f"WITH {sql.STORED_ENTRIES_CTE} SELECT * FROM {sql.pair_rows_subquery()}"
)


def collect_pair_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the rater list for each pair in the stored histories."""
    return lists.summarize_lists(_build_stored_rater_lists(spark, data_dir))


COLLECT_PAIR_RATERS_SQL = (
    f"WITH {sql.STORED_ENTRIES_CTE} SELECT * FROM {sql.rater_lists_subquery()}"
)


def order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rater lists for the stored histories, sorted in report order."""
    return lists.order_pairs(
        _build_stored_rater_lists(spark, data_dir).withColumn("raters", format_raters())
    )


ORDER_PAIRS_SQL = f"""
WITH {sql.STORED_ENTRIES_CTE}
SELECT movie_id_1, movie_id_2, raters FROM {sql.rater_lists_subquery()} ORDER BY 1 DESC, 2 DESC
"""


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines for the stored histories, unsorted."""
    return lists.format_pairs(_build_stored_rater_lists(spark, data_dir))


FORMAT_PAIRS_SQL = (
    f"WITH {sql.STORED_ENTRIES_CTE} SELECT report_line FROM {sql.REPORT_SUBQUERY}"
)


def format_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each stored history and format it as text."""
    return histories.format_histories(
        histories.sort_histories(_stored(spark, data_dir))
    )


FORMAT_HISTORIES_SQL = f"""
WITH {sql.STORED_HISTORIES_CTE}
SELECT user_id, coalesce({sql.HISTORY_TEXT_EXPR}, '') AS history_text
FROM stored_histories LEFT JOIN stored USING (user_id) GROUP BY 1
"""


def write_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the typed ratings as text files and read it back in order."""
    output = f"{create_scratch_folder(spark)}/report"
    report.report_ratings(_read_complete_ratings(spark, data_dir), output)
    return report.read_report(spark, output)


WRITE_PAIR_REPORT_SQL = (
    f"WITH {sql.ALL_RATINGS_CTE} SELECT * FROM {sql.REPORT_SUBQUERY}"
)


def overwrite_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier run's histories and report using the feed, and return the new report."""
    output = create_scratch_folder(spark)
    messages = complete(read_table(spark, data_dir, "rating_feed")).distinct()
    for histories_df in (_stored(spark, data_dir), histories.user_histories(messages)):
        tables.save_histories(histories_df, f"{output}/histories", "overwrite")
        report.report_from_histories(spark, f"{output}/histories", f"{output}/report")
    return report.read_report(spark, f"{output}/report")


OVERWRITE_OUTPUTS_SQL = f"""
WITH {sql.MESSAGES_CTE}, entries AS (SELECT * FROM messages) SELECT * FROM {sql.REPORT_SUBQUERY}
"""


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the common raters and their ratings for each movie pair in the typed ratings."""
    return lists.summarize_lists(
        lists.co_ratings(_read_complete_ratings(spark, data_dir))
    )


CO_RATINGS_SQL = (
    f"WITH {sql.ALL_RATINGS_CTE} SELECT * FROM {sql.rater_lists_subquery()}"
)
