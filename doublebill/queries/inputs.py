"""Restore a data folder's archived logs and feed to their original input formats."""

from pyspark.sql import DataFrame, SparkSession

from doublebill.sources.logs import restore_logs
from doublebill.sources.scratch import create_scratch_folder
from doublebill.sources.tables import read_table
from doublebill.streaming.feed import replay_feed

REPLAY_BATCHES = 2


def prepare_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the text logs archived in ``rating_lines`` to a scratch folder; return its path."""
    log_dir = f"{create_scratch_folder(spark)}/logs"
    restore_logs(read_table(spark, data_dir, "rating_lines"), log_dir)
    return log_dir


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``rating_feed`` as a stream in arrival order."""
    archive = read_table(spark, data_dir, "rating_feed")
    return replay_feed(archive, f"{create_scratch_folder(spark)}/feed", REPLAY_BATCHES)
