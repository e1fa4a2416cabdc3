"""The rating feed source: messages in Parquet files, with at-least-once delivery."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from doublebill.functions.times import micros
from doublebill.operators.ratings import is_complete
from doublebill.schemas import FEED_SCHEMA
from doublebill.session import get_shuffle_partitions
from doublebill.sources.paths import resolve_path, matches

# Maximum delay between ``rated_at`` and ``received_at`` for a message to count as on time.
ALLOWED_DELAY = timedelta(hours=24)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the files that arrive in the directory ``path``, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_feed(archive: DataFrame, path: str, batches: int) -> DataFrame:
    """Copy archived messages to ``path`` and replay them as a stream in ``received_at`` order."""
    spark = archive.sparkSession
    num_partitions = max(batches, get_shuffle_partitions(spark))
    archive.repartitionByRange(num_partitions, "received_at", "feed_id").write.parquet(
        path
    )
    part_files = matches(spark, f"{path}/part-*")
    # The file source orders files by modification time, but parallel tasks finish in any order.
    for mtime_seconds, part_file in enumerate(part_files, start=1):
        fs, hadoop_path = resolve_path(spark, part_file)
        fs.setTimes(hadoop_path, mtime_seconds * 1000, -1)
    return read_feed(spark, path, math.ceil(len(part_files) / batches))


def is_on_time() -> Column:
    """Match messages with no nulls that arrived 0 to ``ALLOWED_DELAY`` after ``rated_at``."""
    delay = unix_micros("received_at") - unix_micros("rated_at")
    return is_complete() & delay.isNotNull() & delay.between(0, micros(ALLOWED_DELAY))
