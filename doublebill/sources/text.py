"""Text readers and writers that preserve line order across part files."""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from doublebill.sources.paths import require_safe_to_overwrite
from doublebill.sources.scratch import materialize
from doublebill.sources.tables import read_folders

# Spark pads part numbers to five digits; beyond that, file name order differs from line order.
MAX_ORDERED_PARTS = 100_000
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Higher compression levels are much slower on all-digit ids and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}


def write_lines(
    lines: DataFrame, path: str, mode: str = "errorifexists", *, gzip: bool = False
) -> None:
    """Write a DataFrame with one string column as LF-terminated lines, one file per partition."""
    if mode == "overwrite":
        require_safe_to_overwrite(lines.sparkSession, path)
    writer = lines.write.mode(mode).options(
        maxRecordsPerFile=0, **(_GZIP_OPTIONS if gzip else {})
    )
    writer.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text directory as ``line_no, value``, numbering lines in file name order."""

    def scan(session: SparkSession) -> DataFrame:
        return session.read.text(path, lineSep="\n").select("value", "_metadata")

    return add_line_numbers(spark, scan).select("line_no", "value")


def add_line_numbers(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``_metadata`` column of a text scan with a 1-based ``line_no`` per group.

    The files are scanned twice, first to count the lines in each split. This avoids copying or
    sorting the lines.
    """
    split_key = ["_file", "_start"]
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    lines = scan(_with_fixed_splits(spark)).withColumns(position_cols).drop("_metadata")
    # A union inherits the session of its left side, so only the scan uses the cloned session.
    lines = read_folders(spark, lines.schema, []).union(lines)
    split_stats = lines.groupBy(*group_cols, *split_key).agg(
        count("*").alias("n"), F.max("_row").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy(*group_cols).orderBy(*split_key))
    offsets = materialize(
        split_stats.select(*split_key, (running_count - col("last")).alias("_shift"))
    )
    numbered = lines.join(offsets, split_key).withColumn(
        "line_no", col("_row") + col("_shift")
    )
    return numbered.drop(*position_cols, "_shift")


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that every scan gets the same splits, even if the cluster resizes."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave non-modifiable configs in a session; they have no effect there.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set(_MIN_PARTITIONS_KEY, min_partitions)
    return session
