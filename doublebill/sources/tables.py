"""Readers and writers for Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from doublebill import schemas
from doublebill.schemas import (
    DOUBLE,
    HISTORIES_SCHEMA,
    LONG,
    make_struct,
    require_columns,
)
from doublebill.sources.paths import require_safe_to_overwrite

# Read schema for each input table, stored in the data directory as <name>.parquet.
INPUT_TABLES = {
    "ratings": schemas.TIMESTAMPED_RATINGS_SCHEMA,
    "open_ratings": schemas.TIMESTAMPED_RATINGS_SCHEMA,
    "rating_lines": schemas.LOG_LINES_SCHEMA,
    "stored_histories": schemas.HISTORIES_SCHEMA,
    "rating_feed": schemas.FEED_SCHEMA,
    "rating_edits": schemas.EDITS_SCHEMA,
    "movies": schemas.MOVIES_SCHEMA,
    "orders": make_struct(o_orderkey=LONG, o_custkey=LONG),
    "lineitem": make_struct(l_orderkey=LONG, l_partkey=LONG, l_quantity=DOUBLE),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if folders:
        return spark.read.schema(schema).options(**options).parquet(*folders)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, as Snappy compresses all-digit ids poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_histories(
    histories: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write one row per user with an array of ``(movie_id, rating)`` structs."""
    require_columns(histories, HISTORIES_SCHEMA)
    if mode == "overwrite":
        require_safe_to_overwrite(histories.sparkSession, path)
    histories.select(*HISTORIES_SCHEMA.names).write.mode(mode).parquet(path)


def load_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read stored histories with their declared nested schema."""
    return spark.read.schema(HISTORIES_SCHEMA).parquet(path)
