"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

# Rows per side of a tile, so a task processes about 65,000 row combinations of one key at a time.
TILE_SIDE = 256


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts ``lookup`` if its measured size is small, and otherwise splits the skewed
    partitions of ``df``. It only splits shuffles used by the join alone, not ones shared with an
    aggregation on the same key; adding the key's hash to the join keys keeps the shuffles separate.
    """
    key_hash = F.hash(*on)
    hashed_df, hashed_lookup = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, ["_key_hash", *on], how).drop("_key_hash")


def with_group_size(
    df: DataFrame, key: str, size_col: str, at_least: int = 1
) -> DataFrame:
    """Add the row count per ``key`` as ``size_col``, dropping groups smaller than ``at_least``."""
    sizes = (
        df.groupBy(key)
        .agg(count("*").alias(size_col))
        .filter(col(size_col) >= at_least)
    )
    return lookup_join(df, sizes, [key])


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_copies: str | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread their output across tasks.

    On each side, the rows of a skewed key are hashed into blocks of about ``TILE_SIDE`` rows. Each
    combination of a left and a right block is a tile with its own join key. Small keys form one
    tile and are not replicated. Both sides are read twice, so they should be materialized.

    If each right row represents several rows, ``right_copies`` names the column with that count.
    """
    grid = materialize(_build_skewed_key_grid(left, right, on, right_copies))
    tile_keys = [*on, "_left_block", "_right_block"]
    # Fix the partition count: adaptive execution would size tasks by their input, not their output.
    num_partitions = max(min_tasks, get_shuffle_partitions(left.sparkSession))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(f"{name}s", lit(1)) for name in (salt_col, replica_col)
        )
        salted = df.join(grid, list(on), "left").select(
            *df.columns,
            pmod(F.hash(*df.columns), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
        )
        return salted.repartition(num_partitions, *tile_keys)

    left_tiles = salt_and_replicate(left, "_left_block", "_right_block")
    right_tiles = salt_and_replicate(right, "_right_block", "_left_block")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_left_block", "_right_block"
    )


def _build_skewed_key_grid(
    left: DataFrame, right: DataFrame, on: Sequence[str], right_copies: str | None
) -> DataFrame:
    block_cols = "_left_blocks", "_right_blocks"
    left_rows = left.select(*on, lit(1), lit(0)).toDF(*on, *block_cols)
    all_rows = left_rows.union(right.select(*on, lit(0), right_copies or lit(1)))
    block_counts = (
        ceil(F.sum(name) / TILE_SIDE).cast("int").alias(name) for name in block_cols
    )
    return (
        all_rows.groupBy(*on)
        .agg(*block_counts)
        .filter((least(*block_cols) > 0) & (greatest(*block_cols) > 1))
    )
