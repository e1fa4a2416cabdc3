"""Skew-tolerant ranks and running totals that never require a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from doublebill.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    rows: DataFrame, partition_by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit (up to 1,000) before the shuffle, so each task shuffles at most
    ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def add_running_totals(
    rows: DataFrame, partition_by: Sequence[str], order: SortOrder, /, **amounts: Column
) -> DataFrame:
    """Add each amount's exclusive running sum, ``<name>_before``, and group sum, ``<name>_total``.

    ``order`` must be unique within each group. The table is range-partitioned by group and order,
    so a skewed group spans many partitions. Each partition is summed independently, then offset by
    the subtotals of the others.
    """
    partitioned = rows.repartitionByRange(*partition_by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*partition_by, "_range"]

    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(a).alias(f"_{n}") for n, a in amounts.items())
    )
    group_window = Window.partitionBy(*partition_by)
    offsets = {"_pieces": count("*").over(group_window)}
    totals = {}
    for name, amount in amounts.items():
        subtotal = col(f"_{name}")
        preceding_sum_col = f"_{name}_earlier"
        other_sum_col = f"_{name}_elsewhere"
        offsets[preceding_sum_col] = (
            F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal
        )
        offsets[other_sum_col] = F.sum(subtotal).over(group_window) - subtotal
        range_window = Window.partitionBy(*range_keys)
        running_sum = F.sum(amount).over(
            range_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )
        totals[f"{name}_before"] = (
            running_sum - amount + coalesce(preceding_sum_col, lit(0))
        )
        totals[f"{name}_total"] = F.sum(amount).over(range_window) + coalesce(
            other_sum_col, lit(0)
        )

    # Only a partition's first and last groups can cross its boundaries, so the broadcast has at
    # most two rows per partition.
    boundary_offsets = broadcast(subtotals.withColumns(offsets).filter("_pieces > 1"))
    return (
        partitioned.join(boundary_offsets, range_keys, "left")
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def add_row_positions(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: SortOrder,
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` per group and, optionally, a group size column named ``size``."""
    with_counts = add_running_totals(rows, partition_by, order, rows=lit(1))
    size_cols = [col("rows_total").alias(size)] if size else []
    return with_counts.select(
        *rows.columns, col("rows_before").alias("position"), *size_cols
    )
