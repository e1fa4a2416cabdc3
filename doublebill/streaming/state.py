"""Streaming state helpers built on Spark's native stateful operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    sort_array,
    struct,
    transform,
)

IS_NEW = "is_new"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id``, no matter how late a duplicate arrives."""
    return messages.dropDuplicates(["feed_id"])


def accumulate_lists(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """For each key updated in a micro-batch, emit all its rows so far as sorted ``entries``.

    ``fields`` must include ``IS_NEW``, which flags the entries added in the current batch. Results
    derived from new entries are produced exactly once, so a downstream aggregation can sum them.
    """
    # In a streaming query this is the batch timestamp, which stays the same if the batch is rerun.
    batch_timestamp = current_timestamp()
    state_entry = struct(*(name for name in fields if name != IS_NEW), "_batch")
    lists = df.withColumn("_batch", batch_timestamp).groupBy(*keys)
    lists = lists.agg(collect_list(state_entry).alias("entries")).withColumn(
        "_batch", batch_timestamp
    )

    def add_is_new_flag(entry: Column) -> Column:
        is_new = entry["_batch"] == col("_batch")
        return struct(
            *(
                (is_new if name == IS_NEW else entry[name]).alias(name)
                for name in fields
            )
        )

    return lists.select(
        *keys, sort_array(transform("entries", add_is_new_flag)).alias("entries")
    )
