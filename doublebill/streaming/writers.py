"""Exactly-once streaming sinks and a runner for streaming queries."""

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from doublebill.operators.grouping import Transform
from doublebill.schemas import FEED_SCHEMA, LONG, make_struct
from doublebill.session import overriding, get_shuffle_partitions
from doublebill.sources.paths import count_sequential_paths
from doublebill.sources.scratch import scratch_scope
from doublebill.sources.tables import read_folders
from doublebill.streaming.feed import is_on_time
from doublebill.streaming.state import deduplicate_messages

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Unless the session overrides these, keep state on disk and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects chained aggregations in update mode because they would double-count old rows. The
# check is safe to disable, as these jobs only pass on new entries (``state.accumulate_lists``).
_CORRECTNESS_CHECK_KEY = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
_QUERY_START_LOCK = threading.Lock()


def for_each_batch(
    df: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch's updated rows and id.

    A batch may be replayed after a restart.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_in_scratch_scope)
    return writer.option("checkpointLocation", f"{output}/_checkpoints/{name}")


@dataclass(frozen=True)
class LiveTable:
    """A Parquet table partitioned by ``batch``, holding the rows each micro-batch upserted.

    A row supersedes rows with the same ``key`` from earlier batches. Without a key, the table is
    append-only.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()

    def writer(
        self,
        df: DataFrame,
        output: str,
        transform: Transform = lambda batch_df: batch_df,
    ) -> DataStreamWriter:
        """Build a writer that saves each batch after ``transform``. No earlier batch is read."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_writer = (
                transform(batch_df).select(*self.schema.names).write.mode("overwrite")
            )
            batch_writer = batch_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            batch_writer.parquet(f"{output}/{self.name}/batch={batch_id}")

        return for_each_batch(df, output, self.name, write_batch)

    def changes(self, spark: SparkSession, output: str, since: int = 0) -> DataFrame:
        """Return the rows of committed batches from id ``since`` on, with a ``batch`` column."""
        table_dir = f"{output}/{self.name}"
        num_committed = count_sequential_paths(
            spark, lambda batch_id: f"{table_dir}/batch={batch_id}/_SUCCESS"
        )
        batch_dirs = [
            f"{table_dir}/batch={batch_id}" for batch_id in range(since, num_committed)
        ]
        schema = StructType([*self.schema, *make_struct(batch=LONG)])
        return read_folders(spark, schema, batch_dirs, basePath=table_dir)

    def read(
        self, spark: SparkSession, output: str, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current snapshot of the table.

        Grouping the result by ``together``, a subset of the key, needs no further shuffle.
        """
        df = self.changes(spark, output)
        if self.key:
            value_cols = (name for name in self.schema.names if name not in self.key)
            sorted_df = df.repartition(*(together or self.key)).sortWithinPartitions(
                *self.key
            )
            df = sorted_df.groupBy(*self.key).agg(
                *(max_by(name, "batch").alias(name) for name in value_cols)
            )
        return df.select(*self.schema.names)


UNTIMELY_MESSAGES = LiveTable("untimely", FEED_SCHEMA)


def quarantine_untimely_messages(feed: DataFrame, output: str) -> DataStreamWriter:
    """Write messages that fail ``is_on_time`` to ``UNTIMELY_MESSAGES``, deduplicated."""
    return UNTIMELY_MESSAGES.writer(
        deduplicate_messages(feed.filter(~is_on_time())), output
    )


def append_to_table(df: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Append a stream to the Parquet table ``name`` in ``output``."""
    return df.writeStream.format("parquet").options(
        path=f"{output}/{name}", checkpointLocation=f"{output}/_checkpoints/{name}"
    )


def run(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    trigger_interval: str | None = None,
) -> None:
    """Run the writers concurrently until caught up, or every ``trigger_interval`` until stopped.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        # A query copies the session conf on start; its first run fixes its shuffle partition count.
        with _QUERY_START_LOCK, overriding(spark, _get_streaming_conf(spark)):
            for writer in writers:
                active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _get_streaming_conf(spark: SparkSession) -> dict[str, str]:
    state_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in STATE_STORE_CONF.items()
    }
    num_partitions = str(get_shuffle_partitions(spark))
    return {
        **state_conf,
        _CORRECTNESS_CHECK_KEY: "false",
        "spark.sql.shuffle.partitions": num_partitions,
    }
