"""SparkSession creation and configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SPARK_CONF = {
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A megabyte of histories or tiles expands to millions of pairs, too many for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # These two settings let micro-batches and loop iterations reuse compiled codegen classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Halves list aggregation time: Spark would otherwise re-sort the already sorted rows twice.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and memory come from ``spark-submit`` or ``settings``."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("doublebill").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot, or must not, coalesce.

    Unless set explicitly, it follows the default parallelism, as Spark's default of 200 suits
    neither a single machine nor a large cluster. On a cluster, 200 remains the minimum because
    executors may not have started yet.
    """
    sc = spark.sparkContext
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        return num_partitions
    return (
        sc.defaultParallelism
        if is_local(spark)
        else max(num_partitions, sc.defaultParallelism)
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless explicitly configured.

    By default, Spark keeps shuffle files until the driver happens to run garbage collection.
    """
    is_configured = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None
    with overriding(spark, {} if is_configured else {_SHUFFLE_CLEANUP_KEY: "true"}):
        yield


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the ``PYTHONPATH`` of local workers. On a cluster, use ``--py-files``."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*python_paths, root]))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
