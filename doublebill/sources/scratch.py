"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

They are ordinary files on shared storage, so they outlive any executor. Each one lies in a fresh,
uniquely named folder, and those folders are the only things this library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doublebill.session import freeing_shuffles, is_local
from doublebill.sources.paths import resolve_path

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doublebill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing scope or application exits."""
    scope = _current_scope.get()
    folder = (
        f"{scope or _get_scratch_root(spark).rstrip('/')}/doublebill-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running streams."""
    folder = create_scratch_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, scratch_folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Like a checkpoint, this truncates the lineage. Unlike one, it gives the planner accurate size
    statistics, so a later join broadcasts the table only if it is below the broadcast threshold.

    In a loop, pass the previous iteration's table as ``superseding``. It is deleted if this module
    created it.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return _read_materialized(rows, folder, superseding)


def materialize_sequentially(
    spark: SparkSession,
    part_builders: Sequence[Callable[[], DataFrame]],
    superseding: DataFrame | None = None,
) -> DataFrame:
    """Like ``materialize``, but append the results of one or more ``part_builders`` to one table.

    Each part's scratch tables and shuffle files are cleaned up before the next part starts.
    """
    folder = create_scratch_folder(spark)
    for build_part in part_builders:
        with scratch_scope(spark), freeing_shuffles(spark):
            rows = build_part()
            rows.write.mode("append").parquet(folder)
    return _read_materialized(rows, folder, superseding)


def _read_materialized(
    rows: DataFrame, folder: str, superseding: DataFrame | None
) -> DataFrame:
    spark = rows.sparkSession
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _scratch_folder_by_df[materialized_df] = folder
    if superseding in _scratch_folder_by_df:
        _delete_scratch_folder(spark, _scratch_folder_by_df.pop(superseding))
    return materialized_df
