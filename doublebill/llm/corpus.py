"""Document table helpers for deduplicating by id, filtering by id and batching text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from doublebill.session import add_library_to_worker_path
from doublebill.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

# Target amount of text per batch. A single text longer than this is never split.
BATCH_BYTES = 4 << 20
# Broadcast up to this many ids (16 MB); use a shuffle join above that.
BROADCAST_IDS = 2_000_000
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    add_library_to_worker_path(docs.sparkSession)
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": sanitized_text(),
        **extra_columns,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest text is
    kept. Ties are broken by the greatest row as JSON, so the choice is deterministic across task
    retries. Only rows with duplicate ids are shuffled.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs_with_id.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs_with_id
    duplicate_rows = only(docs_with_id, duplicate_ids).select(
        "doc_id", sanitized_text(), struct("*")
    )
    max_row = max_by("row", struct("text", to_json("row")))
    deduplicated = (
        duplicate_rows.toDF("doc_id", "text", "row").groupBy("doc_id").agg(max_row)
    )
    return exclude_ids(docs_with_id, duplicate_ids).union(
        deduplicated.toDF("doc_id", "row").select("row.*")
    )


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids`` (left semi join)."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids`` (left anti join)."""
    return _join_ids(docs, ids, "left_anti")


def materialize_by_id(rows: DataFrame) -> DataFrame:
    """Materialize a narrow per-document table, hinting a broadcast join if it is small enough."""
    rows = materialize(rows)
    return rows.hint("broadcast" if rows.count() <= BROADCAST_IDS else "shuffle_hash")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = materialize_by_id(ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``rows`` that hold about ``batch_bytes`` of ``text``."""
    return rows.mapInArrow(
        lambda batches: map(func, rebatch(batches, batch_bytes)), schema
    )


def rebatch(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches, ending each at the row that reaches ``batch_bytes``."""
    buffered, remaining_bytes = [], batch_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start = consumed_bytes = 0
        while start < len(cumulative_bytes):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(cumulative_bytes),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], batch_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    # Workers are reused, so Arrow would otherwise retain this task's peak memory in later tasks.
    pa.default_memory_pool().release_unused()
