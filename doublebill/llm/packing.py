"""Pack tokenised documents into training sequences of a fixed capacity."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from doublebill.llm.arrays import to_binary_array, lengths_to_offsets, positions_in_rows
from doublebill.llm.corpus import map_text_batches, select_texts
from doublebill.llm.encoding import TextEncoder
from doublebill.llm.packing_plan import Run, plan_sequences
from doublebill.operators.ranking import add_row_positions
from doublebill.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise into ``doc_id, piece, start, length, ids``, splitting documents above ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece with
    only the end token. Every row is encoded, even with a null or duplicate id. Empty input returns
    no rows. Other columns are ignored, whatever their names.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets)
        n_pieces = -(-token_counts // capacity)
        row_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = positions_in_rows(n_pieces)
        lengths = np.minimum(token_counts[row_index] - piece_index * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(select_texts(docs), split_batch, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` on rows of ``doc_id, piece, length``; neither has gaps.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver. The resulting
    plan assigns a slot to the n-th piece of each length, ordered by id. Other columns are
    materialized once and shuffled once. A length outside 1 to ``capacity`` raises ``ValueError``.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows = materialize(rows.withColumn("key", monotonically_increasing_id()))
    piece_lengths = rows.select("key", "row.doc_id", "row.piece", "row.length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_ranges(plan_sequences(histogram, capacity))
    )
    numbered = add_row_positions(piece_lengths, ["length"], ["doc_id", "piece", "key"])
    matched = numbered.join(broadcast(slots), "length").filter(
        "position BETWEEN low AND high"
    )
    assignments = matched.selectExpr(
        "key",
        "first_sequence + (position - low) DIV copies AS sequence_id",
        "first_offset + (position - low) % copies * length AS offset",
    )
    return rows.join(assignments.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def _build_slot_ranges(runs: Sequence[Run]) -> pa.Table:
    """Map each entry of each run to positions ``low`` to ``high`` among the pieces of its length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for count, content in runs:
        offset = 0
        for length, copies in content:
            low = assigned_counts[length]
            assigned_counts[length] += count * copies
            rows.append(
                (
                    length,
                    low,
                    assigned_counts[length] - 1,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += length * copies
        first_sequence += count
    column_names = ["length", "low", "high", "copies", "first_sequence", "first_offset"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return the pieces from ``split_into_pieces``, with their ``sequence_id`` and ``offset``."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, encoder, capacity), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``sequence_id, doc_ids, lengths, ids``, concatenating each sequence's pieces in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
