"""Sequence packing that preserves the data mixture of a document stream.

Packing a whole corpus at once orders it by length. This module instead splits the stream into
windows with a fixed number of pieces and packs each window independently, using the same algorithm
(``packing_plan``).
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from doublebill.llm.arrays import lengths_to_offsets
from doublebill.llm.encoding import TextEncoder
from doublebill.llm.packing import SEQUENCE_CAPACITY, split_into_pieces
from doublebill.llm.packing_plan import plan_sequences
from doublebill.operators.joins import lookup_join
from doublebill.operators.ranking import add_row_positions, add_running_totals
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

PIECES_PER_WINDOW = 4096
# With more groups, a window would have too few pieces per group to fill packing configurations.
_N_LENGTH_GROUPS = 64


def pack_stream(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    window_pieces: int = PIECES_PER_WINDOW,
) -> DataFrame:
    """Pack the output of ``split_into_pieces`` into sequences, following ``position`` order.

    Adds ``sequence_id, offset, window`` to each piece. Sequence ids are consecutive, ordered by
    window and then by the stream position of each sequence's longest piece. The sequences of a
    window therefore cover exactly one contiguous range of the stream.

    Ties in ``position`` are broken by ``doc_id``. Rows with a null id or without an integer
    position sort last, and rows that share an id all use its minimum position. Texts are handled as
    in ``split_into_pieces``. Other columns are ignored, regardless of name. Empty input returns no
    rows.
    """
    if window_pieces < 1:
        raise ValueError("window_pieces must be positive")
    pieces = split_into_pieces(docs, encoder, capacity)
    keyed_pieces = materialize(pieces.withColumn("key", monotonically_increasing_id()))
    position = col("position") if "position" in docs.columns else lit(None)
    doc_order = docs.groupBy(col("doc_id").cast("long").alias("doc_id"))
    doc_order = doc_order.agg(
        F.min(position.cast("string").try_cast("long")).alias("order")
    )
    piece_lengths = lookup_join(
        keyed_pieces.select("key", "doc_id", "piece", "length"),
        doc_order,
        ["doc_id"],
        "left",
    )
    stream = add_row_positions(
        piece_lengths, [], [asc_nulls_last("order"), "doc_id", "piece", "length", "key"]
    )

    def pack_window(window: pa.Table) -> pa.Table:
        window = window.sort_by("position")
        assignments = _pack_window(window["length"].to_numpy(), capacity)
        column_names = ["key", "window", "sequence", "offset"]
        return pa.table([window["key"], window["window"], *assignments], column_names)

    windows = stream.withColumn("window", expr(f"position DIV {window_pieces}"))
    windows = windows.repartition(
        get_shuffle_partitions(docs.sparkSession), "window"
    ).groupBy("window")
    schema = "key long, window long, sequence long, offset long"
    assignments = materialize(windows.applyInArrow(pack_window, schema))

    sequence_counts = assignments.groupBy("window").agg(
        (F.max("sequence") + 1).alias("n")
    )
    assignments = assignments.join(
        add_running_totals(sequence_counts, [], ["window"], sequences=col("n")),
        "window",
    )
    assignments = assignments.selectExpr(
        "key", "sequences_before + sequence sequence_id", "offset", "window"
    )
    return keyed_pieces.join(assignments.hint("shuffle_hash"), "key").drop("key")


def _pack_window(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, given a window's lengths in stream order."""
    plan = [
        sorted(
            (length for length, copies in configuration for _ in range(copies)),
            reverse=True,
        )
        for count, configuration in plan_sequences(
            Counter(lengths.tolist()), capacity, _N_LENGTH_GROUPS
        )
        for _ in range(count)
    ]
    slot_lengths = np.concatenate(plan)
    slot_counts = np.array([len(sequence) for sequence in plan])
    # Assign the n-th piece of each length to the n-th planned slot of that length.
    piece_indices = np.empty_like(slot_lengths)
    piece_indices[np.argsort(slot_lengths, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    first_slots = lengths_to_offsets(slot_counts)[:-1]
    slot_offsets = lengths_to_offsets(slot_lengths)[:-1]
    sequences = np.empty_like(slot_lengths)
    offsets = np.empty_like(slot_lengths)
    sequences[piece_indices] = np.repeat(
        np.argsort(np.argsort(piece_indices[first_slots])), slot_counts
    )
    offsets[piece_indices] = slot_offsets - np.repeat(
        slot_offsets[first_slots], slot_counts
    )
    return sequences, offsets
