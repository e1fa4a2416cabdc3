"""Interleave sources at target weights using Pfair scheduling.

Each source's documents are randomly ordered, concatenated and split into blocks of equal byte size.
The output stream has one slot per block, assigned by ``pfair``. When a source is exhausted, a new
*phase* begins with the remaining weights renormalized, so no document is dropped or repeated.
To get only the target weights, read phase 0 alone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    octet_length,
    rint,
    struct,
    when,
    xxhash64,
)

from doublebill.llm.corpus import deduplicate_by_id, materialize_by_id, sanitized_text
from doublebill.llm.pfair import SourceGroup, build_slot_table
from doublebill.operators.joins import lookup_join
from doublebill.operators.ranking import add_row_positions, add_running_totals
from doublebill.sources.scratch import materialize

# Weights are integer shares, up to this many per source.
MAX_SHARE = 1_000_000
# The block size defaults to the size of the longest text, capped at this value.
MAX_BLOCK_BYTES = 256 << 10


@dataclass(frozen=True)
class TemperatureMixture:
    """Weight each source by its byte count raised to ``exponent``. Null counts as one source."""

    exponent: float = 0.5

    def __post_init__(self) -> None:
        if self.exponent < 0:
            raise ValueError("The exponent must not be negative")

    def pool(self, df: DataFrame) -> DataFrame:
        """Add ``pool``, the non-null key that groups rows for scheduling."""
        return df.withColumn("pool", coalesce(concat(lit("+"), "source"), lit("")))

    def weigh(self, pools: DataFrame) -> DataFrame:
        """Add each pool's integer ``share``, computed from its ``n_bytes``."""
        relative_size = col("n_bytes") / pools.agg(F.max("n_bytes")).scalar()
        share = rint(MAX_SHARE * F.pow(relative_size, self.exponent)).cast("long")
        return pools.withColumn("share", greatest(share, lit(1)))


@dataclass(frozen=True)
class WeightedMixture:
    """Weight sources by explicit integer ``shares``, such as ``{"web": 7, "books": 3}``.

    Null and unlisted sources form a single pool with ``others`` shares in total.
    """

    shares: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        shares = [self.others, *self.shares.values()]
        if not any(shares) or not all(
            isinstance(n, int) and 0 <= n <= MAX_SHARE for n in shares
        ):
            raise ValueError(
                f"Shares must be whole numbers from 0 to {MAX_SHARE}, and not all 0"
            )

    def pool(self, df: DataFrame) -> DataFrame:
        """Add ``pool``, the non-null key that groups rows for scheduling."""
        pool_lookup = self._table(df).select("source", "pool")
        return df.join(broadcast(pool_lookup), "source", "left").fillna({"pool": ""})

    def weigh(self, pools: DataFrame) -> DataFrame:
        """Add each pool's configured ``share``, defaulting to ``others``."""
        share_lookup = self._table(pools).select("pool", "share")
        return pools.join(broadcast(share_lookup), "pool", "left").fillna(
            {"share": self.others}
        )

    def _table(self, df: DataFrame) -> DataFrame:
        columns = [
            list(self.shares),
            [f"+{name}" for name in self.shares],
            [*self.shares.values()],
        ]
        schema = pa.schema(
            {"source": pa.string(), "pool": pa.string(), "share": pa.int64()}
        )
        return df.sparkSession.createDataFrame(pa.table(columns, schema=schema))


def schedule_documents(
    docs: DataFrame,
    mixture: WeightedMixture | TemperatureMixture = TemperatureMixture(),
    block_bytes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a slot and a position in the interleaved stream.

    Returns ``doc_id, source, n_bytes, block, phase, weight, release, deadline, slot, position``.

    ``position`` is a gapless row number over the stream. A document's size is its UTF-8 byte length
    plus one, and it belongs to the block in which it starts. A document longer than ``block_bytes``
    may fill further blocks, whose slots do not appear in the output. After any slot, a source is
    less than one block from its target ``weight`` of the phase so far, although its last document
    may extend beyond that.

    ``slot`` is null only for sources with zero shares. Null texts are treated as empty. Rows with
    null or duplicate ids are still scheduled; tied rows are consecutive within their source.
    Other columns are ignored, regardless of their names. Empty input returns no rows.

    Texts are not shuffled. The driver collects one row per distinct (share, block count) pair.
    """
    if block_bytes is not None and block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    n_bytes = (octet_length(sanitized_text()).cast("long") + 1).alias("n_bytes")
    doc_sizes = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), n_bytes
    )
    doc_sizes = materialize(
        mixture.pool(doc_sizes).withColumn("lot", xxhash64("doc_id", lit(seed)))
    )
    block_bytes = block_bytes or min(
        doc_sizes.agg(F.max("n_bytes")).first()[0] or 1, MAX_BLOCK_BYTES
    )

    sort_keys = ["lot", "doc_id", "source", "n_bytes"]
    doc_offsets = add_running_totals(
        doc_sizes, ["pool"], sort_keys, bytes=col("n_bytes")
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("block", expr(f"bytes_before DIV {block_bytes}")),
        doc_sizes,
    )
    source_ranks = _rank_sources(doc_offsets, mixture)
    source_groups = (
        source_ranks.groupBy("share", "n_blocks")
        .agg(F.min("seat"), count("*"))
        .collect()
    )
    slots = build_slot_table(
        docs.sparkSession,
        [SourceGroup(*group[2:], *group[:2]) for group in source_groups],
    )

    with_ranks = lookup_join(
        doc_offsets, source_ranks.select("pool", "seat"), ["pool"], "left"
    )
    with_slots = materialize(
        lookup_join(with_ranks, slots, ["seat", "block"], "left"), doc_offsets
    )
    with_positions = add_row_positions(
        with_slots, [], [asc_nulls_last("slot"), "bytes_before", "pool"]
    )
    return with_positions.select(
        *(
            "doc_id",
            "source",
            "n_bytes",
            "block",
            "phase",
            "weight",
            "release",
            "deadline",
            "slot",
        ),
        when(isnotnull("slot"), col("position")).alias("position"),
    )


def _rank_sources(
    doc_offsets: DataFrame, mixture: WeightedMixture | TemperatureMixture
) -> DataFrame:
    """Rank pools by descending share, keeping those with equal share and block count adjacent.

    The result includes ``pool, share, n_blocks, seat``, where ``seat`` is the rank.
    """
    pools = doc_offsets.groupBy("pool").agg(
        F.sum("n_bytes").alias("n_bytes"), (F.max("block") + 1).alias("n_blocks")
    )
    weighted_pools = materialize(mixture.weigh(pools).filter("share > 0"))
    ranked_pools = add_row_positions(
        weighted_pools, [], [desc("share"), "n_blocks", "pool"]
    )
    return materialize(ranked_pools.withColumnRenamed("position", "seat"))


def mix_documents(
    docs: DataFrame,
    mixture: WeightedMixture | TemperatureMixture = TemperatureMixture(),
    block_bytes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_documents`` assigns a slot, with ``position`` added.

    Any existing ``position`` column is replaced. The output is not sorted by it, since that would
    shuffle all texts and tables do not preserve row order anyway. See ``deduplicate_by_id`` for
    how null and duplicate ids are handled.
    """
    docs = deduplicate_by_id(docs).drop("position")
    schedule = schedule_documents(docs, mixture, block_bytes, seed)
    positions = materialize_by_id(schedule.select("doc_id", "position").dropna())
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(positions, "doc_id").select("row.*", "position")
