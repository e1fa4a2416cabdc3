"""Exact prefix filtering on shingle sets (Xiao et al., "Efficient similarity joins", 2008).

Pages built from the same template collide in many MinHash bands without being near duplicates.
Prefix filtering sorts every set in one global order, rarest shingle first. For two sets to meet the
similarity threshold, their first shared shingle must be followed by enough shingles in both.
Template shingles are the most frequent, so they sort last and generate no candidate pairs.

Similar documents are grouped into cells of bounded size. Each cell looks up the frequency of each
distinct shingle once, regardless of how many of its documents contain it, then sorts all its sets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, xxhash64

from doublebill.llm.arrays import lengths_to_offsets, positions_in_rows
from doublebill.llm.corpus import map_text_batches
from doublebill.llm.minhash import MinHash
from doublebill.operators.joins import lookup_join
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

_BATCH_BYTES = 1 << 20
_SHINGLE_SETS_SCHEMA = "doc_id long, component long, cell long, shingles array<long>"
_PREFIXES_SCHEMA = "bucket long, doc_id long, component long, n long, reach long"


def build_rare_shingle_buckets(corpus: DataFrame, method: MinHash) -> DataFrame:
    """Return candidate buckets as ``bucket, doc_id, may_be_smaller``.

    ``corpus`` must include each document's ``component`` and ``cell``. Any two documents from
    different components that meet the similarity threshold share a bucket in which the one with
    the smaller or equal-sized shingle set has ``may_be_smaller`` set.
    """

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(method.hashed_sets(batch["text"]))
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).view(np.int64)
        id_columns = batch.select(["doc_id", "component", "cell"])
        return id_columns.append_column(
            "shingles", pa.ListArray.from_arrays(offsets, hashes)
        )

    def select_prefixes(sets: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _select_prefix_shingles(sets, frequencies, method.percent)

    n_partitions = get_shuffle_partitions(corpus.sparkSession)
    sets = materialize(
        map_text_batches(corpus, shingle_batch, _SHINGLE_SETS_SCHEMA, _BATCH_BYTES)
    )
    sets_by_cell = sets.repartition(n_partitions, "cell").groupBy("cell")
    cell_counts = materialize(
        sets_by_cell.applyInArrow(_count_shingles, "cell long, bucket long, n long")
    )
    # Drop shingles unique to one document: they would sort first and can never produce a match.
    shared_shingles = (
        cell_counts.groupBy("bucket")
        .agg(F.sum("n").alias("frequency"))
        .filter("frequency > 1")
    )
    frequencies_by_cell = (
        lookup_join(cell_counts.drop("n"), shared_shingles, ["bucket"])
        .repartition(n_partitions, "cell")
        .groupBy("cell")
    )
    members = materialize(
        sets_by_cell.cogroup(frequencies_by_cell).applyInArrow(
            select_prefixes, _PREFIXES_SCHEMA
        ),
        sets,
    )

    buckets = members.groupBy("bucket").agg(
        struct("bucket", F.min("n").alias("least"), F.max("reach").alias("most")).alias(
            "bounds"
        ),
        bit_xor(xxhash64("doc_id")).alias("company"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    # Deduplicate buckets with identical members. The first has the largest reach and covers the rest.
    distinct_buckets = (
        buckets.filter("is_open").groupBy("company").agg(F.min("bounds").alias("first"))
    )
    members_with_bounds = lookup_join(
        members, distinct_buckets.select("first.*"), ["bucket"]
    )
    candidates = members_with_bounds.filter("least <= reach AND n <= most")
    return materialize(
        candidates.selectExpr("bucket", "doc_id", "n <= reach AS may_be_smaller")
    )


def _count_shingles(sets: pa.Table) -> pa.Table:
    shingles, counts = pc.value_counts(pc.list_flatten(sets["shingles"])).flatten()
    cell = pa.repeat(sets["cell"][0], len(shingles))
    return pa.table({"cell": cell, "bucket": shingles, "n": counts})


def _select_prefix_shingles(
    sets: pa.Table, frequencies: pa.Table, percent: int
) -> pa.Table:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set.

    ``n`` is the set size. ``reach`` is the size of the largest set it can match when that shingle
    is the first they share.
    """
    sorted_shingles = frequencies.sort_by(
        [("frequency", "ascending"), ("bucket", "ascending")]
    )["bucket"]
    ranks = pc.index_in(
        pc.list_flatten(sets["shingles"]), value_set=sorted_shingles.combine_chunks()
    )
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(sets)), sizes)[ranks.is_valid().to_numpy()]
    ranks = np.sort(row_indices << 32 | ranks.drop_null().to_numpy()) & 0xFFFFFFFF

    n_shared = np.bincount(row_indices, minlength=len(sets))
    n = sizes[row_indices]
    max_overlap = n_shared[row_indices] - positions_in_rows(n_shared)
    reach = max_overlap * (100 + percent) // percent - n
    in_prefix = 100 * max_overlap >= percent * n
    id_columns = sets.select(["doc_id", "component"]).take(row_indices[in_prefix])
    columns = [
        sorted_shingles.take(ranks[in_prefix]),
        *id_columns.columns,
        n[in_prefix],
        reach[in_prefix],
    ]
    return pa.table(columns, ["bucket", *id_columns.column_names, "n", "reach"])
