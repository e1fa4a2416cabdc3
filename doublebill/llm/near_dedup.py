"""Near-duplicate clustering with b-bit MinHash.

Documents that share a band are candidates. Their packed signatures estimate their similarity, and
full shingle sets verify it. Bucket sizes are not capped, and candidate pairs are never shuffled:

1. Candidates are grouped by the smallest id they share a band with, split into *cells* of bounded
   size, and verified there. This connects most of any duplicate cluster, however large, in linear
   work.
2. A bucket that still spans several components is searched exhaustively, tile by tile, but only for
   documents outside its largest component (*outliers*). Each plausible pair is verified in a cell.
3. Buckets with many outliers, typical of templated pages, are replaced by buckets keyed on their
   members' rarest shingles (``rare_shingles``), if those are cheaper to search.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from doublebill.llm.arrays import to_list_array
from doublebill.llm.corpus import (
    Batches,
    deduplicate_by_id,
    materialize_by_id,
    map_text_batches,
    only,
    select_texts,
    exclude_ids,
)
from doublebill.llm.minhash import ExactShingleSets, MinHash
from doublebill.llm.rare_shingles import build_rare_shingle_buckets
from doublebill.operators.graphs import connected_components
from doublebill.operators.joins import lookup_join
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

# Target cell size, in documents or bytes of text. Replicas from other cells can add as much again.
CELL_DOCS = 256
CELL_BYTES = 2 << 20
# Number of signatures on each side of a tile.
TILE_SIDE = 1024
# Up to this many outliers, an exhaustive search of a bucket is linear work.
FEW_STRAYS = 64
_SKETCH_BATCH_BYTES = 1 << 20


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null,
    empty and blank texts never match, not even each other; identical non-blank texts always match.
    Texts are never truncated. Null and duplicate ids are handled by ``deduplicate_by_id``. Other
    columns are ignored, whatever their names. Empty input returns no rows.
    """
    return _group_near_duplicates(deduplicate_by_id(docs), method)


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _group_near_duplicates(docs, method).filter("NOT kept"))


def _group_near_duplicates(docs: DataFrame, method: MinHash) -> DataFrame:
    corpus = select_texts(docs)
    sketches = materialize(_compute_sketches(corpus, method))
    members = materialize(_find_shared_buckets(sketches))
    candidates = _assign_cells(
        materialize(_build_candidates(members, sketches)), "first_cell", "second_cell"
    )
    candidate_texts = materialize(only(corpus, candidates))

    cells = explode(array_distinct(array("first_cell", "second_cell")))
    first_pass = candidates.withColumn("cell", cells).withColumn(
        "first_cell", col("doc_id")
    )
    candidates = _assign_home_cells(
        _merge_components(
            candidates, _verify_candidates(first_pass, candidate_texts, method)
        )
    )

    unresolved = _find_unresolved_members(members, candidates, candidate_texts, method)
    assignments = materialize(
        _screen_tiles(_assign_tiles(unresolved, candidates), method)
    )
    if not assignments.isEmpty():
        unions = _verify_candidates(
            assignments.join(candidates, "doc_id"), candidate_texts, method
        )
        candidates = _merge_components(candidates, unions)

    component = coalesce("component", "doc_id")
    return sketches.join(
        candidates.select("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _compute_sketches(corpus: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_counts, signatures, bands = method.sketch(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": shingle_counts,
                "signature": to_list_array(signatures),
                "bands": to_list_array(bands),
            }
        )

    schema = "doc_id long, n_bytes long, n_shingles long, signature array<long>, bands array<long>"
    return map_text_batches(corpus, sketch_batch, schema, _SKETCH_BATCH_BYTES)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, leader`` for the bands shared by more than one document."""
    entries = sketches.filter("n_shingles > 0").select(
        "doc_id", explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return lookup_join(
        entries, buckets.filter("n > 1").drop("n").hint("shuffle_hash"), ["bucket"]
    )


def _build_candidates(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each candidate's sketch, group key (``crowd``), cell ``load`` and initial ``component``."""
    group_keys = members.groupBy("doc_id").agg(F.min("leader").alias("crowd"))
    load = greatest(lit(1 / CELL_DOCS), col("n_bytes") / CELL_BYTES)
    with_sketches = group_keys.join(sketches.drop("bands"), "doc_id")
    return with_sketches.withColumns({"load": load, "component": col("doc_id")})


def _assign_cells(candidates: DataFrame, *cell_columns: str) -> DataFrame:
    """Split each ``crowd`` into cells by load, and hash each candidate to one cell per column.

    Two assignments differ only in a group with several cells, where they connect those cells.
    """
    cell_counts = candidates.groupBy("crowd").agg(ceil(F.sum("load")).alias("n_cells"))
    with_counts = lookup_join(
        candidates, materialize(cell_counts.filter("n_cells > 1")), ["crowd"], "left"
    )
    salts = {
        name: pmod(xxhash64("doc_id", lit(name)), "n_cells") for name in cell_columns
    }
    assigned = with_counts.withColumns(
        {name: xxhash64("crowd", salt) for name, salt in salts.items()}
    )
    return materialize(assigned.drop("n_cells"), superseding=candidates)


def _assign_home_cells(candidates: DataFrame) -> DataFrame:
    """Add a ``home`` cell. Large components get their own group, so that outliers span few cells."""
    loads = candidates.groupBy("component").agg(F.sum("load").alias("joint_load"))
    with_loads = lookup_join(
        candidates, materialize(loads.filter("joint_load > 1")), ["component"], "left"
    )
    group_key = when(isnull("joint_load"), col("crowd")).otherwise(
        xxhash64("component")
    )
    return _assign_cells(
        with_loads.withColumn("crowd", group_key).drop("joint_load"), "home"
    )


def _find_unresolved_members(
    members: DataFrame,
    candidates: DataFrame,
    candidate_texts: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Return the members of buckets that may still contain a match between two components."""
    band_members = _flag_outliers(
        members.withColumn("may_be_smaller", lit(True)), candidates
    )
    is_hot = col("n_strays") > FEW_STRAYS
    hot_members = band_members.filter(is_hot)
    if hot_members.isEmpty():
        return band_members
    doc_cells = candidates.select(
        "doc_id", "component", col("first_cell").alias("cell")
    )
    doc_cells = doc_cells.join(hot_members.select("doc_id").distinct(), "doc_id")
    hot_texts = candidate_texts.join(materialize_by_id(doc_cells), "doc_id")
    rare_members = _flag_outliers(
        build_rare_shingle_buckets(hot_texts, method), candidates
    )

    def estimate_cost(buckets: DataFrame) -> int:
        return buckets.agg(F.sum(col("n_strays") + FEW_STRAYS)).first()[0] or 0

    return band_members.filter(~is_hot).union(
        min(rare_members, hot_members, key=estimate_cost)
    )


def _flag_outliers(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, stray, n_strays, n_main``; every new match involves an outlier.

    Outliers (``stray``) are the members outside the bucket's largest component or, if there are
    fewer of them, the members that may be the smaller document of a pair.
    """
    labelled = members.join(candidates.select("doc_id", "component"), "doc_id")
    component_counts = labelled.groupBy("bucket", "component").agg(
        count("*").alias("n"), count_if("may_be_smaller").alias("n_smaller")
    )
    buckets = component_counts.groupBy("bucket").agg(
        max_by("component", "n").alias("main"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.sum("n_smaller").alias("n_smaller"),
    )
    buckets = buckets.withColumn("n_strays", least("n_outside", "n_smaller"))
    flagged = labelled.join(
        materialize(buckets.filter("n_strays > 0")), "bucket"
    ).selectExpr(
        "bucket",
        "doc_id",
        "if(n_smaller < n_outside, may_be_smaller, component != main) AS stray",
        "n_strays",
        "n_members - n_strays AS n_main",
    )
    return materialize(flagged)


def _assign_tiles(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate the members of unresolved buckets, one row for each ``tile`` they belong to.

    A large bucket is split into blocks by home cell, outlier blocks first. Each outlier block forms
    a tile with itself and with every later block.
    """
    is_outlier, block = col("stray"), col("block")
    outlier_blocks, main_blocks = (
        ceil(col(name) / TILE_SIDE) for name in ("n_strays", "n_main")
    )
    fits_one_tile = col("n_main") + col("n_strays") <= TILE_SIDE
    home_cell = col("home")
    own_block = when(fits_one_tile, 0).when(is_outlier, pmod(home_cell, outlier_blocks))
    n_tiles = (
        when(fits_one_tile, 1)
        .when(is_outlier, outlier_blocks + main_blocks)
        .otherwise(outlier_blocks)
    )
    rows = rows.join(candidates, "doc_id").select(
        "*",
        own_block.otherwise(outlier_blocks + pmod(home_cell, main_blocks)).alias(
            "block"
        ),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    return rows.withColumns(
        {
            "tile": struct("bucket", least(block, "other"), greatest(block, "other")),
            "left": is_outlier & (block <= col("other")),
            "right": block >= col("other"),
        }
    )


def _collect_sketches(rows: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Collect one list of sketches per ``key``, which identifies a cell or tile of bounded size."""
    member = struct(
        "component", "first_cell", "n_shingles", "signature", *extra_columns
    )
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return (
        partitioned.groupBy(key)
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _iter_groups(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each list built by ``_collect_sketches`` as a dict of columns."""
    members = pa.RecordBatch.from_struct_array(batch["members"].values)
    columns = {}
    for name, column in zip(members.column_names, members.columns):
        if name == "signature":
            columns[name] = column.flatten().to_numpy().reshape(len(column), -1)
        elif name == "text":
            columns[name] = column.cast(pa.binary())
        else:
            columns[name] = column.to_numpy(zero_copy_only=False)
    for start, stop in pairwise(batch["members"].offsets.to_pylist()):
        yield {name: column[start:stop] for name, column in columns.items()}


def _filter_unverified_pairs(
    group: dict, left: np.ndarray, right: np.ndarray, method: MinHash
) -> np.ndarray:
    """Return a mask of plausible pairs not yet connected or compared in their first cell."""
    pair_mask = method.plausible(group["signature"], group["n_shingles"], left, right)
    for labels in (group["component"], group["first_cell"]):
        pair_mask &= labels[left, None] != labels[right]
    return pair_mask


def _screen_tiles(tiles: DataFrame, method: MinHash) -> DataFrame:
    """Return ``cell, doc_id``: per pair of home cells, documents with a plausible match in the other."""

    def screen_batches(batches: Batches) -> Batches:
        for batch in batches:
            cells = defaultdict(set)
            for tile in _iter_groups(batch):
                for cell, doc_id in _iter_cell_assignments(tile, method):
                    cells[cell].add(doc_id)
            if cells:
                yield pa.record_batch(
                    {"cell": list(cells), "doc_ids": list(cells.values())}
                )

    tile_sketches = _collect_sketches(tiles, "tile", "doc_id", "home", "left", "right")
    cells = tile_sketches.mapInArrow(
        screen_batches, "cell long, doc_ids array<long>"
    ).groupBy("cell")
    cell_docs = cells.agg(
        array_distinct(flatten(collect_list("doc_ids"))).alias("doc_ids")
    )
    return cell_docs.select("cell", explode("doc_ids").alias("doc_id"))


def _iter_cell_assignments(tile: dict, method: MinHash) -> Iterator[tuple[int, int]]:
    left = np.flatnonzero(tile["left"])
    right = np.flatnonzero(tile["right"])
    rows, columns = np.nonzero(_filter_unverified_pairs(tile, left, right, method))
    if len(rows):
        home_cells, home_index = np.unique(tile["home"], return_inverse=True)
        has_partner = np.zeros((len(home_index), len(home_cells)), bool)
        left_docs, right_docs = left[rows], right[columns]
        has_partner[left_docs, home_index[right_docs]] = has_partner[
            right_docs, home_index[left_docs]
        ] = True
        doc_index, partner_home_index = np.nonzero(has_partner)
        # Home cell ids are hashes, so their sum is a symmetric key for the pair.
        cells = tile["home"][doc_index] + home_cells[partner_home_index]
        yield from zip(cells.tolist(), tile["doc_id"][doc_index].tolist())


def _verify_candidates(
    assignments: DataFrame, candidate_texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return ``node, root``: the components merged in each ``cell``, and each union's smallest id."""
    cells = _collect_sketches(
        assignments.join(candidate_texts, "doc_id"), "cell", "text"
    )
    multi_doc_cells = cells.filter(size("members") > 1)
    return multi_doc_cells.mapInArrow(
        partial(_emit_unions, method=method), "node long, root long"
    )


def _emit_unions(batches: Batches, method: MinHash) -> Batches:
    for batch in batches:
        edges = [
            edge
            for cell in _iter_groups(batch)
            for edge in _union_cell_components(cell, method)
        ]
        if edges:
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["node", "root"])


def _union_cell_components(cell: dict, method: MinHash) -> set[tuple[int, int]]:
    all_indices = np.arange(len(cell["component"]))
    pair_mask = _filter_unverified_pairs(cell, all_indices, all_indices, method)
    paired_indices = np.flatnonzero(pair_mask.any(axis=1))
    if not len(paired_indices):
        return set()
    shingle_sets = ExactShingleSets(
        cell["text"].take(paired_indices).to_pylist(), method
    )
    nodes = cell["component"][paired_indices]
    roots = nodes.copy()
    for first, partners in enumerate(
        np.triu(pair_mask[np.ix_(paired_indices, paired_indices)])
    ):
        for second in np.flatnonzero(partners & (roots != roots[first])).tolist():
            if roots[first] != roots[second] and shingle_sets.linked(first, second):
                low, high = sorted((roots[first], roots[second]))
                roots[roots == high] = low
    merged = {
        (node, root)
        for node, root in zip(nodes.tolist(), roots.tolist())
        if node != root
    }
    return merged | {(root, root) for _, root in merged}


def _merge_components(candidates: DataFrame, unions: DataFrame) -> DataFrame:
    """Relabel the candidates' components. Only overlapping unions need ``connected_components``."""
    unions = materialize(unions)
    roots = unions.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("most")
    )
    roots = materialize(roots)
    overlaps = roots.filter("least != most")
    if not overlaps.isEmpty():
        root_edges = (
            unions.join(overlaps, "node")
            .filter("root != least")
            .select("least", "root")
        )
        merged_roots = connected_components(
            root_edges.distinct().toDF("node_1", "node_2")
        )
        roots = lookup_join(
            roots, merged_roots.toDF("least", "joined"), ["least"], "left"
        )
        roots = roots.withColumn("least", coalesce("joined", "least"))
    label_mapping = roots.select(col("node").alias("component"), "least")
    relabelled = lookup_join(candidates, label_mapping, ["component"], "left")
    relabelled = relabelled.withColumn(
        "component", coalesce("least", "component")
    ).drop("least")
    return materialize(relabelled, superseding=candidates)
