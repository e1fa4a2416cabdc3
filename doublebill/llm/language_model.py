"""Score texts with an unpruned n-gram model trained on the same corpus.

The model grows with the corpus, so it stays distributed:

1. Texts are packed into *blocks* of token ids.
2. Each block sends every distinct n-gram once, with its local count, to a *shard* chosen by the
   n-gram's hash. This pre-aggregation keeps frequent words from becoming hot keys.
3. Shards sum the counts and reply to every block with the totals.
4. Each block builds the part of the backoff automaton that its texts reach, and scores them.

There are about as many shards as blocks. To keep the message count from growing quadratically,
each sender writes to at most ``FAN_OUT`` receivers. Beyond that, *relays* merge the requests of
several blocks for one hash range, forward them, and route the replies back. Every hop writes its
messages to disk, so the hash space is then processed in as many *waves* as there are hops.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from doublebill.llm import arrays
from doublebill.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGramTrie,
    SmoothingConfig,
)
from doublebill.llm.corpus import ROW_BYTES, Batches, map_text_batches, select_texts
from doublebill.session import overriding, get_shuffle_partitions
from doublebill.sources.scratch import materialize

BLOCK_BYTES = 6 << 20
# Blocks reach the shards directly up to 25 GB of text, and through one relay up to 100 TB.
FAN_OUT = 4096
# Add shuffle partitions so that a task handles at most about this many blocks, shards or relays.
BLOCKS_PER_TASK = 64

# Spark would otherwise keep a finished query's shuffle files until the driver collects garbage.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_BLOCK = (
    "doc_ids array<long>, training array<boolean>, word_hashes binary, tokens binary"
)
_REQUEST = "shard int, block long, fingerprints binary, counts binary"
_REPLY = "shard int, block long, totals binary, n_tokens long, n_kinds long"
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_CHANGED_INPUT = "The documents changed between task attempts; store them first"


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
    The result has ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from add-one smoothed unigram
    frequencies, and ``score`` from the automaton. N-grams are identified by their hashes.

    A null or empty text is a single end token. Texts are never truncated. Duplicate rows are
    counted and scored each time, and ids, including nulls, are passed through. A null ``training``
    value holds the row out; with no training rows, every score is 0. Empty input returns no rows.
    Other columns are ignored, regardless of their names.

    A task needs about 40 times ``block_bytes`` of memory, regardless of corpus size. Neither
    ``block_bytes`` nor ``fan_out`` affects the scores.
    """
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    corpus = select_texts(docs, training=is_training)
    min_partitions = get_shuffle_partitions(docs.sparkSession)
    n_bytes = corpus.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    blocks_per_partition = math.ceil(n_bytes / block_bytes / min_partitions)
    n_partitions = min_partitions * math.ceil(blocks_per_partition / BLOCKS_PER_TASK)
    n_shards, *splits = plan_hops(min_partitions * blocks_per_partition, fan_out)

    # Derive the block id from its content: if a retried task packs different blocks, the job fails
    # instead of joining them to replies meant for the first attempt.
    block_id = xxhash64(
        monotonically_increasing_id(), "doc_ids", "word_hashes", "tokens"
    )
    blocks = map_text_batches(
        corpus.sortWithinPartitions("doc_id"), _pack_block, _BLOCK, block_bytes
    )
    blocks = blocks.withColumn("block", block_id)

    def fetch_counts(blocks_df: DataFrame, shards: range) -> DataFrame:
        emit_requests = partial(
            _emit_count_requests,
            order=smoothing.order,
            shards=shards,
            n_shards=n_shards,
        )
        return _serve_count_requests(
            blocks_df.mapInArrow(emit_requests, _REQUEST),
            n_shards,
            splits,
            n_partitions,
        )

    if splits:
        materialized = _materialize_and_free_shuffles(blocks)
        waves = plan_waves(n_shards, n_hops=1 + len(splits))
        replies = reduce(
            DataFrame.union,
            [
                _materialize_and_free_shuffles(fetch_counts(materialized, shards))
                for shards in waves
            ],
        )
        blocks = materialized.repartition(n_partitions, "block")
    else:
        blocks = blocks.repartition(n_partitions, "block")
        replies = fetch_counts(blocks, range(n_shards))
    cogrouped = blocks.groupBy("block").cogroup(
        replies.repartition(n_partitions, "block").groupBy("block")
    )

    def score_group(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        if (len(block), len(block_replies)) != (1, n_shards):
            raise RuntimeError(_CHANGED_INPUT)
        return _score_block(
            block.to_struct_array()[0], block_replies.sort_by("shard"), smoothing
        )

    return cogrouped.applyInArrow(score_group, _SCORES)


def plan_hops(n_shards: int, fan_out: int) -> list[int]:
    """Return the branching factor of each hop, using the fewest hops that reach ``n_shards``."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_hops = next(n for n in count(1) if fan_out**n >= n_shards)
    return [next(split for split in count(1) if split**n_hops >= n_shards)] * n_hops


def plan_waves(n_shards: int, n_hops: int) -> list[range]:
    """Split the first hop's shards evenly into ``min(n_hops, n_shards)`` ranges."""
    bounds = sorted({n_shards * hop // n_hops for hop in range(n_hops + 1)})
    return [range(start, stop) for start, stop in pairwise(bounds)]


def _materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the upstream shuffle files before any further writes."""
    with overriding(rows.sparkSession, _FREE_SHUFFLES):
        return materialize(rows)


def _serve_count_requests(
    requests: DataFrame, n_shards: int, splits: Sequence[int], n_partitions: int
) -> DataFrame:
    """Return one reply per request, first subdividing each shard by every factor in ``splits``."""
    if not splits:
        by_shard = requests.repartitionById(n_partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(_aggregate_and_reply, _REPLY)

    def forward(relay_requests: pa.Table) -> pa.Table:
        return _forward_requests(relay_requests, n_shards, splits[0])

    # A hash range has one relay per final shard, so each receives about a block's worth of n-grams.
    n_relays = math.prod(splits)
    relay_id = col("shard").cast("long") * n_relays + pmod("block", lit(n_relays))
    by_relay = (
        requests.withColumn("relay", relay_id)
        .repartition(n_partitions, "relay")
        .groupBy("relay")
    )
    forwarded = by_relay.applyInArrow(forward, _REQUEST)
    replies = _serve_count_requests(
        forwarded, n_shards * splits[0], splits[1:], n_partitions
    )
    cogrouped = by_relay.cogroup(
        replies.repartition(n_partitions, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(_relay_replies, _REPLY)


def _pack_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = arrays.split_words(pc.ascii_lower(batch["text"]))
    word_ids, hashes = pd.factorize(
        arrays.hash_words(words), size_hint=len(words) // 4 + 1
    )
    # Give frequent words small ids, which compress better.
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    ranks = arrays.stable_argsort(by_frequency).astype(np.int32)
    tokens = np.insert(ranks[word_ids] + 1, offsets, END_TOKEN)
    # Words never contain a space, so a space can represent the end token.
    hashes = np.concatenate([arrays.hash_words(pa.array([" "])), hashes[by_frequency]])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": pa.ListArray.from_arrays([0, len(batch)], batch["training"]),
            "word_hashes": [hashes.tobytes()],
            "tokens": [arrays.pack_integers(tokens)],
        }
    )


def _unpack_block(
    block: pa.StructScalar, order: int
) -> tuple[NGramTrie, np.ndarray, np.ndarray]:
    """Return a block's n-gram trie, and its node ids and their fingerprints in request order."""
    tokens = arrays.unpack_integers(block["tokens"].as_py(), np.int32)
    word_hashes = np.frombuffer(block["word_hashes"].as_py(), np.uint64)
    lengths = np.diff(np.flatnonzero(tokens == END_TOKEN))
    training_mask = np.concatenate(
        [[False], np.repeat(block["training"].as_py(), lengths)]
    )
    trie = NGramTrie(tokens, training_mask, len(word_hashes), order)
    fingerprints = trie.fingerprints(word_hashes)
    request_order = arrays.stable_argsort((fingerprints >> 32).view(np.int64))
    return trie, request_order + 1, fingerprints[request_order]


def _emit_count_requests(
    batches: Batches, order: int, shards: range, n_shards: int
) -> Batches:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        trie, nodes, fingerprints = _unpack_block(block, order)
        yield _build_requests(
            block["block"], fingerprints, trie.count[nodes], shards, n_shards
        )


def _build_requests(
    sender_id: pa.Scalar,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    shards: range,
    n_shards: int,
) -> pa.RecordBatch:
    """Build one request for each of ``shards``, with the ``fingerprints`` in its hash range."""
    shard_ids = ((fingerprints >> 32) * n_shards >> 32).view(np.int64)
    parts = [
        slice(*bounds)
        for bounds in pairwise(np.searchsorted(shard_ids, [*shards, shards.stop]))
    ]
    return pa.record_batch(
        {
            "shard": np.array(shards, np.int32),
            "block": pa.repeat(sender_id, len(shards)),
            "fingerprints": [_delta_encode(fingerprints[part]) for part in parts],
            "counts": [
                arrays.pack_integers(counts[part].astype(np.int64)) for part in parts
            ],
        }
    )


def _delta_encode(fingerprints: np.ndarray) -> bytes:
    """Pack fingerprints, delta-encoding their upper 32 bits, which must be in ascending order."""
    deltas = fingerprints.copy()
    deltas[1:] -= fingerprints[:-1] >> 32 << 32
    return arrays.pack_integers(deltas)


def _delta_decode(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps >> 32) << 32 | steps & 0xFFFFFFFF


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [arrays.unpack_integers(packed.as_py(), dtype) for packed in column]


def _decode_fingerprints(requests: pa.Table) -> list[np.ndarray]:
    return list(map(_delta_decode, _unpack_column(requests["fingerprints"], np.uint64)))


def _sum_counts(
    requests: pa.Table, ngram_ids: np.ndarray, n_distinct: int
) -> np.ndarray:
    totals = np.zeros(n_distinct, np.int64)
    np.add.at(
        totals, ngram_ids, np.concatenate(_unpack_column(requests["counts"], np.int64))
    )
    return totals


def _build_replies(
    requests: pa.Table,
    fingerprints: list[np.ndarray],
    totals: np.ndarray,
    n_tokens: int,
    n_kinds: int,
) -> pa.Table:
    """Reply to each request with its ``totals`` and the range's token and distinct word counts."""
    request_totals = np.split(
        totals, np.cumsum([len(part) for part in fingerprints])[:-1]
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "totals": list(map(arrays.pack_integers, request_totals)),
            "n_tokens": np.full(len(requests), n_tokens),
            "n_kinds": np.full(len(requests), n_kinds),
        }
    )


def _sum_word_counts(replies: pa.Table) -> tuple[int, int]:
    return pc.sum(replies["n_tokens"]).as_py(), pc.sum(replies["n_kinds"]).as_py()


def _aggregate_and_reply(requests: pa.Table) -> pa.Table:
    fingerprints = _decode_fingerprints(requests)
    ngram_ids, distinct = pd.factorize(np.concatenate(fingerprints))
    totals = _sum_counts(requests, ngram_ids, len(distinct))
    unigram_totals = totals[distinct & 1 == 1]
    return _build_replies(
        requests,
        fingerprints,
        totals[ngram_ids],
        unigram_totals.sum(),
        np.count_nonzero(unigram_totals),
    )


def _forward_requests(requests: pa.Table, n_shards: int, split: int) -> pa.Table:
    """Merge a relay's requests for the next hop. Sorting removes any effect of arrival order."""
    distinct, ngram_ids = np.unique(
        np.concatenate(_decode_fingerprints(requests)), return_inverse=True
    )
    counts = _sum_counts(requests, ngram_ids, len(distinct))
    first_shard = requests["shard"][0].as_py() * split
    shards = range(first_shard, first_shard + split)
    return pa.table(
        _build_requests(
            requests["relay"][0], distinct, counts, shards, n_shards * split
        )
    )


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    fingerprints = _decode_fingerprints(requests)
    distinct, ngram_ids = np.unique(np.concatenate(fingerprints), return_inverse=True)
    totals = np.concatenate(
        _unpack_column(replies.sort_by("shard")["totals"], np.int64)
    )
    if len(totals) != len(distinct):
        raise RuntimeError(_CHANGED_INPUT)
    return _build_replies(
        requests, fingerprints, totals[ngram_ids], *_sum_word_counts(replies)
    )


def _score_block(
    block: pa.StructScalar, replies: pa.Table, smoothing: SmoothingConfig
) -> pa.Table:
    trie, nodes = _unpack_block(block, smoothing.order)[:2]
    totals = np.zeros(len(nodes) + 1, np.int64)
    totals[nodes] = np.concatenate(_unpack_column(replies["totals"], np.int64))
    train_tokens, vocab_size = _sum_word_counts(replies)
    automaton = BackoffAutomaton(trie, totals, train_tokens + vocab_size + 1, smoothing)

    tokens = trie.tokens
    end_positions = np.flatnonzero(tokens == END_TOKEN)
    sum_per_text = partial(np.add.reduceat, indices=end_positions[:-1] + 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "held_out": pc.invert(block["training"].values),
            "n_tokens": np.diff(end_positions),
            "n_known": sum_per_text(
                (totals[trie.levels[0]] > 0)[tokens], dtype=np.int64
            ),
            "train_tokens": np.full(len(end_positions) - 1, train_tokens),
            "base_score": sum_per_text(automaton.without_context(tokens)),
            "score": sum_per_text(automaton.traverse(tokens)),
        }
    )
