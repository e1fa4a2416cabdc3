"""Co-locate all rows of a movie pair in one partition without shuffling the pair rows themselves.

A stripe is one history entry plus all subsequent entries, stored as one array per column. Stripes
are partitioned by their first movie and exploded into pair rows only after the shuffle, so the
first movie and the user are shuffled once per stripe. A hot first movie is sharded by the second
movie. The partition count scales with the pair count, so each task can aggregate in memory.
Ids and integers are packed for the shuffle (``functions.packing``). A very long history is never
collected into one row: it is split into blocks, and each of its entries has one stripe per block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from doublebill.functions.packing import decode_value, pack, to_code, unpack
from doublebill.operators.grouping import collect_sorted
from doublebill.operators.histories import first_movie_candidates
from doublebill.operators.joins import TILE_SIDE, lookup_join, tiled_join
from doublebill.schemas import INT, LONG, PAIR_KEY, TEXT
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

SHARD = "_shard"
# Sorting or aggregating this many rows takes 100 to 300 MB of task memory.
ROWS_PER_TASK = 1_000_000
_WORTH_A_TASK = 20_000
# Stripes are not sorted, so one map task can produce them for several reduce tasks.
_TASKS_PER_SENDER = 4
_SAMPLED_PER_TASK = 100
# Large enough that the user and the first entry add negligible overhead to a stripe.
ENTRIES_PER_BLOCK = 1_000


def get_pair_grouping_keys(pairs: DataFrame) -> list[str]:
    """Return the grouping keys for pair rows. Grouping sharded pairs by them needs no shuffle."""
    return [*PAIR_KEY, SHARD] if SHARD in pairs.columns else [*PAIR_KEY]


def estimate_num_tasks(rows: DataFrame, n_rows: float) -> int:
    """Estimate how many partitions ``rows`` needs if it expands to ``n_rows`` after the shuffle."""
    parallelism = min(
        get_shuffle_partitions(rows.sparkSession), math.ceil(n_rows / _WORTH_A_TASK)
    )
    return max(2, parallelism, math.ceil(n_rows / ROWS_PER_TASK))


def generate_sharded_pairs(
    entries: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
    keep_repeats: bool,
    n_entries: int,
    n_pairs: float,
    precomputed_pairs: Sequence[DataFrame] = (),
    long: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return the pairs in each group of ``entries`` plus ``precomputed_pairs``, with ``SHARD``.

    Each group must fit in one row. The two counts are only used for load balancing, so estimates
    are enough. Pass larger groups in ``long`` as two materialized tables: the first-side entries,
    and the second-side entries with their multiplicity in ``_copies``.
    """
    n_reduce_tasks = estimate_num_tasks(entries, n_pairs)
    n_map_tasks = estimate_num_tasks(entries, n_entries + n_pairs / _TASKS_PER_SENDER)
    first_cols, second_cols = ([f"{name}_{side}" for name in fields] for side in (1, 2))
    dtypes = {name: entries.schema[name].dataType for name in fields}
    encoded_cols = [name for name, dtype in dtypes.items() if _is_packable(name, dtype)]
    stripes = _build_stripes(
        entries.repartition(n_map_tasks, *within),
        within,
        fields,
        keep_repeats,
        encoded_cols,
    )
    if long:
        stripes = stripes.union(
            _build_stripes_by_block(*long, within, fields, encoded_cols, n_map_tasks)
        )
    for pairs in precomputed_pairs:
        encoded_pairs = pairs.withColumns(
            {f"{name}_2": to_code(col(f"{name}_2")) for name in encoded_cols}
        )
        stripes = stripes.union(
            encoded_pairs.select(*within, *first_cols, *map(array, second_cols))
        )
    if n_pairs > ROWS_PER_TASK:
        stripes = _shard_stripes(
            stripes, second_cols, _find_hot_movies(entries, n_entries, n_pairs)
        )
    else:
        stripes = stripes.withColumn(SHARD, explode(lit([0])))
    packed = stripes.withColumns(
        {f"{name}_2": pack(f"{name}_2") for name in encoded_cols}
    )
    partitioned = packed.repartition(n_reduce_tasks, first_cols[0], SHARD)
    return _unpack_stripes(partitioned, dtypes, encoded_cols).select(
        *within, *first_cols, *second_cols, SHARD
    )


def _is_packable(name: str, kind: DataType) -> bool:
    """Return whether a column is worth packing.

    Strings are, as are ratings and counts, which have few digits. Integer movie ids are already
    compact.
    """
    return kind == TEXT or (kind in (INT, LONG) and name != "movie_id")


def _unpack_stripes(
    stripes: DataFrame, dtypes: dict[str, DataType], encoded_cols: Sequence[str]
) -> DataFrame:
    """Unpack ``stripes`` and explode them into one row per second-side entry."""
    unpacked = stripes.withColumns(
        {f"{name}_2": unpack(f"{name}_2") for name in encoded_cols}
    )
    exploded = unpacked.select(
        "*", posexplode_outer("movie_id_2").alias("_at", "_movie")
    )
    index = col("_at") - int("movie_id" in encoded_cols)

    def extract_value(name: str) -> Column:
        is_encoded = name in encoded_cols
        raw_value = (
            col("_movie")
            if name == "movie_id"
            else get(f"{name}_2", index + int(is_encoded))
        )
        return decode_value(raw_value, dtypes[name]) if is_encoded else raw_value

    return exploded.filter(index >= 0).withColumns(
        {f"{name}_2": extract_value(name) for name in dtypes}
    )


def _build_stripes(
    partitioned_entries: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
    keep_repeats: bool,
    encoded_cols: Sequence[str],
) -> DataFrame:
    lists = collect_sorted(partitioned_entries, within, fields, "_all", shuffle=False)
    entries = col("_all")
    if not keep_repeats:
        deduplicated = concat(first_movie_candidates(entries), F.slice(entries, -1, 1))
        lists = lists.withColumn("_all", deduplicated)
    lists = lists.withColumns({name: entries[name] for name in fields})
    lists = lists.withColumns({name: transform(name, to_code) for name in encoded_cols})
    index, first_entry = col("_at"), col("_own")
    return (
        lists.select("*", posexplode_outer(entries).alias("_at", "_own"))
        .filter(first_entry["movie_id"] < get(entries, index + 1)["movie_id"])
        .select(
            *within,
            *(first_entry[name].alias(f"{name}_1") for name in fields),
            *(
                F.slice(name, index + 2, size(name)).alias(f"{name}_2")
                for name in fields
            ),
        )
    )


def _build_stripes_by_block(
    firsts: DataFrame,
    seconds: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
    encoded_cols: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Build stripes from each row of ``firsts`` and each block of its group's ``seconds``.

    A stripe holds only the block's entries that sort after the first movie.
    """
    firsts = firsts.select(*within, *(col(name).alias(f"{name}_1") for name in fields))
    # Weight each block so that it fills one side of a tile.
    blocks = _blocks(seconds, within, fields, encoded_cols).withColumn(
        "_weight", lit(TILE_SIDE)
    )
    first_movie = col("movie_id_1")
    n_later = col("_later")
    return (
        tiled_join(firsts, blocks, within, "_weight", n_tasks)
        .filter(first_movie < element_at("_movies", -1))
        .withColumn(
            "_later", size(F.filter("_movies", lambda movie: first_movie < movie))
        )
        .select(
            *firsts.columns,
            *(F.slice(name, -n_later, n_later).alias(f"{name}_2") for name in fields),
        )
    )


def _blocks(
    seconds: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
    encoded_cols: Sequence[str],
) -> DataFrame:
    """Materialize one row per hash block, with ascending ``_movies`` and one array per field."""
    n_blocks = ceil(F.sum("_copies") / ENTRIES_PER_BLOCK).alias("_blocks")
    bucketed = (
        lookup_join(seconds, seconds.groupBy(*within).agg(n_blocks), within)
        .withColumn("_block", pmod(F.hash(*seconds.columns), "_blocks"))
        .withColumn("_copy", explode(sequence(lit(1), "_copies")))
    )
    lists = collect_sorted(bucketed, [*within, "_block"], fields, "_all")
    entries = col("_all")
    lists = lists.withColumns({name: entries[name] for name in fields})
    lists = lists.withColumns({name: transform(name, to_code) for name in encoded_cols})
    return materialize(
        lists.select(*within, entries["movie_id"].alias("_movies"), *fields)
    )


def _find_hot_movies(entries: DataFrame, n_entries: int, n_pairs: float) -> DataFrame:
    """Return ``movie_id_1, _shards`` for movies estimated to have too many pairs for one task.

    The result has fewer rows than there are tasks.
    """
    n_tasks = n_pairs / ROWS_PER_TASK
    sample_rate = min(1.0, _SAMPLED_PER_TASK * n_tasks / max(n_entries, 1))
    sample_counts = (
        entries.select("movie_id")
        .sample(sample_rate, seed=0)
        .groupBy("movie_id")
        .count()
    )
    n_shards = ceil(col("count") * n_tasks / max(sample_rate * n_entries, 1)).cast(
        "int"
    )
    return (
        sample_counts.select("movie_id", n_shards)
        .toDF("movie_id_1", "_shards")
        .filter("_shards > 1")
    )


def _shard_stripes(
    stripes: DataFrame, second_cols: Sequence[str], popular: DataFrame
) -> DataFrame:
    is_unsharded = isnull("_shards")
    shard_ids = transform(second_cols[0], lambda movie: pmod(F.hash(movie), "_shards"))

    def filter_to_shard(name: str) -> Column:
        shard_values = F.filter(
            name, lambda _, index: get("_homes", index) == col(SHARD)
        )
        return when(is_unsharded, col(name)).otherwise(shard_values)

    return (
        stripes.join(broadcast(popular), "movie_id_1", "left")
        .withColumn("_homes", when(is_unsharded, lit([0])).otherwise(shard_ids))
        .withColumn(SHARD, explode_outer(array_distinct("_homes")))
        .withColumns({name: filter_to_shard(name) for name in second_cols})
        .select(*stripes.columns, SHARD)
    )
