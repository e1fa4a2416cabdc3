"""Generate movie pairs for each user.

The pairing rule: for movies ``m1 < m2`` of one user, compared as UTF-8 bytes, the highest rating of
``m1`` pairs once with every rating of ``m2``. Without duplicates, n ratings give n(n-1)/2 pairs.
This quadratic output is unavoidable, so it is generated in tiles of bounded size that are
distributed across the cluster. For a typical history, a tile is two slices of its sorted array. A
very long history is tiled with a join, and is never collected unless already stored as an array.

For rows that will be grouped by pair, use ``generate_partitioned_pairs`` and its wrappers instead.
They generate each row in the task that aggregates it (see ``operators.stripes``).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from doublebill.functions.arithmetic import uniform_hash
from doublebill.operators.grouping import (
    collect_sorted,
    find_skewed_keys,
    split_by_skewed_keys,
)
from doublebill.operators.histories import first_movie_candidates, sort_histories
from doublebill.operators.joins import TILE_SIDE, lookup_join, tiled_join
from doublebill.operators.ratings import complete, require_complete
from doublebill.operators.stripes import SHARD, generate_sharded_pairs
from doublebill.schemas import (
    HISTORIES_SCHEMA,
    PAIR_KEY,
    RATER_SCHEMA,
    RATINGS_SCHEMA,
    USER_MOVIE_KEY,
    require_columns,
)
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

# Approximate maximum number of entries per group to collect into an array for pairing.
LONG_HISTORY = 10_000
# Maximum number of skewed groups handled by lookup instead of pairing; see ``min_groups`` below.
MOST_LOOKED_INTO = 8
# Target ratings per sampling pool, large enough that a pool rarely has fewer than two.
_POOL_SIZE = 8

TileBuilder = Callable[[DataFrame, Sequence[str], int], DataFrame]


def pair_ratings(ratings: DataFrame, involving: DataFrame | None = None) -> DataFrame:
    """Apply the pairing rule and return ``movie_id_1, movie_id_2, user_id, rating_1, rating_2``.

    If ``involving``, a table of ``user_id, movie_id``, is given, only generate pairs where at least
    one of the two movies is listed for that user. A null id or rating raises an error.
    """
    entries = require_complete(ratings)
    touching = None
    if involving is not None:
        touching = "listed"
        flagged_keys = (
            involving.select(*USER_MOVIE_KEY).distinct().withColumn(touching, lit(True))
        )
        entries = lookup_join(entries, flagged_keys, USER_MOVIE_KEY, "left").fillna(
            {touching: False}
        )
    return generate_pairs(entries, keep_repeats=True, touching=touching).select(
        *PAIR_KEY, *RATER_SCHEMA.names
    )


def build_partitioned_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return the rows of ``pair_ratings``, partitioned as in ``generate_partitioned_pairs``."""
    return generate_partitioned_pairs(require_complete(ratings), keep_repeats=True)


def pair_histories(histories: DataFrame) -> DataFrame:
    """Generate the same rows as ``pair_ratings`` from histories, skipping invalid entries."""
    return _explode_tiles_to_pairs(tile_histories(histories), ["user_id"]).select(
        *PAIR_KEY, *RATER_SCHEMA.names
    )


def tile_histories(histories: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Build tiles for ``pair_histories``: ``user_id`` and sorted arrays ``_firsts, _seconds``."""

    def build_tiles(condition: Column, tile_builder: TileBuilder) -> DataFrame:
        lists = sort_histories(histories.filter(condition)).withColumnRenamed(
            "history", "entries"
        )
        tiles = _tile_lists(lists, ["user_id"], True, tile_builder, min_tasks)
        return tiles.select("user_id", "_firsts", "_seconds")

    require_columns(histories, HISTORIES_SCHEMA)
    is_long = F.size("history") > LONG_HISTORY
    tiles = build_tiles(~is_long, _build_tiles_by_slicing)
    return (
        tiles
        if histories.filter(is_long).isEmpty()
        else tiles.union(build_tiles(is_long, _build_tiles_by_join))
    )


def _allocate_samples(users: DataFrame, length: Column, size: int) -> DataFrame:
    """Allocate ``size`` draws as ``n_draws``, weighted by pair count; drop users who get none."""
    weight = greatest(length * (length - 1.0), lit(0.0))
    sample_rate = try_divide(lit(size), users.agg(F.sum(weight)).scalar())
    n_draws = floor(weight * sample_rate + uniform_hash("user_id"))
    return users.withColumn("n_draws", n_draws).filter("n_draws > 0")


def sample_rated_pairs(ratings: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` movie pairs from ``pair_ratings`` without generating the rest.

    Histories are never collected. Each sampled user's ratings are randomly assigned to one pool per
    draw, and replicated first if there are too few. The rows with the lowest and highest random
    value in a pool form its pair.
    """
    entries = ratings.select(*USER_MOVIE_KEY)
    sampled_users = _allocate_samples(
        entries.groupBy("user_id").count(), col("count"), size
    )
    copy_ids = sequence(lit(1), ceil(_POOL_SIZE * col("n_draws") / col("count")))
    candidates = lookup_join(
        entries, materialize(sampled_users), ["user_id"]
    ).withColumn("copy", explode(copy_ids))
    candidates = candidates.withColumns(
        {"pool": floor(rand(1) * col("n_draws")), "lot": rand(2)}
    )
    movies = min_by("movie_id", "lot"), max_by("movie_id", "lot")
    pair_cols = (
        func(*movies).alias(name) for func, name in zip((least, greatest), PAIR_KEY)
    )
    pools = candidates.groupBy("user_id", "pool").agg(*pair_cols)
    return pools.select(*PAIR_KEY).filter("movie_id_1 < movie_id_2")


def sample_pairs(histories: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` movie pairs from ``pair_histories`` without generating the rest."""
    length = F.size("history")
    samples = _allocate_samples(histories, length, size)
    samples = samples.withColumn("draw", explode(sequence(lit(1), "n_draws")))
    first_index = pmod(F.hash("user_id", "draw", lit(1)), length)
    second_index = (
        first_index + 1 + pmod(F.hash("user_id", "draw", lit(2)), length - 1)
    ) % length
    movies = [
        get("history", index)["movie_id"] for index in (first_index, second_index)
    ]
    pairs = samples.select(least(*movies), greatest(*movies)).toDF(*PAIR_KEY)
    return pairs.filter("movie_id_1 < movie_id_2")


def pair_highest_ratings(ratings: DataFrame, min_raters: int = 1) -> DataFrame:
    """Generate partitioned pairs of complete ratings, keeping the highest per user and movie."""
    return generate_partitioned_pairs(
        complete(ratings).select(*RATINGS_SCHEMA.names), min_groups=min_raters
    )


def pair_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Generate partitioned pairs of complete ratings, deduplicated as in ``get_latest_ratings``."""
    entries = complete(ratings).select(*USER_MOVIE_KEY, "rated_at", "rating")
    return generate_partitioned_pairs(entries).select(
        *PAIR_KEY, *RATER_SCHEMA.names, SHARD
    )


def pair_rated_movies(ratings: DataFrame, min_raters: int = 1) -> DataFrame:
    """Generate partitioned ``user_id, movie_id_1, movie_id_2`` rows from each user's movies."""
    return generate_partitioned_pairs(
        complete(ratings).select(*USER_MOVIE_KEY), min_groups=min_raters
    )


def generate_pairs(
    entries: DataFrame,
    within: Sequence[str] = ("user_id",),
    item_col: str = "movie_id",
    *,
    keep_repeats: bool = False,
    touching: str | None = None,
    min_groups: int = 1,
) -> DataFrame:
    """Generate all pairs in each group, smaller item first, with column suffixes ``_1`` and ``_2``.

    ``entries`` is read twice; materialize it first if it is expensive to compute. Entries with the
    same group and item are deduplicated to the maximum, comparing the other columns in order.

    Args:
        keep_repeats: Keep duplicate entries of an item on the second side of each pair.
        touching: Name of a boolean column. Only pairs where it is true for either entry are
            generated, so one new rating in a history of n costs n pairs, not n squared.
        min_groups: Pruning hint. The caller ignores pairs that occur in fewer groups, so they may
            be omitted. Applies only when neither of the other two options is set.
    """
    fields = [
        item_col,
        *(name for name in entries.columns if name not in (*within, item_col)),
    ]

    def collect_and_pair(df: DataFrame) -> DataFrame:
        lists = collect_sorted(df, within, fields, "entries")
        return generate_pairs_from_lists(lists, within, keep_repeats, touching)

    skewed_keys = find_skewed_keys(entries, within, LONG_HISTORY)
    if skewed_keys is None:
        return collect_and_pair(entries)
    if not (keep_repeats or touching) and (
        lookup_keys := _find_lookup_only_groups(skewed_keys, within, min_groups)
    ):
        other_entries, skewed_entries = split_by_skewed_keys(entries, lookup_keys)
        candidate_pairs = generate_pairs(other_entries, within, item_col)
        return candidate_pairs.unionByName(
            _look_up_pairs(candidate_pairs, skewed_entries, within, fields)
        )
    other_entries, skewed_entries = split_by_skewed_keys(entries, skewed_keys)
    skewed_pairs = _generate_pairs_by_join(
        skewed_entries, within, fields, keep_repeats, touching
    )
    return collect_and_pair(other_entries).unionByName(skewed_pairs)


def generate_partitioned_pairs(
    entries: DataFrame,
    within: Sequence[str] = ("user_id",),
    *,
    keep_repeats: bool = False,
    min_groups: int = 1,
    wanted: Callable[[], DataFrame] | None = None,
    adding: DataFrame | None = None,
) -> DataFrame:
    """Pair on ``movie_id`` like ``generate_pairs``, with all rows of a pair in one partition.

    Grouping the result by ``get_pair_grouping_keys`` needs no shuffle. ``entries`` is read several
    times.

    Args:
        wanted: Returns the only pairs whose rows must be complete. Called if there are skewed
            groups, which are then probed for these pairs instead of fully paired. Not supported
            with ``keep_repeats``.
        adding: Materialized table of extra pair rows. Missing columns are filled with nulls.
    """
    fields = [
        "movie_id",
        *(name for name in entries.columns if name not in (*within, "movie_id")),
    ]
    precomputed_pairs = []
    join_sides = None
    n_extra_pairs = 0.0
    n_entries, n_pairs, max_group_size = _estimate_size_stats(entries, within)
    skewed_keys = (
        find_skewed_keys(entries, within, LONG_HISTORY)
        if max_group_size > LONG_HISTORY
        else None
    )
    if skewed_keys and wanted:
        (entries, skewed_entries), skewed_keys = (
            split_by_skewed_keys(entries, skewed_keys),
            None,
        )
        precomputed_pairs.append(
            _look_up_pairs(wanted(), skewed_entries, within, fields)
        )
    elif (
        skewed_keys
        and not keep_repeats
        and (lookup_keys := _find_lookup_only_groups(skewed_keys, within, min_groups))
    ):
        entries, skewed_entries = split_by_skewed_keys(entries, lookup_keys)
        precomputed_pairs.append(
            _look_up_pairs(
                generate_pairs(entries, within), skewed_entries, within, fields
            )
        )
        skewed_keys = find_skewed_keys(entries, within, LONG_HISTORY)
    if skewed_keys:
        entries, skewed_entries = split_by_skewed_keys(entries, skewed_keys)
        join_sides = _build_join_sides(skewed_entries, within, fields, keep_repeats)
        n_extra_pairs = _estimate_size_stats(
            skewed_entries, within, count_distinct("movie_id")
        )[1]
    if precomputed_pairs or join_sides:
        n_entries, n_pairs, _ = _estimate_size_stats(entries, within)
    if adding is not None:
        schema_fields = {
            f"{name}_{side}": entries.schema[name] for name in fields for side in (1, 2)
        }
        schema_fields |= {name: entries.schema[name] for name in within}
        missing_cols = (name for name in schema_fields if name not in adding.columns)
        precomputed_pairs.append(
            adding.withColumns(
                {c: lit(None).cast(schema_fields[c].dataType) for c in missing_cols}
            )
        )
        n_extra_pairs += adding.count()
    n_pairs += n_extra_pairs
    return generate_sharded_pairs(
        entries,
        within,
        fields,
        keep_repeats,
        n_entries,
        n_pairs,
        precomputed_pairs,
        join_sides,
    )


def _estimate_size_stats(
    entries: DataFrame, within: Sequence[str], n_firsts: Column | None = None
) -> tuple[int, float, int]:
    """Return the entry count, the estimated pair count and the maximum group size."""
    group_size = F.count("*")
    first_side_count = group_size if n_firsts is None else n_firsts
    group_stats = entries.groupBy(*within).agg(
        group_size.alias("_size"), first_side_count.alias("_firsts")
    )
    totals = group_stats.selectExpr(
        "sum(_size)", "sum(_size / 2 * (_firsts - 1))", "max(_size)"
    )
    return tuple(total or 0 for total in totals.first())


def _find_lookup_only_groups(
    long: DataFrame, within: Sequence[str], min_groups: int
) -> DataFrame | None:
    """Return the largest skewed groups in ``long`` to probe by lookup instead of pairing, or None.

    Fewer than ``min_groups`` are selected, so every qualifying pair also occurs in another group.
    The lookup needs a second pass over the other groups' pairs, which is only worthwhile if the
    selected groups account for most pairs.
    """
    if min_groups <= 1:
        return None
    max_groups = min(min_groups - 1, MOST_LOOKED_INTO)
    largest_groups = long.orderBy(desc("pair_share"), *within).limit(max_groups)
    return (
        largest_groups
        if largest_groups.groupBy().sum("pair_share").first()[0] > 0.5
        else None
    )


def _add_suffix(names: Sequence[str], side: int) -> list[str]:
    return [f"{name}_{side}" for name in names]


def _suffix_non_key_columns(
    entries: DataFrame, within: Sequence[str], side: int
) -> DataFrame:
    return entries.toDF(
        *(name if name in within else f"{name}_{side}" for name in entries.columns)
    )


def _tile_offsets(first: Column, last: Column) -> Column:
    return when(first <= last, sequence(first, last, lit(TILE_SIDE)))


def _build_tiles_by_slicing(
    lists: DataFrame, within: Sequence[str], width: int
) -> DataFrame:
    """Slice each array into tiles within its current partition, then repartition by tile."""
    tile_key = [*within, "_start_1", "_start_2"]
    return (
        lists.withColumn("_start_1", explode(_tile_offsets(lit(1), F.size("_firsts"))))
        .withColumn(
            "_start_2", explode(_tile_offsets(col("_start_1"), F.size("_seconds")))
        )
        .select(
            *tile_key,
            F.slice("_firsts", col("_start_1"), TILE_SIDE).alias("_firsts"),
            F.slice("_seconds", col("_start_2"), TILE_SIDE).alias("_seconds"),
        )
        .repartition(width, *tile_key)
    )


def _build_tiles_by_join(
    lists: DataFrame, within: Sequence[str], width: int
) -> DataFrame:
    """Build the same tiles as ``_build_tiles_by_slicing`` using a join.

    The task holding an array only splits it into blocks; replicating those blocks into tiles is
    distributed across all tasks.
    """
    tile_key = struct(*within, "_start_1", "_start_2").alias("_tile")

    def replicate_blocks(
        side: str, offset_col: str, other_offset_col: str, other_offsets: Column
    ) -> DataFrame:
        def slice_block(start: Column) -> Column:
            return struct(
                start.alias(offset_col), F.slice(side, start, TILE_SIDE).alias(side)
            )

        block_cols = inline(transform(_tile_offsets(lit(1), F.size(side)), slice_block))
        blocks = lists.select(*within, F.size("_seconds").alias("_length"), block_cols)
        replicated = blocks.repartition(width, *within, offset_col).withColumn(
            other_offset_col, explode(other_offsets)
        )
        return replicated.select(tile_key, side).repartition(width, "_tile")

    firsts = replicate_blocks(
        "_firsts",
        "_start_1",
        "_start_2",
        _tile_offsets(col("_start_1"), col("_length")),
    )
    seconds = replicate_blocks(
        "_seconds", "_start_2", "_start_1", _tile_offsets(lit(1), col("_start_2"))
    )
    return firsts.join(seconds.hint("merge"), "_tile").select(
        "_tile.*", "_firsts", "_seconds"
    )


def generate_pairs_from_lists(
    lists: DataFrame,
    within: Sequence[str],
    keep_repeats: bool = False,
    touching: str | None = None,
    tile_builder: TileBuilder = _build_tiles_by_slicing,
) -> DataFrame:
    """Generate pairs like ``generate_pairs`` from each row's ``entries`` array.

    The array must hold sorted structs whose first field is the item. No Spark job is triggered, so
    ``lists`` may be a streaming DataFrame.
    """
    return _explode_tiles_to_pairs(
        _tile_lists(lists, within, keep_repeats, tile_builder), within, touching
    )


def _tile_lists(
    lists: DataFrame,
    within: Sequence[str],
    keep_repeats: bool,
    tile_builder: TileBuilder,
    min_tasks: int = 1,
) -> DataFrame:
    item_col = lists.schema["entries"].dataType.elementType.names[0]
    entries = col("entries")
    deduplicated = concat("_firsts", F.slice(entries, -1, 1))
    sides = lists.withColumn("_firsts", first_movie_candidates(entries, item_col))
    sides = sides.withColumn("_seconds", entries if keep_repeats else deduplicated)
    return tile_builder(
        sides, within, max(min_tasks, get_shuffle_partitions(lists.sparkSession))
    )


def _explode_tiles_to_pairs(
    tiles: DataFrame, within: Sequence[str], touching: str | None = None
) -> DataFrame:
    fields = tiles.schema["_firsts"].dataType.elementType.names
    item_col = fields[0]
    second_entries = col("_seconds")
    if touching:
        tiles = tiles.withColumn(
            "_touched", F.filter(second_entries, lambda entry: entry[touching])
        )
        second_entries = when(col(f"{touching}_1"), second_entries).otherwise(
            col("_touched")
        )
    # Use inline_outer: with inline, Spark would evaluate each array again to check if it is empty.
    first_cols = _add_suffix(fields, 1)
    second_cols = _add_suffix(fields, 2)
    return (
        tiles.select("*", inline_outer("_firsts").alias(*first_cols))
        .select(*within, *first_cols, inline_outer(second_entries).alias(*second_cols))
        .filter(f"{item_col}_1 < {item_col}_2")
    )


def _generate_pairs_by_join(
    entries: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
    keep_repeats: bool,
    touching: str | None,
) -> DataFrame:
    """Generate the same pairs as ``generate_pairs_from_lists`` without collecting any group."""
    item_col, join_keys = fields[0], list(within)
    firsts, seconds = _build_join_sides(entries, within, fields, keep_repeats)
    if touching:
        join_keys.append("_first_touched")
        firsts = firsts.withColumn("_first_touched", col(touching))
        matching_flags = when(col(touching), lit([True, False])).otherwise(lit([True]))
        seconds = seconds.withColumn("_first_touched", explode(matching_flags))
    return (
        tiled_join(
            _suffix_non_key_columns(firsts, join_keys, 1),
            _suffix_non_key_columns(seconds, join_keys, 2),
            join_keys,
            right_copies="_copies_2",
        )
        .filter(f"{item_col}_1 < {item_col}_2")
        .withColumn("_copy", explode(sequence(lit(1), "_copies_2")))
        .select(*within, *_add_suffix(fields, 1), *_add_suffix(fields, 2))
    )


def _look_up_pairs(
    candidate_pairs: DataFrame,
    entries: DataFrame,
    within: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return the pairs of ``entries`` that match ``candidate_pairs``, at a cost linear in both."""
    first_col = f"{fields[0]}_1"
    second_col = f"{fields[0]}_2"
    max_entries = _get_max_entry_per_item(entries, within, fields)
    first_matches = lookup_join(
        candidate_pairs.select(first_col, second_col).distinct(),
        _suffix_non_key_columns(max_entries, within, 1),
        [first_col],
    )
    return lookup_join(
        first_matches,
        _suffix_non_key_columns(max_entries, within, 2),
        [*within, second_col],
    )


def _build_join_sides(
    entries: DataFrame, within: Sequence[str], fields: Sequence[str], keep_repeats: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the first and second sides of the pair join; the second has a ``_copies`` count."""
    firsts = _get_max_entry_per_item(entries, within, fields)
    return firsts, (
        _bundle_duplicates(entries)
        if keep_repeats
        else firsts.withColumn("_copies", lit(1))
    )


def _get_max_entry_per_item(
    entries: DataFrame, within: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    by_item = entries.groupBy(*within, fields[0]).agg(
        F.max(struct(*fields)).alias("entry")
    )
    return materialize(by_item.select(*within, "entry.*"))


def _bundle_duplicates(entries: DataFrame) -> DataFrame:
    """Collapse identical rows into bundles with a ``_copies`` count.

    The count is capped at ``TILE_SIDE`` so that a heavily duplicated row spans multiple tiles.
    """
    count = col("count")
    start = col("_start")
    max_copies = lit(TILE_SIDE)
    bundles = entries.groupBy(*entries.columns).count()
    bundles = bundles.withColumn(
        "_start", explode(sequence(lit(0), count - 1, max_copies))
    )
    return materialize(
        bundles.withColumn("_copies", least(count - start, max_copies)).drop("count")
    )


def symmetrize_pairs(pairs: DataFrame, **aliases: tuple[str, str]) -> DataFrame:
    """Return two rows per pair, one for each direction.

    ``movie_id=("a", "b")`` renames ``movie_id_1`` and ``movie_id_2`` to ``a`` and ``b`` in one row
    and to ``b`` and ``a`` in the other.
    """

    def build_directed_pair(*sides: int) -> Column:
        return struct(
            *(
                col(f"{prefix}_{side}").alias(name)
                for prefix, output_names in aliases.items()
                for side, name in zip(sides, output_names)
            )
        )

    directed_pairs = pairs.select(
        "*", inline(array(build_directed_pair(1, 2), build_directed_pair(2, 1)))
    )
    return directed_pairs.drop(
        *(f"{prefix}_{side}" for prefix in aliases for side in (1, 2))
    )
