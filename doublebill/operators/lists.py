"""Co-rating lists: one row per movie pair, with its ``(user_id, rating_1, rating_2)`` entries.

A whole list must fit in one row. For pairs with too many raters, ``paged_co_ratings`` and the flat
``pair_ratings`` return the same entries in rows of bounded size.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from doublebill.functions.arithmetic import floor_div
from doublebill.functions.rendering import format_raters, report_line
from doublebill.operators.grouping import (
    Transform,
    collect_sorted,
    find_skewed_keys,
    split_by_skewed_keys,
)
from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import (
    build_partitioned_rating_pairs,
    pair_ratings,
    sample_pairs,
    tile_histories,
)
from doublebill.operators.ranges import bounds_of, deal_pairs, deal_tiles
from doublebill.operators.ranking import add_running_totals
from doublebill.operators.ratings import complete, get_highest_ratings
from doublebill.operators.stripes import (
    SHARD,
    get_pair_grouping_keys,
    estimate_num_tasks,
)
from doublebill.schemas import PAIR_KEY, RATER_SCHEMA
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize
from doublebill.sources.text import MAX_ORDERED_PARTS

# A list of this many entries takes a few megabytes.
SHORT_LIST_LIMIT = 100_000
_SAMPLED_PER_PART, _MOST_SAMPLED = 300, 1_000_000
# A map task only slices and packs tiles, so it can feed many output partitions.
_PARTS_PER_SENDER = 10

PairSampler = Callable[[int], DataFrame]


def _report_sort_order() -> list[Column]:
    return [desc(name) for name in PAIR_KEY]


def collect_raters(pairs: DataFrame) -> DataFrame:
    """Group pair rows into ``movie_id_1, movie_id_2, raters``, ascending by user, then rating."""
    needs_shuffle = SHARD not in pairs.columns
    return collect_sorted(
        pairs,
        get_pair_grouping_keys(pairs),
        RATER_SCHEMA.names,
        "raters",
        needs_shuffle,
    ).drop(SHARD)


def co_ratings(ratings: DataFrame) -> DataFrame:
    """Return, for every pair of movies, the users who rated both and their two ratings."""
    return collect_raters(build_partitioned_rating_pairs(ratings))


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode co-rating lists back into pair rows; the inverse of ``collect_raters``."""
    return lists.select(*PAIR_KEY, inline("raters"))


def summarize_lists(lists: DataFrame, length_col: str = "n_entries") -> DataFrame:
    """Replace the nested ``raters`` array with two flat columns: its size and formatted text."""
    other_cols = (name for name in lists.columns if name != "raters")
    size = F.size("raters").cast("long")
    return lists.select(
        *other_cols, size.alias(length_col), format_raters().alias("raters")
    )


def order_pairs(lists: DataFrame) -> DataFrame:
    """Sort lists in report order: descending by the first movie, then by the second."""
    return lists.orderBy(*_report_sort_order())


def format_pairs(lists: DataFrame) -> DataFrame:
    """Format each list as one ``report_line``."""
    return lists.select(report_line().alias("report_line"))


def build_report_lines(
    pairs: DataFrame, sampler: PairSampler | None = None, n_pairs: float = 0
) -> DataFrame:
    """Group, sort and format pair rows, using a single range shuffle for grouping and sorting.

    Spark would compute all pairs an extra time to choose the range bounds. Passing a ``sampler``,
    which returns roughly the requested number of random pairs, avoids this. ``n_pairs``, the
    estimated number of pair rows, is used to make each partition small enough to sort in memory.
    """
    num_partitions = _num_output_partitions(pairs, n_pairs)
    if sampler is None:
        return _format_sorted_lines(
            pairs.repartitionByRange(num_partitions, *_report_sort_order()), PAIR_KEY
        )
    return _format_sorted_lines(
        deal_pairs(
            pairs, _sample_range_bounds(sampler, num_partitions), num_partitions
        ),
        [*PAIR_KEY, "part"],
    )


def build_history_report_lines(histories: DataFrame, n_pairs: float) -> DataFrame:
    """Build report lines from histories without shuffling individual pair rows.

    Equivalent to ``build_report_lines`` on the roughly ``n_pairs`` rows of ``pair_histories``.
    """
    num_partitions = _num_output_partitions(histories, n_pairs)
    bounds = _sample_range_bounds(partial(sample_pairs, histories), num_partitions)
    tiles = tile_histories(histories, num_partitions // _PARTS_PER_SENDER)
    return _format_sorted_lines(
        deal_tiles(tiles, bounds, num_partitions), [*PAIR_KEY, "part"]
    )


def _num_output_partitions(df: DataFrame, n_pairs: float) -> int:
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), estimate_num_tasks(df, n_pairs)
    )
    return min(num_partitions, MAX_ORDERED_PARTS)


def _sample_range_bounds(sampler: PairSampler, num_partitions: int) -> Column:
    return bounds_of(
        sampler(min(_SAMPLED_PER_PART * num_partitions, _MOST_SAMPLED)), num_partitions
    )


def _format_sorted_lines(
    partitioned_pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lists = collect_sorted(
        partitioned_pairs, keys, RATER_SCHEMA.names, "raters", shuffle=False
    )
    return format_pairs(lists.sortWithinPartitions(*_report_sort_order()))


def get_co_ratings_for_movie(ratings: DataFrame, movie_id: str | Column) -> DataFrame:
    """Return ``movie_id, partner_id, raters`` for one movie, whose rating is always ``rating_1``.

    Repeated ratings are deduplicated by keeping the highest. No other pairs are generated.
    """
    movie_ratings = materialize(
        get_highest_ratings(ratings.filter(col("movie_id") == movie_id))
    )
    partner_ratings = ratings.select(
        "user_id", col("movie_id").alias("partner_id"), "rating"
    )
    pairs = (
        lookup_join(
            partner_ratings,
            movie_ratings.withColumnRenamed("rating", "rating_1"),
            ["user_id"],
        )
        .filter("partner_id != movie_id AND rating IS NOT NULL")
        .groupBy("movie_id", "partner_id", "user_id", "rating_1")
        .agg(F.max("rating").alias("rating_2"))
    )
    return collect_sorted(
        pairs, ["movie_id", "partner_id"], RATER_SCHEMA.names, "raters"
    )


def apply_by_list_length(
    pairs: DataFrame, ratings: DataFrame, short: Transform, long: Transform
) -> DataFrame:
    """Apply ``short`` to the pair rows whose list fits in one task, and ``long`` to the rest.

    A list's length is bounded by the number of ``ratings`` of its second movie. If that exceeds the
    limit, the pairs are sampled to separate the few long lists from a popular movie's short ones.
    """
    second_movies = ratings.select(col("movie_id").alias("movie_id_2"))
    if find_skewed_keys(second_movies, ["movie_id_2"], SHORT_LIST_LIMIT) is None:
        return short(pairs)
    skewed_keys = find_skewed_keys(
        pair_ratings(complete(ratings)), PAIR_KEY, SHORT_LIST_LIMIT
    )
    if skewed_keys is None:
        return short(pairs)
    non_skewed, skewed = split_by_skewed_keys(pairs, skewed_keys)
    return short(non_skewed).unionByName(long(skewed.drop(SHARD)))


def paged_co_ratings(ratings: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate co-rating lists into ``movie_id_1, movie_id_2, page_no, n_pages, raters`` rows.

    Short lists are collected and sliced. Long lists are paginated across tasks and never collected
    in full.
    """
    return apply_by_list_length(
        build_partitioned_rating_pairs(ratings),
        ratings,
        short=partial(_paginate_by_slicing, page_size=page_size),
        long=partial(_paginate_distributed, page_size=page_size),
    )


def _paginate_by_slicing(pairs: DataFrame, page_size: int) -> DataFrame:
    page = F.slice("raters", (col("page_no") - 1) * page_size + 1, page_size)
    n_pages = ceil(F.size("raters") / page_size).cast("int")
    pages = collect_raters(pairs).withColumn(
        "page_no", explode(sequence(lit(1), n_pages))
    )
    return pages.select(
        *PAIR_KEY, "page_no", n_pages.alias("n_pages"), page.alias("raters")
    )


def _paginate_distributed(pairs: DataFrame, page_size: int) -> DataFrame:
    entry_counts = pairs.groupBy(*PAIR_KEY, *RATER_SCHEMA.names).count()
    with_offsets = add_running_totals(
        entry_counts, PAIR_KEY, RATER_SCHEMA.names, entries=col("count")
    )
    start = col("entries_before")
    page = col("page")
    end = start + col("count")
    page_range = sequence(floor_div(start, page_size), floor_div(end - 1, page_size))
    copies_on_page = least(end, (page + 1) * page_size) - greatest(
        start, page * page_size
    )
    entries = array_repeat(struct(*RATER_SCHEMA.names), copies_on_page.cast("int"))
    return (
        with_offsets.withColumn("page", explode(page_range))
        .withColumn("page_no", (page + 1).cast("int"))
        .withColumn("n_pages", ceil(col("entries_total") / page_size).cast("int"))
        .repartition(*PAIR_KEY, "page_no")
        .groupBy(*PAIR_KEY, "page_no", "n_pages")
        .agg(sort_array(flatten(collect_list(entries))).alias("raters"))
    )
