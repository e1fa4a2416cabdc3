"""Size and cardinality estimates for planning a full run."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from doublebill.operators.joins import lookup_join
from doublebill.operators.pairs import pair_rated_movies, generate_pairs
from doublebill.operators.ranking import add_running_totals
from doublebill.operators.ratings import complete, get_distinct_user_movies
from doublebill.operators.stripes import get_pair_grouping_keys
from doublebill.operators.support import count_common_raters, with_audience_size
from doublebill.schemas import PAIR_KEY, USER_MOVIE_KEY
from doublebill.sources.scratch import materialize

# Delimiter bytes per report entry (including its trailing comma or bracket) and for the rest of a line.
ENTRY_DELIMITER_BYTES = len("(,,),")
LINE_DELIMITER_BYTES = len("(,)\t[\n")


def estimate_report_size(
    ratings: DataFrame, standard_error: float = 0.007
) -> DataFrame:
    """Return one row with the report's exact ``n_entries`` and estimated ``est_lines`` and ``est_bytes``.

    Entry counts and sizes are computed from running totals. Lines are sampled: movies are hashed
    into c buckets (the ``colour`` column) and paired only within a bucket, which keeps 1/c of the
    pairs. For L lines the relative standard error is sqrt((c - 1) / L), so c is the largest value
    that meets ``standard_error`` given a lower bound on L. If it is 0, all pairs are counted.
    """
    n_copies = col("copies")
    movies_before = col("movies_before")
    user_movie_stats = (
        complete(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            count("*").alias("copies"),
            F.sum(_byte_length(col("rating"))).alias("all_digits"),
            _byte_length(F.max("rating")).alias("lead_digits"),
        )
    )
    running_totals = add_running_totals(
        user_movie_stats,
        ["user_id"],
        ["movie_id"],
        movies=lit(1),
        digits=col("lead_digits"),
    )
    bytes_as_second = col("all_digits") + n_copies * (
        _byte_length(col("user_id")) + ENTRY_DELIMITER_BYTES
    )
    movie_totals = running_totals.groupBy("movie_id").agg(
        F.sum(n_copies * movies_before).alias("entries"),
        F.sum(movies_before * bytes_as_second + n_copies * col("digits_before")).alias(
            "entry_bytes"
        ),
        F.max(movies_before).alias("lines_at_least"),
    )
    totals = movie_totals.groupBy().sum("entries", "entry_bytes", "lines_at_least")
    n_entries, entry_bytes, min_lines = totals.fillna(0).first()

    n_buckets = 1 + math.floor(min_lines * standard_error**2)
    bucket = pmod(xxhash64("movie_id"), n_buckets).alias("colour")
    bucketed = complete(ratings).select(*USER_MOVIE_KEY, bucket)
    sampled_pairs = (
        generate_pairs(bucketed, within=["user_id", "colour"])
        .select(*PAIR_KEY)
        .distinct()
    )
    line_bytes = coalesce(
        F.sum(_byte_length(concat(*PAIR_KEY)) + LINE_DELIMITER_BYTES), lit(0)
    )
    return sampled_pairs.agg(
        lit(n_entries).cast("long").alias("n_entries"),
        (count("*") * n_buckets).alias("est_lines"),
        (line_bytes * n_buckets + entry_bytes).alias("est_bytes"),
    )


def _byte_length(value: Column) -> Column:
    return octet_length(value.cast("string"))


def estimate_partner_counts(ratings: DataFrame, precision: int = 11) -> DataFrame:
    """Return each movie's ``n_raters`` and its estimated number of co-rated movies, ``est_partners``.

    Builds a HyperLogLog sketch of each user's history with ``2**precision`` registers (default:
    2.3% standard error), then merges the sketches of each movie's raters. No pairs are generated.
    """
    user_movies = get_distinct_user_movies(ratings)
    # Hash the ids because sketches ignore empty strings, which are valid movie ids.
    sketch = hll_sketch_agg(xxhash64("movie_id"), precision).alias("movies")
    partner_count = hll_sketch_estimate(hll_union_agg("movies")) - 1
    return (
        lookup_join(
            user_movies, user_movies.groupBy("user_id").agg(sketch), ["user_id"]
        )
        .groupBy("movie_id")
        .agg(count("*").alias("n_raters"), partner_count.alias("est_partners"))
    )


def find_heavy_hitter_pairs(
    ratings: DataFrame, share_denominator: int = 100_000, min_raters: int = 10
) -> DataFrame:
    """Return pairs with at least ``1 / share_denominator`` of all co-ratings, with ``est_raters``.

    The support threshold is computed from history lengths alone and grows with the data, so few
    movies have enough raters to meet it. Only those are paired, which makes exact counting cheap.
    """
    user_movies = materialize(get_distinct_user_movies(ratings))
    history_lengths = user_movies.groupBy("user_id").count()
    (n_co_ratings,) = (
        history_lengths.agg(expr("sum(count * (count - 1) div 2) AS total"))
        .fillna(0)
        .first()
    )
    min_support = max(min_raters, math.ceil(n_co_ratings / share_denominator))
    frequent_items = materialize(
        with_audience_size(user_movies, min_support).drop("audience")
    )
    heavy_hitters = count_common_raters(
        generate_pairs(frequent_items, min_groups=min_support), min_support
    )
    return heavy_hitters.withColumnRenamed("n_raters", "est_raters")


def compute_size_quantiles(
    ratings: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return quantiles of movies per user, raters per movie and raters per pair.

    Quantiles are computed from a histogram, which stays small because n distinct sizes require at
    least n(n+1)/2 input rows.
    """
    user_movies = get_distinct_user_movies(ratings)
    pairs = pair_rated_movies(ratings)
    groups = {
        "user_movies": user_movies.groupBy("user_id"),
        "movie_raters": user_movies.groupBy("movie_id"),
        "pair_raters": pairs.groupBy(*get_pair_grouping_keys(pairs)),
    }
    sizes = (group.count().select(lit(name), "count") for name, group in groups.items())
    histogram = (
        reduce(DataFrame.union, sizes)
        .toDF("measure", "size")
        .groupBy("measure", "size")
    )
    measure_window = Window.partitionBy("measure")
    reaches_quantile = col("at_or_below") * 1000 >= col("n_values") * col("per_mille")
    return (
        histogram.count()
        .withColumn("at_or_below", F.sum("count").over(measure_window.orderBy("size")))
        .withColumn("n_values", F.sum("count").over(measure_window))
        .withColumn("per_mille", explode(lit(list(per_mille))))
        .groupBy("measure", "per_mille")
        .agg(
            F.min(when(reaches_quantile, col("size"))).alias("est_size"),
            F.max("n_values").alias("n_values"),
            F.max("size").alias("max_size"),
        )
    )
