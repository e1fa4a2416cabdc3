"""Re-identification risk of sharing co-rating lists, and a differentially private alternative."""

import hashlib
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    cos,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    octet_length,
    sha2,
    sqrt,
    substring,
)

from doublebill.functions.evaluation import evaluate_once
from doublebill.operators.joins import lookup_join, with_group_size
from doublebill.operators.pairs import generate_partitioned_pairs, generate_pairs
from doublebill.operators.ratings import get_highest_ratings, get_distinct_user_movies
from doublebill.operators.stripes import get_pair_grouping_keys
from doublebill.operators.support import with_audience_size
from doublebill.schemas import PAIR_KEY
from doublebill.sources.scratch import materialize

# Weights are summed as integer multiples of this unit, so the result is independent of row order.
_WEIGHT_UNIT = 2.0**-30


def compute_reidentification_risk(ratings: DataFrame) -> DataFrame:
    """Count the movie pairs that uniquely identify each user. Duplicates keep the highest rating.

    Of a user's ``n_pairs``, ``n_unique_pairs`` have no other rater, and ``n_unique_rated_pairs``
    have no other rater with the same two ratings. ``risk`` is the latter as a fraction of
    ``n_pairs``, or null if there are none. Pairs that cannot have a second rater are never
    generated and count as unique.
    """
    deduped_ratings = materialize(get_highest_ratings(ratings))
    user_pair_counts = deduped_ratings.groupBy("user_id").agg(
        expr("count(*) * (count(*) - 1) DIV 2 AS n_pairs")
    )
    shared_movie_ratings = materialize(
        with_audience_size(deduped_ratings, at_least=2).select(*deduped_ratings.columns)
    )
    pairs = generate_partitioned_pairs(shared_movie_ratings, min_groups=2)

    def has_other_raters(*match_cols: str) -> Column:
        return (
            count("*").over(
                Window.partitionBy(*get_pair_grouping_keys(pairs), *match_cols)
            )
            > 1
        )

    # This order lets both windows share a single sort.
    flagged_pairs = pairs.withColumn(
        "common_rated", has_other_raters("rating_1", "rating_2")
    )
    flagged_pairs = flagged_pairs.withColumn("common", has_other_raters())
    count_aggs = (count_if(name).alias(name) for name in ("common", "common_rated"))
    return user_pair_counts.join(
        flagged_pairs.groupBy("user_id").agg(*count_aggs), "user_id", "left"
    ).selectExpr(
        "user_id",
        "n_pairs",
        "n_pairs - coalesce(common, 0) AS n_unique_pairs",
        "n_pairs - coalesce(common_rated, 0) AS n_unique_rated_pairs",
        "try_divide(n_unique_rated_pairs, n_pairs) AS risk",
    )


def compute_private_pairs(
    ratings: DataFrame, seed: str, noise_stddev: float = 1.0, threshold: float = 8.0
) -> DataFrame:
    """Return ``movie_id_1, movie_id_2, noisy_weight`` for pairs whose noisy weight meets ``threshold``.

    A user with p pairs contributes ``1 / sqrt(p)`` to each, so the L2 sensitivity is 1 however many
    movies they rated. Each pair then gets Gaussian noise with standard deviation ``noise_stddev``
    (the weighted Gaussian mechanism of Gopi et al., "Differentially private set union", 2020).

    The noise is derived from a SHA-256 hash of the secret ``seed`` and the pair, so it is identical
    across reruns and task retries. Use a new seed when the ratings change: with the same seed, the
    noise cancels out in the difference between two outputs. A key derived from the seed is visible
    in Spark's query plans and event logs.
    """
    if not seed:
        raise ValueError("The noise needs a secret seed")
    user_movies = with_group_size(
        materialize(get_distinct_user_movies(ratings)), "user_id", "n", at_least=2
    )
    weight_units = floor(1 / sqrt(col("n") * (col("n") - 1) / 2) / _WEIGHT_UNIT)
    weights = generate_pairs(materialize(user_movies), within=["user_id", "n"]).groupBy(
        *PAIR_KEY
    )
    weights = weights.agg((F.sum(weight_units) * _WEIGHT_UNIT).alias("weight"))

    key = lit(hashlib.sha256(seed.encode()).hexdigest())
    digest = sha2(concat_ws(":", key, *map(octet_length, PAIR_KEY), *PAIR_KEY), 256)
    noisy_weight = col("weight") + noise_stddev * _standard_normal(col("digest"))
    noisy_pairs = weights.withColumn("digest", evaluate_once(digest)).select(
        *PAIR_KEY, noisy_weight.alias("noisy_weight")
    )
    return noisy_pairs.filter(col("noisy_weight") >= threshold)


def _standard_normal(digest: Column) -> Column:
    """Apply the Box-Muller transform to two 52-bit uniform values taken from a hex digest."""
    u1, u2 = (
        (conv(substring(digest, pos, 13), 16, 10).cast("long") + 0.5) / 2**52
        for pos in (1, 14)
    )
    return sqrt(-2 * log(u1)) * cos(2 * math.pi * u2)
