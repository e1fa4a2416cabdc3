"""Collect groups into arrays, and detect skewed keys whose groups are too large to collect."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, try_divide

from doublebill.operators.joins import lookup_join
from doublebill.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Expected sample size for a group at the limit; enough to reliably detect one twice that size.
_EXPECTED_SAMPLES_AT_LIMIT = 200


def collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    shuffle: bool = True,
) -> DataFrame:
    """Return one row per key, with its ``fields`` collected into a sorted array of structs.

    Partial aggregation does not shrink arrays, so the raw rows are shuffled instead. Pass
    ``shuffle=False`` if ``df`` is already partitioned by ``keys``.
    """
    partitioned = df.repartition(*keys) if shuffle else df
    grouped = partitioned.sortWithinPartitions(*keys).groupBy(*keys)
    return grouped.agg(sort_array(collect_list(struct(*fields))).alias(output_col))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys with more than about ``limit`` rows, or ``None`` if there are none.

    ``pair_share`` is each key's fraction of all within-group pairs. The result is only used to
    choose between equivalent execution strategies, so sampled estimates are sufficient.
    """
    sample_rate = _EXPECTED_SAMPLES_AT_LIMIT / max(limit, _EXPECTED_SAMPLES_AT_LIMIT)
    sample_counts = df.select(*keys).sample(sample_rate, seed=0).groupBy(*keys).count()
    skewed_keys = sample_counts.filter(col("count") > limit * sample_rate)
    if skewed_keys.isEmpty():
        return None
    n_pairs = col("count") * (col("count") - 1.0)
    pair_share = try_divide(n_pairs, sample_counts.agg(F.sum(n_pairs)).scalar())
    return materialize(skewed_keys.select(*keys, pair_share.alias("pair_share")))


def split_by_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows, given the output of ``find_skewed_keys``."""
    keys = skewed_keys.drop("pair_share")
    non_skewed, skewed = (
        lookup_join(df, keys, keys.columns, how) for how in ("left_anti", "left_semi")
    )
    return non_skewed.select(*df.columns), skewed.select(*df.columns)
