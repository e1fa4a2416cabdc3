"""Matrix factorization with biases, using alternating least squares (ALS).

MLlib's ALS requires 32-bit ids and holds all ratings of a movie in one task. Here ids remain
strings and the normal equations are plain sums, so a popular movie is aggregated across all tasks.
The ratings are partitioned once per side; each iteration then joins the factor vectors to them.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, pandas_udf, size
from pyspark.sql.types import ArrayType

from doublebill.functions.vectors import dot, hashed_vector
from doublebill.models.biases import fit_global_mean
from doublebill.operators.graphs import sending_along
from doublebill.operators.grouping import Transform, find_skewed_keys
from doublebill.operators.joins import lookup_join
from doublebill.operators.ratings import clamp_to_scale
from doublebill.operators.sifting import annotate
from doublebill.operators.stripes import estimate_num_tasks
from doublebill.schemas import DOUBLE, RATINGS_SCHEMA
from doublebill.sources.scratch import materialize, scratch_scope
from doublebill.sources.tables import overwrite_table

BIAS_PENALTY = 2.0
# A row of partial sums takes about as many bytes as this many ratings with their vectors.
_RATINGS_PER_SUM = 4


def fit_factors(
    train: DataFrame,
    model_path: str,
    rank: int = 6,
    iterations: int = 5,
    penalty: float = 0.3,
) -> None:
    """Fit the model and write its ``mean``, ``users`` and ``movies`` tables to ``model_path``.

    Each user and movie gets a ``bias`` and ``factors``. ``penalty`` is the L2 regularization
    strength for a factor vector, scaled by its number of ratings.
    """
    with scratch_scope(train.sparkSession):
        offsets = fit_global_mean(train, model_path)
        movies = offsets.groupBy("movie_id").agg(
            (F.sum("offset") / (count("*") + BIAS_PENALTY)).alias("bias"),
            hashed_vector("movie_id", rank).alias("factors"),
        )
        fit, users = _least_squares_agg(rank, penalty), None
        width = estimate_num_tasks(offsets, 2 * offsets.count())
        with (
            _prepare_als_step(offsets, "user_id", "movie_id", fit, width) as fit_users,
            _prepare_als_step(offsets, "movie_id", "user_id", fit, width) as fit_movies,
        ):
            for _ in range(iterations):
                users = materialize(fit_users(movies), superseding=users)
                movies = materialize(fit_movies(users), superseding=movies)
        overwrite_table(users, f"{model_path}/users")
        overwrite_table(movies, f"{model_path}/movies")


@contextmanager
def _prepare_als_step(
    offsets: DataFrame, key: str, other: str, fit: Column, width: int
) -> Iterator[Transform]:
    """Yield a function that refits every ``key`` given a table of the ``other`` side's vectors.

    Map-side aggregation is used only for skewed keys, which have several ratings in each of the
    ``width`` tasks. For other keys, the partial sums would be larger than the ratings themselves.
    """
    edges = offsets.select(other, key, "offset").toDF("source", "target", "offset")
    skewed_keys = find_skewed_keys(edges, ["target"], _RATINGS_PER_SUM * width)
    if skewed_keys is not None:
        edges = annotate(
            edges, skewed_keys.select("target", lit(True).alias("busy")), ["target"]
        )

    with sending_along(edges, width) as propagate:

        def refit(vectors: DataFrame) -> DataFrame:
            ratings = propagate(
                vectors.withColumnRenamed(other, "node")
            ).withColumnRenamed("node", key)
            if skewed_keys is None:
                return _refit_factors(ratings.repartition(width, key), key, fit)
            non_skewed = ratings.where("busy IS NULL").repartition(width, key)
            return _refit_factors(non_skewed, key, fit).union(
                _refit_factors(ratings.where("busy"), key, fit)
            )

        yield refit


def _least_squares_agg(rank: int, penalty: float) -> Column:
    """Build an aggregate that fits a bias and factors to ``offset``, with the other side fixed."""
    row_idx, col_idx = np.triu_indices(rank + 1)
    features = [lit(1.0), *(col("factors")[i] for i in range(rank))]
    xtx = array(*(F.sum(features[i] * features[j]) for i, j in zip(row_idx, col_idx)))
    xty = array(*(F.sum(x * (col("offset") - col("bias"))) for x in features))

    @pandas_udf(ArrayType(DOUBLE))
    def solve_normal_equations(xtx: pd.Series, xty: pd.Series) -> pd.Series:
        matrices = np.empty((len(xtx), rank + 1, rank + 1))
        matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = np.stack(xtx)
        n_ratings = matrices[:, :1, :1]
        matrices = matrices + n_ratings * np.diag([0] + [penalty] * rank)
        matrices[:, 0, 0] += BIAS_PENALTY
        return pd.Series(
            list(np.linalg.solve(matrices, np.stack(xty)[..., None])[..., 0])
        )

    return solve_normal_equations(xtx, xty)


def _refit_factors(ratings: DataFrame, key: str, fit: Column) -> DataFrame:
    fitted = ratings.groupBy(key).agg(fit.alias("fit"))
    param_cols = col("fit")[0].alias("bias"), F.slice("fit", 2, size("fit")).alias(
        "factors"
    )
    return fitted.select(key, *param_cols)


def predict_from_factors(ratings: DataFrame, model_path: str) -> DataFrame:
    """Return ``ratings`` with a ``prediction`` column, clamped to the rating scale.

    Terms for unknown users and movies default to 0.
    """
    spark = ratings.sparkSession
    for entity in ("user", "movie"):
        params = spark.read.parquet(f"{model_path}/{entity}s")
        prefixed_params = params.toDF(
            f"{entity}_id", f"{entity}_bias", f"{entity}_factors"
        )
        ratings = lookup_join(ratings, prefixed_params, [f"{entity}_id"], "left")
    terms = "user_bias", "movie_bias", dot("user_factors", "movie_factors")
    mean = spark.read.parquet(f"{model_path}/mean").scalar()
    estimate = mean + sum(coalesce(term, lit(0.0)) for term in terms)
    return ratings.select(
        *RATINGS_SCHEMA.names, clamp_to_scale(estimate).alias("prediction")
    )
