"""Baseline rating predictor: the global mean plus a user bias and a movie bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from doublebill.operators.graphs import sending_through_raters
from doublebill.operators.joins import lookup_join
from doublebill.operators.solver import solve
from doublebill.schemas import DOUBLE, RATINGS_SCHEMA, TEXT, USER_MOVIE_KEY, make_struct
from doublebill.sources.scratch import materialize, scratch_scope
from doublebill.sources.tables import overwrite_table


def fit_global_mean(train: DataFrame, model_path: str) -> DataFrame:
    """Save the mean rating to ``model_path``; return mean-centred ``user_id, movie_id, offset``."""
    (mean,) = overwrite_table(
        train.agg(avg("rating").alias("mean")), f"{model_path}/mean"
    ).first()
    return train.select(
        *USER_MOVIE_KEY, (col("rating") - (mean or 0.0)).alias("offset")
    )


def fit_biases(
    train: DataFrame, model_path: str, penalty: float = 5.0, tolerance: float = 2e-4
) -> None:
    """Fit the baseline and write its ``mean``, ``users`` and ``movies`` tables to ``model_path``.

    The biases minimise the squared training error with L2 regularization of strength ``penalty``,
    and each is accurate to within ``tolerance``. User biases have a closed form given the movie
    biases, so only the movie biases are solved for.
    """
    with scratch_scope(train.sparkSession):
        offsets = fit_global_mean(train, model_path)
        shrinkage = 1 / (count("*") + penalty)
        users = offsets.groupBy("user_id").agg(
            shrinkage.alias("weight"), F.sum("offset").alias("sum")
        )
        entries = materialize(lookup_join(offsets, users, ["user_id"]))
        linear_system = entries.groupBy(col("movie_id").alias("node")).agg(
            (count("*") + penalty).alias("diagonal"),
            expr("sum(offset - weight * sum) AS target"),
            # The matrix is diagonally dominant, and each row's dominance margin bounds the error.
            (penalty * (1 + F.sum("weight")) * tolerance).alias("tolerance"),
        )
        with sending_through_raters(entries) as propagate:
            solution = solve(materialize(linear_system), propagate)

        movies = overwrite_table(
            solution.toDF("movie_id", "bias"), f"{model_path}/movies"
        )
        user_bias = (expr("sum(offset - bias)") * shrinkage).alias("bias")
        users = (
            lookup_join(offsets, movies, ["movie_id"]).groupBy("user_id").agg(user_bias)
        )
        overwrite_table(users, f"{model_path}/users")


def predict_from_biases(ratings: DataFrame, model_path: str) -> DataFrame:
    """Return ``ratings`` with a ``prediction`` column. Unknown users and movies get zero bias."""
    spark = ratings.sparkSession
    prediction = (
        spark.read.schema(make_struct(mean=DOUBLE))
        .parquet(f"{model_path}/mean")
        .scalar()
    )
    for entity in ("user", "movie"):
        schema = make_struct(**{f"{entity}_id": TEXT, "bias": DOUBLE})
        biases = spark.read.schema(schema).parquet(f"{model_path}/{entity}s")
        ratings = lookup_join(
            ratings,
            biases.toDF(f"{entity}_id", f"{entity}_bias"),
            [f"{entity}_id"],
            "left",
        )
        prediction += coalesce(f"{entity}_bias", lit(0.0))
    return ratings.select(*RATINGS_SCHEMA.names, prediction.alias("prediction"))
