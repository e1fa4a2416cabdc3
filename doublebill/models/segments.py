"""User segmentation by genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from doublebill.analytics.genres import main_genres
from doublebill.operators.joins import lookup_join
from doublebill.operators.ranking import add_row_positions
from doublebill.operators.ratings import get_distinct_user_movies
from doublebill.schemas import TEXT, make_struct
from doublebill.sources.scratch import materialize, create_scratch_folder
from doublebill.sources.tables import overwrite_table


def cluster_users_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    model_path: str,
    k: int = 10,
    min_movies: int = 5,
) -> DataFrame:
    """Cluster users with k-means on the share of each main genre in their histories.

    Writes the centroids to ``model_path`` as ``segment, genre, n_users, mean_share``. Returns
    ``user_id, n_movies, segment`` and ``distance``, the squared distance to the segment's centroid.
    """
    user_genres = lookup_join(
        get_distinct_user_movies(ratings), main_genres(movies), ["movie_id"]
    )
    genre_counts = user_genres.groupBy("user_id", "genre").count()
    user_totals = genre_counts.groupBy("user_id").agg(F.sum("count").alias("n_movies"))
    shares = genre_counts.join(
        user_totals.filter(col("n_movies") >= min_movies), "user_id"
    )
    shares = materialize(shares.withColumn("share", expr("count / n_movies")))

    segments = materialize(_assign_segments(_build_feature_vectors(shares), k))
    segment_sizes = segments.groupBy("segment").agg(count("*").alias("n_users"))
    segmented_shares = shares.join(segments, "user_id")
    centroids = segmented_shares.join(broadcast(segment_sizes), "segment").groupBy(
        "segment", "genre", "n_users"
    )
    centroids = overwrite_table(
        centroids.agg(expr("sum(share) / n_users AS mean_share")), model_path
    )

    # Start from the centroid's squared norm, then correct for the user's non-zero genres.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS from_zero")
    )
    return (
        lookup_join(segmented_shares, centroids, ["segment", "genre"])
        .join(broadcast(squared_norms), "segment")
        .groupBy("user_id", "n_movies", "segment")
        .agg(
            expr(
                "greatest(0, max(from_zero) + sum(share * (share - 2 * mean_share))) distance"
            )
        )
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build sparse ``user_id, features`` vectors by writing structs in the ``VectorUDT`` layout."""
    genre_index = add_row_positions(
        shares.select("genre").distinct(), [], ["genre"], size="n_genres"
    )
    sparse_entries = sort_array(collect_list(struct("position", "share"))).alias(
        "cells"
    )
    vector = expr(
        "named_struct('type', 0Y, 'size', int(n_genres), "
        "'indices', cast(cells.position AS array<int>), 'values', cells.share)"
    )
    path = f"{create_scratch_folder(shares.sparkSession)}/profiles"
    profiles = (
        lookup_join(shares, genre_index, ["genre"])
        .groupBy("user_id", "n_genres")
        .agg(sparse_entries)
    )
    profiles.select("user_id", vector.alias("features")).write.parquet(path)
    return shares.sparkSession.read.schema(
        make_struct(user_id=TEXT, features=VectorUDT())
    ).parquet(path)


def _assign_segments(features: DataFrame, k: int) -> DataFrame:
    if features.isEmpty():
        return features.select("user_id", lit(0).alias("segment"))
    kmeans = KMeans(
        k=k, seed=0, initSteps=4, tol=1e-3, maxIter=50, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")
