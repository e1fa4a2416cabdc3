"""Algorithms on the co-rating graph, where nodes are movies and edges join movies with common raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from doublebill.operators.graphs import (
    connected_components,
    sending_along,
    sending_through_raters,
    summing_along,
)
from doublebill.operators.joins import lookup_join, with_group_size
from doublebill.operators.pairs import symmetrize_pairs, generate_partitioned_pairs
from doublebill.operators.ranking import add_row_positions
from doublebill.operators.ratings import complete, get_highest_ratings, filter_in_range
from doublebill.operators.solver import solve
from doublebill.operators.support import compute_audience_overlaps, count_common_raters
from doublebill.schemas import PAIR_KEY, RATINGS_SCHEMA, USER_MOVIE_KEY
from doublebill.sources.scratch import materialize

# Broadcast up to this many ids, so their ratings can be looked up without a shuffle.
MOST_BROADCAST_IDS = 500_000


def _build_edges(pairs: DataFrame) -> DataFrame:
    weighted_pairs = pairs.select(*PAIR_KEY, col("n_raters").alias("weight"))
    return materialize(symmetrize_pairs(weighted_pairs, movie_id=("source", "target")))


def _build_nodes(movies: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each movie as a ``node`` with its degree ``n_links`` and total ``weight`` (null if isolated)."""
    movie_nodes = movies.toDF("node").withColumn("weight", lit(None))
    by_node = movie_nodes.union(edges.select("source", "weight")).groupBy("node")
    return by_node.agg(
        count("weight").alias("n_links"), F.sum("weight").alias("weight")
    )


def find_movie_components(
    ratings: DataFrame, min_raters: int = 2, min_similarity: float = 0.1
) -> DataFrame:
    """Return each rated movie's connected component, linking movies with high audience overlap."""
    edges = _build_edges(
        compute_audience_overlaps(complete(ratings), min_raters, min_similarity)
    )
    undirected_edges = (
        edges.filter("source < target")
        .select("source", "target")
        .toDF("node_1", "node_2")
    )
    components = (
        _build_nodes(complete(ratings).select("movie_id"), edges)
        .join(connected_components(undirected_edges), "node", "left")
        .select("node", coalesce("component", "node"), "n_links")
        .toDF("movie_id", "family_id", "n_links")
    )
    with_sizes = with_group_size(materialize(components), "family_id", "family_size")
    return with_sizes.select("movie_id", "family_id", "family_size", "n_links")


def detect_communities(
    ratings: DataFrame,
    min_raters: int = 3,
    min_similarity: float = 0.05,
    iterations: int = 10,
) -> DataFrame:
    """Assign each rated movie a community by synchronous label propagation weighted by common raters.

    Each movie gets a self-loop with its maximum edge weight, which prevents labels from oscillating
    between two adjacent movies. Ties are broken by the smallest label.
    """
    edges = _build_edges(
        compute_audience_overlaps(complete(ratings), min_raters, min_similarity)
    )
    self_loops = materialize(
        edges.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    labels = self_loops.select("source", "source").toDF("node", "label")
    top_label = F.min(struct(-col("votes"), "label"))["label"].alias("label")
    with sending_along(
        edges.unionByName(self_loops.withColumn("target", col("source")))
    ) as propagate:
        for _ in range(iterations):
            votes = (
                propagate(labels)
                .groupBy("node", "label")
                .agg(F.sum("weight").alias("votes"))
            )
            labels = materialize(
                votes.groupBy("node").agg(top_label), superseding=labels
            )

    rated_movies = complete(ratings).select("movie_id").distinct()
    communities = rated_movies.join(
        labels.toDF("movie_id", "label"), "movie_id", "left"
    )
    communities = communities.withColumn("community_id", coalesce("label", "movie_id"))
    with_sizes = with_group_size(communities, "community_id", "community_size")
    return with_sizes.select("movie_id", "community_id", "community_size")


def pagerank(
    ratings: DataFrame,
    min_raters: int = 2,
    damping: float = 0.85,
    relative_error: float = 5e-4,
) -> DataFrame:
    """Return each rated movie's weighted PageRank, with every score accurate to ``relative_error``.

    Edges are undirected, so visits per unit of edge weight satisfy a symmetric linear system, which
    converges in far fewer iterations than power iteration. A residual of r bounds the relative
    error of every visit count by r. Movie ids are first mapped to integer indices, so neither pair
    generation nor the solver has to process the original ids.
    """
    user_movies = complete(ratings).select(*USER_MOVIE_KEY)
    movie_index = add_row_positions(
        user_movies.select("movie_id").distinct(), [], ["movie_id"]
    )
    movie_index = materialize(movie_index.toDF("movie_id", "node"))
    indexed = (
        lookup_join(user_movies, movie_index, ["movie_id"])
        .select("user_id", "node")
        .toDF(*USER_MOVIE_KEY)
    )
    pairs = generate_partitioned_pairs(materialize(indexed), min_groups=min_raters)
    pair_counts = materialize(count_common_raters(pairs, min_raters))
    edges = symmetrize_pairs(
        pair_counts.withColumnRenamed("n_raters", "weight"),
        movie_id=("source", "target"),
    )
    nodes = materialize(_build_nodes(movie_index.select("node"), edges))
    # The equation for an isolated node is satisfied from the start.
    system = nodes.select(
        "node",
        coalesce("weight", lit(1)).alias("diagonal"),
        expr("int(n_links > 0) AS target"),
        lit(relative_error / 2).alias("tolerance"),
    )
    damped_value = (damping * col("value")).alias("value")
    with summing_along(edges, movie_index.count()) as propagate:
        solution = solve(
            system, lambda values: propagate(values).select("node", damped_value)
        )

    visits = coalesce(col("weight") * col("value"), lit(1.0))
    node_visits = nodes.join(solution, "node").withColumn("visits", visits)
    score = col("visits") / node_visits.agg(F.sum("visits")).scalar()
    return node_visits.join(movie_index, "node").select(
        "movie_id", "n_links", score.alias("pagerank")
    )


def compute_strength_scores(
    ratings: DataFrame, damping: float = 0.5, tolerance: float = 2e-5
) -> DataFrame:
    """Score each movie as its mean rating margin over co-rated movies plus their damped mean strength.

    A rater's pairwise comparisons reduce to sums over their history, so no pairs are generated.
    """
    deduped_ratings = get_highest_ratings(filter_in_range(ratings))
    user_stats = deduped_ratings.groupBy("user_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    enriched_ratings = materialize(
        lookup_join(deduped_ratings, user_stats.filter("n > 1"), ["user_id"])
    )
    n_comparisons = F.sum(col("n") - 1)
    system = materialize(
        enriched_ratings.groupBy(col("movie_id").alias("node")).agg(
            n_comparisons.alias("n_comparisons"),
            # The sum propagated through the raters includes the movie's own strength, once per rater.
            (n_comparisons + damping * count("*")).alias("diagonal"),
            expr("sum(rating * n - total) AS target"),
            (n_comparisons * (1 - damping) * tolerance).alias("tolerance"),
        )
    )
    user_movie_edges = enriched_ratings.select(
        *USER_MOVIE_KEY, lit(damping).alias("weight")
    )
    with sending_through_raters(user_movie_edges) as propagate:
        scores = system.select("node", "n_comparisons").join(
            solve(system, propagate), "node"
        )
    return scores.toDF("movie_id", "n_comparisons", "strength")


def extract_k_core(
    ratings: DataFrame, min_movies: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum degree.

    Users and movies below the minimum are pruned until none remain. Each iteration rewrites only
    the degree table: every rating of a pruned node decrements the degree of its other endpoint.
    """
    deduped_ratings = materialize(get_highest_ratings(ratings))

    def build_deltas(df: DataFrame, side: str, delta: int) -> DataFrame:
        return df.select(lit(side), side, lit(delta)).toDF("side", "id", "n")

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("side", "id").agg(F.sum("n").alias("n")).filter("n > 0")

    def select_side(nodes: DataFrame, side: str, degree_col: str = "n") -> DataFrame:
        return (
            nodes.filter(col("side") == side).select("id", "n").toDF(side, degree_col)
        )

    is_low_degree = col("n") < when(col("side") == "user_id", min_movies).otherwise(
        min_users
    )
    degrees = materialize(
        sum_deltas(
            build_deltas(deduped_ratings, "user_id", 1).union(
                build_deltas(deduped_ratings, "movie_id", 1)
            )
        )
    )
    while n_pruned := dict(
        degrees.filter(is_low_degree).groupBy("side").count().collect()
    ):
        deltas = degrees.filter(~is_low_degree)
        for side, other_side in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1]):
            if side in n_pruned:
                pruned = select_side(degrees.filter(is_low_degree), side)
                pruned = (
                    broadcast(pruned)
                    if n_pruned[side] <= MOST_BROADCAST_IDS
                    else pruned
                )
                deltas = deltas.union(
                    build_deltas(
                        lookup_join(deduped_ratings, pruned, [side], "left_semi"),
                        other_side,
                        -1,
                    )
                )
        degrees = materialize(sum_deltas(deltas), superseding=degrees)

    core = lookup_join(
        deduped_ratings, select_side(degrees, "user_id", "n_user_movies"), ["user_id"]
    )
    core = lookup_join(
        core, select_side(degrees, "movie_id", "n_movie_users"), ["movie_id"]
    )
    return core.select(*RATINGS_SCHEMA.names, "n_user_movies", "n_movie_users")
