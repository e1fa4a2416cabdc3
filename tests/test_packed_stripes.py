"""Check that stripes are shuffled in packed form and that packing preserves all IDs and values."""

import pytest
from pyspark.sql.functions import lit
from doublebill.operators.lists import co_ratings, collect_raters
from doublebill.operators.pairs import generate_partitioned_pairs, pair_latest_ratings
from doublebill.schemas import RATINGS_SCHEMA
from doublebill.sources.scratch import materialize
from tests.helpers import (
    INT_MAX,
    INT_MIN,
    at,
    expected_rater_lists,
    rows,
    get_shuffle_metric,
)

N_PAIR_ROWS = 2 * 200 * 199 // 2


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings from two users who rated the same 200 movies."""
    columns = "string(id % 2)", "string(10000000 + id DIV 2)", "int(id % 9)"
    return materialize(
        spark.range(400).selectExpr(*columns).toDF(*RATINGS_SCHEMA.names)
    )


def test_shuffle_size_is_under_eight_bytes_per_rater_list_entry(ratings):
    assert get_shuffle_metric(co_ratings(ratings), "dataSize") < 8 * N_PAIR_ROWS


def test_packing_preserves_edge_case_ids_and_ratings(spark):
    # Synthetic edge-case IDs. Several contain the digits E and F when hex-encoded.
    movies = [
        "",
        "0",
        "00",
        "07",
        "7",
        "7\n",
        " 7",
        "A",
        "B",
        "E1",
        "F",
        "/",
        ".0",
        "\0",
        "٧",
        "🎬",
    ]
    values = [INT_MIN, -1, 0, 10, INT_MAX]
    input_rows = [
        ("ann", movie, values[n % 5])
        for n, movie in enumerate([*movies, "\ufeff", "\u0e01"])
    ]
    assert rows(
        co_ratings(spark.createDataFrame(input_rows, RATINGS_SCHEMA))
    ) == expected_rater_lists(input_rows)


def test_null_value_keeps_its_position_in_stripe(spark):
    entries_df = spark.createDataFrame(
        [("u", "A", 1), ("u", "B", None), ("u", "C", 3)], RATINGS_SCHEMA
    )
    pairs_df = generate_partitioned_pairs(entries_df).select(
        "movie_id_1", "movie_id_2", "rating_2"
    )
    assert rows(pairs_df) == [("A", "B", None), ("A", "C", 3), ("B", "C", 3)]


def test_latest_ratings_are_shuffled_packed_without_timestamps(ratings):
    rater_lists_df = collect_raters(
        pair_latest_ratings(ratings.withColumn("rated_at", lit(at())))
    )
    assert get_shuffle_metric(rater_lists_df, "dataSize") < 8 * N_PAIR_ROWS


def test_latest_ratings_of_long_histories_are_shuffled_packed(ratings, monkeypatch):
    timestamped_df = ratings.withColumn("rated_at", lit(at()))
    expected = rows(collect_raters(pair_latest_ratings(timestamped_df)))
    monkeypatch.setattr("doublebill.operators.pairs.LONG_HISTORY", 100)
    rater_lists_df = collect_raters(pair_latest_ratings(timestamped_df))
    assert get_shuffle_metric(rater_lists_df, "dataSize") < 8 * N_PAIR_ROWS
    assert rows(rater_lists_df) == expected


def test_long_history_split_into_blocks_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr("doublebill.operators.pairs.LONG_HISTORY", 10)
    monkeypatch.setattr("doublebill.operators.stripes.ENTRIES_PER_BLOCK", 50)
    input_rows = [("ann", str(n % 30), n % 7) for n in range(45)] + [
        ("ann", "15", 3)
    ] * 300
    input_rows += [("ann", "", -1), ("ann", "F", 2), ("bob", "1", 1), ("bob", "2", 2)]
    assert rows(
        co_ratings(spark.createDataFrame(input_rows, RATINGS_SCHEMA))
    ) == expected_rater_lists(input_rows)
