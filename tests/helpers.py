"""Test data builders, brute-force reference implementations and assertion helpers."""

import gzip
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from doublebill.schemas import HISTORIES_SCHEMA, RATINGS_SCHEMA
from doublebill.sources.tables import INPUT_TABLES, table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def at(**offset):
    """Return the timestamp ``offset`` after midnight UTC on a fixed date."""
    return datetime(2025, 1, 10, tzinfo=UTC) + timedelta(**offset)


def entries(text):
    """Parse ``"A:1 B:2"`` into ``[("A", 1), ("B", 2)]``."""
    return [
        (movie, int(rating)) for movie, rating in (e.split(":") for e in text.split())
    ]


def parse_rating_tuples(**users):
    return [(user, *entry) for user, text in users.items() for entry in entries(text)]


def make_ratings_df(spark, **users):
    return spark.createDataFrame(parse_rating_tuples(**users), RATINGS_SCHEMA)


def make_histories_df(spark, **users):
    return spark.createDataFrame(
        [(user, entries(text)) for user, text in users.items()], HISTORIES_SCHEMA
    )


def rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def expected_pairs(ratings):
    """Compute the expected movie pairs with a brute-force self-join of the ratings."""
    max_ratings = {}
    for user, movie, rating in ratings:
        max_ratings[user, movie] = max(rating, max_ratings.get((user, movie), rating))
    return sorted(
        (first, second, user, max_rating, rating)
        for (user, first), max_rating in max_ratings.items()
        for other_user, second, rating in ratings
        if other_user == user and first.encode() < second.encode()
    )


def expected_rater_lists(ratings):
    raters_by_pair = defaultdict(list)
    for first, second, *entry in expected_pairs(ratings):
        raters_by_pair[first, second].append(tuple(entry))
    return [(*pair, raters) for pair, raters in raters_by_pair.items()]


def write_logs(directory, **files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_text(text, encoding="utf-8")
    return str(directory)


def read_text_output(directory):
    """Concatenate the non-hidden files in a directory in name order."""
    parts = sorted(
        p for p in Path(directory).iterdir() if not p.name.startswith(("_", "."))
    )
    return b"".join(part.read_bytes() for part in parts).decode()


def read_gzip_output(directory):
    """Decompress and concatenate the gzipped part files in a directory in name order."""
    return "".join(
        gzip.decompress(p.read_bytes()).decode()
        for p in sorted(directory.glob("part-*"))
    )


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metric(df, metric="shuffleRecordsWritten"):
    """Execute ``df`` and return its shuffled row count, or uncompressed bytes for ``dataSize``."""

    def sum_metric(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def run_concurrently(func, args):
    """Return a completed future per argument. A single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {arg: pool.submit(func, arg) for arg in args}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def assert_matches_sql(df, conn, sql):
    """Assert that ``df`` matches the SQL result, with a tolerance for doubles. Return the row count."""
    exact_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual = df.toArrow()
    expected = conn.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in exact_columns:
            assert actual_col.equals(expected_col), name
        else:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-10,
                err_msg=name,
            )
    return actual.num_rows


def query_dense_matrix(conn, sql):
    """Return a ``row, column, value`` SQL result as a dense matrix with row and column indexes."""
    cells = conn.sql(sql).fetchall()
    row_index, column_index = (
        {name: i for i, name in enumerate(sorted({cell[axis] for cell in cells}))}
        for axis in (0, 1)
    )
    matrix = np.zeros((len(row_index), len(column_index)), dtype=np.float32)
    for row, column, value in cells:
        matrix[row_index[row], column_index[column]] = value
    return matrix, row_index, column_index
