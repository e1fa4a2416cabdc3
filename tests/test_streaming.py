"""Tests that restarted streaming queries produce the same tables as an uninterrupted run."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doublebill.functions.rendering import history_text
from doublebill.operators.lists import summarize_lists
from doublebill.queries import streams
from doublebill.queries.shared_sql import HISTORY_TEXT_EXPR, MESSAGES_CTE
from doublebill.schemas import FEED_SCHEMA
from doublebill.sources.tables import read_table, table_path
from doublebill.streaming import tables, windows
from doublebill.streaming.feed import read_feed, replay_feed
from doublebill.streaming.writers import run
from tests.helpers import assert_matches_sql, at, rows


def drop_last_commit(output):
    """Simulate each query stopping after writing its last batch but before committing it."""
    for commits_dir in output.glob("**/_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(spark, data_dir, work_dir, job):
    """Run ``job`` on the first part of the feed, then restart it on the rest plus duplicates."""
    feed = pq.read_table(table_path(data_dir, "rating_feed")).sort_by("received_at")
    split_index = sum(
        received_at <= at(hours=5) for received_at in feed["received_at"].to_pylist()
    )
    input_dir = work_dir / "inbox"
    output = work_dir / "output"
    input_dir.mkdir()
    pq.write_table(feed[:split_index], input_dir / "first.parquet")
    run(spark, job(read_feed(spark, str(input_dir)), str(output)))
    drop_last_commit(output)
    pq.write_table(
        pa.concat_tables([feed[split_index:], feed[:split_index]]),
        input_dir / "second.parquet",
    )
    run(spark, job(read_feed(spark, str(input_dir)), str(output)))
    return str(output)


def read_lists(spark, output):
    return summarize_lists(tables.read_co_ratings(spark, output))


def read_histories(spark, output):
    return tables.LIVE_HISTORIES.read(spark, output).select(
        "user_id", history_text().alias("t")
    )


HISTORIES_SQL = f"WITH {MESSAGES_CTE} SELECT user_id, {HISTORY_TEXT_EXPR} AS t FROM messages GROUP BY 1"
UNTIMELY_SQL = """
SELECT * FROM rating_feed EXCEPT SELECT * FROM rating_feed
WHERE COLUMNS(*) IS NOT NULL
  AND epoch_us(received_at) - epoch_us(rated_at) BETWEEN 0 AND 86400 * 1e6
"""
EVENT_TIME_JOBS = {
    windows.track_activity: (windows.read_activity, streams.STREAM_MOVIE_ACTIVITY_SQL),
    windows.emit_close_pairs: (
        windows.CLOSE_PAIRS.read,
        streams.STREAM_PAIRS_WITHIN_HOUR_SQL,
    ),
    windows.track_sessions: (windows.read_sessions, streams.STREAM_RATING_SESSIONS_SQL),
    windows.chart_daily_pairs: (windows.read_charts, streams.STREAM_TRENDING_PAIRS_SQL),
}
JOBS = {
    **EVENT_TIME_JOBS,
    tables.keep_histories: (read_histories, HISTORIES_SQL),
    tables.keep_co_ratings: (read_lists, streams.STREAM_CO_RATINGS_SQL),
    tables.keep_current_ratings: (
        tables.LIVE_RATINGS.read,
        streams.STREAM_CURRENT_RATINGS_SQL,
    ),
    tables.keep_pair_sums: (
        tables.read_similarities,
        streams.STREAM_PAIR_SIMILARITY_SQL,
    ),
    tables.suggest_similar: (tables.SUGGESTIONS.read, streams.STREAM_ALSO_RATED_SQL),
}


@pytest.mark.parametrize("job", [windows.track_activity, windows.emit_close_pairs])
def test_on_time_message_is_counted_when_delivered_a_week_out_of_order(
    spark, tmp_path, job
):
    for n, day in enumerate((0, 7, 0)):
        message_df = spark.createDataFrame(
            [(n, "u", f"m{n}", 5, at(days=day), at(days=day))], FEED_SCHEMA
        )
        message_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    run(
        spark,
        job(
            read_feed(spark, f"{tmp_path}/inbox", files_per_batch=1),
            f"{tmp_path}/output",
        ),
    )
    duckdb_conn, (read_output, sql) = duckdb.connect(), JOBS[job]
    duckdb_conn.read_parquet(f"{tmp_path}/inbox/*.parquet").create_view("rating_feed")
    assert (
        assert_matches_sql(read_output(spark, f"{tmp_path}/output"), duckdb_conn, sql)
        > 0
    )


def run_job_on_messages(spark, work_dir, job, messages):
    messages_df = spark.createDataFrame(messages, FEED_SCHEMA).coalesce(1)
    messages_df.write.mode("append").parquet(f"{work_dir}/inbox")
    run(spark, job(read_feed(spark, f"{work_dir}/inbox"), f"{work_dir}/output"))


@pytest.mark.parametrize(
    "job, table",
    [
        (tables.keep_co_ratings, tables.LIST_ENTRIES),
        (tables.keep_pair_sums, tables.PAIR_SUMS),
        (windows.track_sessions, windows.SESSION_PARTS),
    ],
)
def test_micro_batch_writes_only_changes_without_reading_previous_output(
    spark, tmp_path, job, table
):
    initial_messages = [
        (n, f"u{n // 2}", "AB"[n % 2], 5, at(), at()) for n in range(2000)
    ]
    run_job_on_messages(spark, tmp_path, job, initial_messages)
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "output").rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"deliberately corrupted for the test")
    run_job_on_messages(
        spark,
        tmp_path,
        job,
        [*initial_messages, (2000, "u7", "A", 9, at(minutes=1), at(minutes=1))],
    )
    assert table.changes(spark, f"{tmp_path}/output", since=1).count() == 1
    assert any((tmp_path / "output/_checkpoints").rglob("*.changelog"))

    for file, content in original_contents.items():
        file.write_bytes(content)
    duckdb_conn, (read_output, sql) = duckdb.connect(), JOBS[job]
    duckdb_conn.read_parquet(f"{tmp_path}/inbox/*.parquet").create_view("rating_feed")
    assert (
        assert_matches_sql(read_output(spark, f"{tmp_path}/output"), duckdb_conn, sql)
        > 0
    )


def test_micro_batch_is_not_visible_without_success_marker(spark, tmp_path):
    output = f"{tmp_path}/output"
    assert tables.LIVE_RATINGS.read(spark, output).isEmpty()
    for n in (0, 1):
        run_job_on_messages(
            spark, tmp_path, tables.keep_current_ratings, [(n, "u", "A", n, at(), at())]
        )
    (tmp_path / "output/live_ratings/batch=1/_SUCCESS").unlink()
    assert rows(tables.LIVE_RATINGS.read(spark, output).select("rating")) == [(0,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_feed_emits_batches_in_arrival_order(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [(n, "u", "m", 5, None, at(days=-n)) for n in range(80)], FEED_SCHEMA
    )
    batches = []
    stream = replay_feed(archive_df, f"{tmp_path}/feed", batches=4)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df.select("feed_id")))
    )
    run(spark, [writer.option("checkpointLocation", f"{tmp_path}/checkpoint")])
    assert len(batches) == 4
    assert [n for batch in reversed(batches) for (n,) in batch] == list(range(80))
