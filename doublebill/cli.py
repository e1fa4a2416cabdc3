"""Command-line interface. Run ``python -m doublebill --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from doublebill.operators.edits import find_erasure_requests
from doublebill.operators.lines import summarize_faults
from doublebill.plans import maintenance, merge, report, stored_lists
from doublebill.plans.ingest import ingest_logs
from doublebill.plans.report import OnMalformed
from doublebill.plans.tables import build_co_rating_table, publish_private_pairs
from doublebill.queries.catalogue import catalogue
from doublebill.schemas import EDITS_SCHEMA, FEED_SCHEMA
from doublebill.session import build_session
from doublebill.sources.logs import read_numbered_logs, watch_logs
from doublebill.sources.paths import exists, read_small_file, require_disjoint_paths
from doublebill.sources.scratch import materialize
from doublebill.sources.store import Store
from doublebill.sources.tables import load_histories, overwrite_table
from doublebill.streaming import tables, windows
from doublebill.streaming.feed import read_feed
from doublebill.streaming.writers import run

STREAMS = {
    "lines": (watch_logs, tables.ingest_lines),
    "histories": (read_feed, tables.keep_histories),
    "co-ratings": (read_feed, tables.keep_co_ratings),
    "current-ratings": (read_feed, tables.keep_current_ratings),
    "pair-sums": (read_feed, tables.keep_pair_sums),
    "activity": (read_feed, windows.track_activity),
    "close-pairs": (read_feed, windows.emit_close_pairs),
    "sessions": (read_feed, windows.track_sessions),
    "daily-charts": (read_feed, windows.chart_daily_pairs),
    "store": (read_feed, tables.refresh_store),
}
LIVE_TABLES = {
    "histories": tables.LIVE_HISTORIES.read,
    "co-ratings": tables.read_co_ratings,
    "current-ratings": tables.LIVE_RATINGS.read,
    "pair-sums": tables.read_similarities,
    "activity": windows.read_activity,
    "close-pairs": windows.CLOSE_PAIRS.read,
    "sessions": windows.read_sessions,
    "daily-charts": windows.read_charts,
}
LIST_LAYOUTS = {"nested": stored_lists.read_lists, "flat": stored_lists.read_entries}


def _validate(spark: SparkSession, logs: str) -> None:
    """Show the logs that have malformed lines; the exit status is 1 if there are any."""
    rejected_logs = materialize(
        summarize_faults(read_numbered_logs(spark, logs)).filter("NOT accepted")
    )
    if n_rejected := rejected_logs.count():
        rejected_logs.orderBy("file_name").show(n_rejected, truncate=False)
        raise SystemExit(f"Logs with malformed lines: {n_rejected}")


def _compare(spark: SparkSession, old: str, new: str) -> None:
    """Show the pairs on which two reports differ; the exit status is 1 if there are any."""
    differences = materialize(report.compare_reports(spark, old, new))
    if n_pairs := differences.count():
        differences.show(truncate=False)
        raise SystemExit(f"Pairs that differ: {n_pairs}")


def _create_history_store(spark: SparkSession, histories: str, store: str) -> None:
    """Create an updatable store of histories and co-rating lists from stored histories."""
    require_disjoint_paths(spark, histories, store)
    maintenance.create_store(
        load_histories(spark, histories), store, with_co_ratings=True
    )


def _refresh_store(spark: SparkSession, messages: str, store: str) -> None:
    """Add the new messages of a Parquet feed table to a store's histories and lists."""
    maintenance.refresh_co_ratings(
        spark.read.schema(FEED_SCHEMA).parquet(messages), store
    )


def _erase_users(spark: SparkSession, edits: str, store: str) -> None:
    """Apply the user erasure requests in a Parquet change log to a store."""
    maintenance.erase_users(
        find_erasure_requests(spark.read.schema(EDITS_SCHEMA).parquet(edits)), store
    )


def _export_lists(
    spark: SparkSession, store: str, output: str, layout: str = "nested"
) -> None:
    """Write a store's co-rating lists as a plain table, with a row per pair or per entry."""
    require_disjoint_paths(spark, store, output)
    if stored_lists.LIST_SHARES not in (current_store := Store(spark, store)):
        raise FileNotFoundError(f"{store} holds no co-rating lists")
    overwrite_table(LIST_LAYOUTS[layout](current_store), output)


def _create_ratings_store(spark: SparkSession, ratings: str, store: str) -> None:
    """Create a store of current ratings from a Parquet table of ratings."""
    require_disjoint_paths(spark, ratings, store)
    merge.create_current_ratings(spark.read.parquet(ratings), store)


def _merge_change_log(spark: SparkSession, edits: str, store: str) -> None:
    """Merge a Parquet change log into a store of current ratings."""
    merge.merge_edits(spark.read.schema(EDITS_SCHEMA).parquet(edits), store)


def _stream(
    spark: SparkSession, job: str, source: str, output: str, every: str | None = None
) -> None:
    """Run a streaming job until it has caught up, or with --every "1 minute" until stopped."""
    require_disjoint_paths(spark, source, output)
    read_source, build_job = STREAMS[job]
    run(spark, build_job(read_source(spark, source), output), every)


def _write_snapshot(
    spark: SparkSession, table: str, stream_output: str, output: str
) -> None:
    """Write the current result of a streaming job as a plain table, overwriting the output."""
    require_disjoint_paths(spark, stream_output, output)
    if not exists(spark, f"{stream_output}/_checkpoints"):
        raise FileNotFoundError(f"No stream has written to {stream_output}")
    overwrite_table(LIVE_TABLES[table](spark, stream_output), output)


def _publish_pairs(
    spark: SparkSession, ratings: str, output: str, seed_file: str
) -> None:
    """Publish co-rated movie pairs, adding noise generated from a secret seed file."""
    require_disjoint_paths(spark, ratings, output)
    seed = (read_small_file(spark, seed_file) or "").strip()
    publish_private_pairs(spark.read.parquet(ratings), output, seed)


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Write the result of a predefined query to a new Parquet directory."""
    catalogue()[name].run(spark, data_dir).write.parquet(output)


# CLI arguments come from each function's signature: required parameters become positional
# arguments and the rest become options.
COMMANDS = {
    "report": report.run_report,
    "histories": report.build_histories,
    "report-from-histories": report.report_from_histories,
    "import-report": report.import_report,
    "export-histories": report.export_histories,
    "validate": _validate,
    "compare": _compare,
    "ingest": ingest_logs,
    "table": build_co_rating_table,
    "create-store": _create_history_store,
    "append": maintenance.append_logs,
    "refresh": _refresh_store,
    "forget": _erase_users,
    "export-lists": _export_lists,
    "create-current": _create_ratings_store,
    "merge": _merge_change_log,
    "stream": _stream,
    "snapshot": _write_snapshot,
    "publish-pairs": _publish_pairs,
    "query": _run_query,
}


def _build_parser() -> argparse.ArgumentParser:
    argument_options = {
        "on_malformed": {"choices": [choice.value for choice in OnMalformed]},
        "gzip": {"action": "store_true"},
        "page_size": {"type": int},
        "layout": {"choices": list(LIST_LAYOUTS)},
        "job": {"choices": list(STREAMS)},
        "table": {"choices": list(LIVE_TABLES)},
        "name": {
            "choices": sorted(catalogue()),
            "metavar": "name",
            "help": "%(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="doublebill", description="Co-rating jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            options = argument_options.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    COMMANDS[arguments.pop("command")](spark or build_session(), **arguments)
