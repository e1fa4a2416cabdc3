"""Batch pipeline from rating logs to stored user histories to the sorted movie pair report."""

import logging
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    forall,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from doublebill.functions.evaluation import evaluate_once
from doublebill.functions.parsing import co_rating_list
from doublebill.operators.differences import differing
from doublebill.operators.histories import format_histories, user_histories
from doublebill.operators.joins import lookup_join
from doublebill.operators.lines import (
    malformed_lines,
    parse_ratings,
    well_formed_ratings,
)
from doublebill.operators.lists import build_history_report_lines, build_report_lines
from doublebill.operators.pairs import pair_ratings, sample_rated_pairs
from doublebill.sources.logs import read_logs
from doublebill.sources.paths import require_disjoint_paths
from doublebill.sources.scratch import materialize
from doublebill.sources.tables import load_histories, overwrite_table, save_histories
from doublebill.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)

FILES_NAMED_IN_LOG = 100


class OnMalformed(StrEnum):
    """How to handle a malformed line: fail the run, reject its file, or skip the line."""

    FAIL = "fail"
    REFUSE_FILE = "refuse-file"
    SKIP_LINE = "skip-line"


def filter_accepted_lines(lines: DataFrame, malformed: DataFrame) -> DataFrame:
    """Return the lines from files that do not appear in ``malformed``."""
    rejected_files = materialize(malformed.select("file_name").distinct())
    return lookup_join(lines, rejected_files, ["file_name"], "left_anti")


def _log_rejected_files(malformed: DataFrame, quarantine: str) -> None:
    rows = (
        malformed.select("file_name")
        .distinct()
        .orderBy("file_name")
        .take(FILES_NAMED_IN_LOG)
    )
    if rows:
        names = ", ".join(row.file_name for row in rows)
        log.warning(
            "Refused for malformed lines: %s. The whole list is in %s",
            names,
            quarantine,
        )


def build_histories(
    spark: SparkSession,
    logs: str,
    store: str,
    on_malformed: OnMalformed = OnMalformed.REFUSE_FILE,
    quarantine: str | None = None,
) -> DataFrame:
    """Run the first stage: build one history per user from ``logs`` and overwrite ``store``.

    Returns the malformed lines with their file names. All of them are also written to
    ``quarantine``, which defaults to ``<store>_quarantine``.
    """
    on_malformed = OnMalformed(on_malformed)
    quarantine = quarantine or f"{store.rstrip('/')}_quarantine"
    require_disjoint_paths(spark, logs, store, quarantine)
    require_disjoint_paths(spark, quarantine, store)
    lines = read_logs(spark, logs)
    malformed = overwrite_table(malformed_lines(lines), quarantine)
    if on_malformed is OnMalformed.SKIP_LINE:
        ratings = well_formed_ratings(lines)
    elif on_malformed is OnMalformed.REFUSE_FILE:
        _log_rejected_files(malformed, quarantine)
        ratings = parse_ratings(filter_accepted_lines(lines, malformed))
    else:
        ratings = parse_ratings(lines)
    save_histories(user_histories(ratings), store, "overwrite")
    return malformed


def write_report(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write pair rows as a report with one line per pair.

    Lines are sorted in descending order across the part files, when read in file name order.
    ``pairs`` is scanned twice, so it should be a materialized table. To start from ratings, use
    ``report_ratings``.
    """
    write_lines(build_report_lines(pairs), path, mode)


def _count_pairs(users: DataFrame, length: str) -> float:
    return users.selectExpr(f"sum({length} / 2 * ({length} - 1))").first()[0] or 0


def report_ratings(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the report for a ratings table, generating and shuffling its pairs only once."""
    n_pairs = _count_pairs(ratings.groupBy("user_id").count(), "count")
    lines = build_report_lines(
        pair_ratings(ratings), partial(sample_rated_pairs, ratings), n_pairs
    )
    write_lines(lines, path, mode)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into the columns ``line_no, report_line``."""
    return read_lines(spark, path).withColumnRenamed("value", "report_line")


def report_from_histories(
    spark: SparkSession, store: str, output: str, *, gzip: bool = False
) -> None:
    """Run the second stage: overwrite ``output`` with the report for the histories in ``store``.

    If ``gzip`` is set, each part file is compressed. All report readers in this module accept
    both plain and compressed files.
    """
    require_disjoint_paths(spark, store, output)
    histories = load_histories(spark, store)
    n_pairs = _count_pairs(histories, "array_size(history)")
    write_lines(
        build_history_report_lines(histories, n_pairs), output, "overwrite", gzip=gzip
    )


def run_report(
    spark: SparkSession,
    logs: str,
    output: str,
    on_malformed: OnMalformed = OnMalformed.REFUSE_FILE,
    *,
    gzip: bool = False,
) -> None:
    """Run the full pipeline from rating ``logs`` to the pair report, optionally gzip-compressed.

    Overwrites only the ``quarantine``, ``histories`` and ``report`` folders in ``output``.
    """
    require_disjoint_paths(spark, logs, output)
    build_histories(
        spark, logs, f"{output}/histories", on_malformed, f"{output}/quarantine"
    )
    report_from_histories(spark, f"{output}/histories", f"{output}/report", gzip=gzip)


def import_report(spark: SparkSession, report: str, output: str) -> DataFrame:
    """Parse a text report into a typed table of co-rating lists and return that table.

    Overwrites ``co_ratings`` and ``quarantine`` in ``output``. The report format has no escaping,
    so a line whose ids contain delimiters may be ambiguous. Ambiguous and malformed lines are
    quarantined in full.
    """
    require_disjoint_paths(spark, report, output)
    raw_lines = spark.read.text(report, lineSep="\n").toDF("report_line")
    lines = raw_lines.withColumn(
        "parsed", evaluate_once(co_rating_list(col("report_line")))
    )
    is_valid = coalesce(forall("parsed.raters", _has_both_ratings), lit(False))
    overwrite_table(lines.filter(~is_valid).drop("parsed"), f"{output}/quarantine")
    return overwrite_table(
        lines.filter(is_valid).select("parsed.*"), f"{output}/co_ratings"
    )


def _has_both_ratings(rater: Column) -> Column:
    return rater.rating_1.isNotNull() & rater.rating_2.isNotNull()


def compare_reports(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Return ``pair, status, n_before, n_after`` for each pair that differs between two reports.

    The order of lines, and of raters within a line, is ignored, so either report may come from a
    tool that does not sort them. Only a hash of each rater list is shuffled.
    """

    def read_digests(path: str) -> DataFrame:
        fields = split("value", r"(?<=\))\t\[\(", 2)
        lines = spark.read.text(path, lineSep="\n").select(
            evaluate_once(fields).alias("halves")
        )
        entries = split(regexp_replace(get("halves", 1), r"\)\]\z", ""), r"\),\(")
        return lines.select(
            get("halves", 0).alias("key"),
            size(entries).cast("long").alias("n"),
            xxhash64(sort_array(entries)).alias("digest"),
        )

    status = when(isnull("before"), "added").when(isnull("after"), "removed")
    return (
        differing(read_digests(old), read_digests(new))
        .withColumnRenamed("key", "pair")
        .select(
            "pair", status.otherwise("changed").alias("status"), "n_before", "n_after"
        )
        .fillna(0)
    )


def export_histories(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export each history in ``store`` as a tab-separated line of user id and history text.

    Returns the exported rows as ``user_id, history_text``.
    """
    require_disjoint_paths(spark, store, output)
    formatted = format_histories(load_histories(spark, store))
    write_lines(
        formatted.select(concat_ws("\t", "user_id", "history_text")),
        output,
        "overwrite",
    )
    return formatted
