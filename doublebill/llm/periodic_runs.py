"""Detect consecutively repeated word sequences, typical of spam and looping text generators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from doublebill.llm.corpus import map_text_batches, select_texts
from doublebill.llm.square_catching import MIN_REPEATS, Run, RunFinder

_RUNS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_kept long, collapsed string"
)
_BATCH_BYTES = 1 << 20


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_length: int = 6
) -> DataFrame:
    """Return ``doc_id, n_words, runs, n_kept, collapsed`` for each row, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a periodic span of words,
    extended as far as its smallest period holds in both directions, and at least ``min_repeats``
    periods and ``min_length`` words long. ``runs`` lists them all as ``start, length, period``,
    sorted by start and then period; they may overlap or nest. ``collapsed`` is the ``n_kept`` words
    left after removing all but the first period of every run, joined by single spaces.

    A null, empty or blank text has no words and no runs. Texts are never truncated. Every input row
    produces one output row, even with a null or duplicate id. Other columns are ignored, whatever
    their names. Empty input returns no rows.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")

    def process_text(text: bytes) -> tuple[int, list[Run], int, bytes]:
        words = text.split()
        finder = RunFinder(min_repeats, min_length)
        runs = finder.read(words) + finder.unfinished()
        runs.sort(key=lambda run: (run.start, run.period))
        kept_words = _collapse_runs(words, runs)
        return len(words), runs, len(kept_words), b" ".join(kept_words)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = map(process_text, batch["text"].cast(pa.binary()).to_pylist())
        n_words, runs, n_kept, collapsed = zip(*results)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "runs": pa.array(runs, _RUNS_ARROW_TYPE),
                "n_kept": pa.array(n_kept, pa.int64()),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            }
        )

    return map_text_batches(
        select_texts(docs), process_batch, _RESULT_SCHEMA, _BATCH_BYTES
    )


def _collapse_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    kept_words, cursor = [], 0
    for start, stop in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept_words += words[cursor:start]
        cursor = max(cursor, stop)
    return kept_words + words[cursor:]


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
