"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """anchor block bucket cell component content count depth digest fingerprint home ids
    keep_id kept key lane length n_tokens node offset partition phase piece position row runs salt
    score seat sequence_id shard share slot spans start toxic training window""".split()


def generate_text(n_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("aeontrsdmu"[int(digit)] for digit in str(n)) for n in word_ids
    )


def edited(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def split_lowercase_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


LONG_TEXT = generate_text(60_000, seed=1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "ONE"),
    (6, "Épée  à deux\x0b\x1cmains \U0001f9a9 \x00 ΟΔΟΣ é <|endoftext|>x <s>▁"),
    (7, LONG_TEXT),
    (8, f"{LONG_TEXT} and a last word"),
    (9, "a row that is repeated in full"),
    (9, "a row that is repeated in full"),
    (10, "an id with two texts"),
    (10, "the id's other text"),
    (None, "a row without an id"),
    (-(2**62), "a row\tthat is  repeated\r\nin full"),
    (2**62, "x" * 20_000),
]
# One text per non-null id, as seen by the operators that key documents by id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_corpus_df(spark, rows, sources=None):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, adding conflicting columns."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
