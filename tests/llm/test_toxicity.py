"""Tests for toxicity scoring and filtering. The insults are synthetic test data."""

import re
import zlib
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import queries
from doublebill.llm.lexicon import Lexicon, normalize_texts
from doublebill.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

LEXICON = Lexicon(
    {"idiot": 3, "loser": 2, "trash": 2, "dimwit*": 2, "dimwits": 4}, ["trash can"]
)


def normalize_text(text):
    return normalize_texts(pa.array(["", text, "!"]))[1]


@pytest.mark.parametrize(
    "text, weights",
    [
        ("IDIOT!!", [3]),
        ("1d10t, id!ot and 1o$3r", [3, 3, 2]),
        ("іdіοt ｉｄｉｏｔ ídïot id​iot", [3, 3, 3, 3]),
        ("closer idiotype 10537", []),
        ("@idiot stop!idiot idiot$ @1d!ot", [3, 3, 3, 3]),
        ("10$er 1\u043eser 7 loser!!! 42", [2, 2, 2]),
        ("dimwitted dimwits", [2, 4]),
        ("a trash\n c4n", []),
        ("trash trash can trash cannon", [2, 2]),
    ],
)
def test_lexicon_matches_have_expected_weights(text, weights):
    assert list(LEXICON.matches(normalize_text(text)).values()) == weights


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"@$! ais", *"id ot idiot tr sh dimwit".split()]), max_size=9
    )
)
def test_terms_match_with_symbols_as_letters_or_separators(parts):
    text = normalize_text("".join(parts))
    expected = {}
    substitutions = (
        {"@": "a ", "$": "s ", "!": "i "}.get(character, character)
        for character in text
    )
    for variant in map("".join, product(*substitutions)):
        for term, weight in LEXICON.terms.items():
            pattern = term.replace("l", "i").replace("*", "[^ ]*")
            for match in re.finditer(f"(?= {pattern} )", variant):
                expected[match.start()] = max(weight, expected.get(match.start(), 0))
    assert LEXICON.matches(text) == expected


def test_duplicate_documents_count_as_one_training_example(spark):
    texts = [
        (n, f"{generate_text(20, n)} {'blorg' * (n % 4 == 0)}") for n in range(100)
    ]
    docs_df = make_corpus_df(spark, texts + [(100, "zwixt")] * 50)
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(101)], ["doc_id", "toxic"]
    )
    assert set(learn_lexicon(docs_df, labels_df).terms) == {"biorg"}


def test_match_at_end_of_long_text_is_detected_but_scores_lower():
    short_score, long_score, clean_score = (
        LEXICON.score(normalize_text(t))
        for t in ("you idiot", f"{LONG_TEXT} idiot", LONG_TEXT)
    )
    assert short_score > 0.5 > long_score > clean_score > 0


def test_learns_terms_stems_and_exceptions(spark):
    def make_text(n):
        if n % 4 == 0:
            return f"{generate_text(30, n)} blorg {generate_text(9, -n)} zwixt{generate_text(1, n + 1)}"
        return generate_text(40, n) + (" blorg berry" if n % 20 == 1 else "")

    docs_df = make_corpus_df(
        spark, [(None, "no id"), (-1, None), *((n, make_text(n)) for n in range(400))]
    )
    labels = [
        (None, 1),
        (1, None),
        (999, 1),
        (4, 0),
        *((n, int(n % 4 == 0)) for n in range(-1, 400)),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_df, labels, max_examples=300)
    assert {"biorg", "zwixt*"} <= set(lexicon.terms) and "bior*" not in lexicon.terms
    assert lexicon.score(normalize_text("such a bl0rg and zwixtling")) > 0.5
    assert lexicon.matches(normalize_text("blorg berry jam")) == {}


def test_held_out_accuracy(spark, sample_dir):
    # Smaller scale factors have too few toxic examples in three of the four languages.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    scored = scored[scored.held_out].merge(labels)
    assert scored.predicted[scored.toxic == 1].mean() >= 0.85
    assert scored.predicted[scored.toxic == 0].mean() <= 0.02


def test_edge_case_rows(spark, odd_docs):
    docs_df = odd_docs.union(make_corpus_df(spark, [(None, "idiot"), (4, "idiot")]))
    scores = score_toxicity(docs_df, LEXICON).collect()
    assert sorted(row.predicted for row in scores) == [0] * len(EDGE_CASE_ROWS) + [1, 1]
    assert all(0 < row.score < 1 for row in scores)
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS),
    )


def test_empty_inputs(spark, no_docs, odd_docs):
    lexicon = learn_lexicon(
        no_docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(no_docs, lexicon).collect() == []
    assert drop_toxic(odd_docs, lexicon).count() == len(EDGE_CASE_ROWS)
