"""Score texts for toxicity with a weighted lexicon, and learn that lexicon from labeled data."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from doublebill.llm.arrays import split_words, mark_run_starts
from doublebill.llm.corpus import (
    deduplicate_by_id,
    map_text_batches,
    only,
    rebatch,
    select_texts,
    sanitized_text,
)
from doublebill.llm.lexicon import Lexicon, normalize_texts, expand_symbol_variants
from doublebill.session import add_library_to_worker_path
from doublebill.sources.scratch import materialize

# Benign phrases containing a word that is an insult in other contexts.
ALLOWLISTED_PHRASES = (
    "circus clown*",
    "clown fish",
    "idiot proof",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin",
    "trash can",
)
STEM_LENGTHS = (4, 5, 6)
# Minimum support for a term or exception, and minimum fraction of toxic examples for a term.
MIN_EXAMPLES = 3
MIN_PRECISION = 0.6
_NORMALIZATION_BATCH_BYTES = 1 << 20


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the lexicon's toxicity score, from 0 to 1, for a non-null text column."""

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batches = rebatch(
                [pa.record_batch({"text": column})], _NORMALIZATION_BATCH_BYTES
            )
            normalized_texts = (
                value for batch in batches for value in normalize_texts(batch["text"])
            )
            yield pa.array(map(lexicon.score, normalized_texts), pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id, score, predicted``, where ``predicted`` is 1 if the score is at least 0.5.

    The score depends only on the document's full text. Texts without a match, including null and
    empty ones, get the lowest score. Each input row yields one output row, even if its id is null
    or duplicated. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", toxicity_score(col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows that ``score_toxicity`` classifies as clean, with all their columns."""
    add_library_to_worker_path(docs.sparkSession)
    return docs.filter(toxicity_score(sanitized_text(), lexicon) < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
    max_examples: int = 20_000,
) -> Lexicon:
    """Fit a lexicon on a sample of at most ``max_examples`` rows of ``labels`` (``doc_id, toxic``).

    Rows are sampled by hash of ``doc_id``. The terms are the words and stems significantly
    associated with toxic texts, weighted by their log odds. Bigrams that contain a term but occur
    only in clean texts are added to ``exceptions``. All qualifying terms and bigrams are included.
    The score is then calibrated with logistic regression.

    Null labels and labels without a document are ignored, and conflicting labels resolve to toxic.
    Null and duplicate ids are handled as in ``deduplicate_by_id``, so each document counts once.
    If either class has no examples, the lexicon is empty and classifies every text as clean.
    """
    is_toxic = F.max(col("toxic").cast("int")) > 0
    valid_labels = labels.groupBy("doc_id").agg(is_toxic.alias("toxic")).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    examples = only(select_texts(docs), sampled_labels).join(
        sampled_labels.hint("shuffle_hash"), "doc_id"
    )
    examples = deduplicate_by_id(materialize(examples))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return Lexicon({})

    terms = _learn_terms(examples, class_counts[True], class_counts[False])
    learned_exceptions = _learn_exceptions(examples, Lexicon(terms, exceptions))
    return _calibrate_lexicon(
        examples, Lexicon(terms, (*exceptions, *learned_exceptions))
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the toxic and clean document frequency of each word and stem in the batch."""
    expanded_texts = (
        "".join(expand_symbol_variants(text)) for text in normalize_texts(batch["text"])
    )
    words, offsets = split_words(pa.array(expanded_texts, pa.string()))
    words, is_toxic = words.dictionary_encode(), batch["toxic"].to_numpy(
        zero_copy_only=False
    )
    row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    stems = (pc.utf8_slice_codeunits(words.dictionary, 0, n) for n in STEM_LENGTHS)
    count_batches = []
    for stem_length, forms in zip((0, *STEM_LENGTHS), (words.dictionary, *stems)):
        forms = forms.dictionary_encode()
        row_term_keys = np.sort(
            row_indices << 32 | forms.indices.to_numpy()[words.indices.to_numpy()]
        )
        row_term_keys = row_term_keys[mark_run_starts(row_term_keys)]
        terms = forms.dictionary
        counts = np.bincount(
            2 * (row_term_keys & 0xFFFFFFFF) + is_toxic[row_term_keys >> 32],
            minlength=2 * len(terms),
        )
        patterns = pc.binary_join_element_wise(terms, "*" if stem_length else "", "")
        term_counts = pa.record_batch(
            {"term": patterns, "toxic": counts[1::2], "clean": counts[::2]}
        )
        count_batches.append(
            term_counts.filter(pc.greater_equal(pc.utf8_length(terms), stem_length))
        )
    return pa.concat_batches(count_batches)


def _learn_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    counts = map_text_batches(
        examples, _count_terms, "term string, toxic long, clean long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    n_examples = n_toxic + n_clean

    def class_llr(observed: Column, class_size: int) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / (toxic + clean) * n_examples / class_size
        )

    # Log-likelihood ratio against independence. The threshold grows with the sample size, because
    # more examples yield more candidate terms that could pass by chance.
    llr = class_llr(toxic, n_toxic) + class_llr(clean, n_clean)
    weight = log((toxic + 0.5) / (clean + 0.5) * n_clean / n_toxic)
    significant_terms = counts.filter(
        (toxic >= MIN_EXAMPLES)
        & (toxic >= MIN_PRECISION * (toxic + clean))
        & (llr >= math.log(n_examples))
        & (weight > 0)
    )
    candidates = sorted(significant_terms.select("term", toxic, weight).collect())

    # Drop stems dominated by a single longer term: they would only add matches unseen in training.
    support = {term: n for term, n, _ in candidates}
    redundant_stems = {
        stem
        for term, n in support.items()
        for stem in {f"{term.rstrip('*')[:length]}*" for length in STEM_LENGTHS}
        - {term}
        if n >= 0.9 * support.get(stem, 0)
    }
    return {
        term: weight for term, _, weight in candidates if term not in redundant_stems
    }


def _learn_exceptions(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    def extract_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        phrases = [
            list(set(_extract_match_phrases(text, lexicon)))
            for text in normalize_texts(batch["text"])
        ]
        columns = [pa.array(phrases, pa.list_(pa.string())), batch["toxic"]]
        return pa.record_batch(columns, ["phrases", "toxic"])

    doc_phrases = map_text_batches(
        examples, extract_phrases, "phrases array<string>, toxic boolean"
    )
    by_phrase = doc_phrases.select(explode("phrases").alias("phrase"), "toxic").groupBy(
        "phrase"
    )
    counts = by_phrase.agg(count("*").alias("n"), F.max("toxic").alias("toxic"))
    clean_phrases = counts.filter(~col("toxic") & (col("n") >= MIN_EXAMPLES))
    return sorted(row.phrase for row in clean_phrases.collect())


def _extract_match_phrases(normalized_text: str, lexicon: Lexicon) -> Iterator[str]:
    for start in lexicon.matches(normalized_text):
        stop = normalized_text.index(" ", start + 1)
        if start > 0:
            yield normalized_text[normalized_text.rindex(" ", 0, start) + 1 : stop]
        if stop < len(normalized_text) - 1:
            yield normalized_text[start + 1 : normalized_text.index(" ", stop + 1)]


def _calibrate_lexicon(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    def compute_densities(batch: pa.RecordBatch) -> pa.RecordBatch:
        sqrt_densities = np.sqrt(
            [lexicon.density(text) for text in normalize_texts(batch["text"])]
        )
        return pa.record_batch(
            {"root": sqrt_densities.round(3), "toxic": batch["toxic"]}
        )

    densities = map_text_batches(
        examples, compute_densities, "root double, toxic boolean"
    )
    sqrt_density, is_toxic, counts = np.array(
        sorted(densities.groupBy("root", "toxic").count().collect())
    ).T
    # Platt's smoothed targets keep the coefficients finite when the classes are fully separable.
    n_toxic = counts @ is_toxic
    n_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(sqrt_density)), sqrt_density])
    coefficients = np.zeros(2)
    for _ in range(30):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            counts * scores * (1 - scores)
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (counts * (scores - targets))
        )
    # Cap the intercept so that a text without matches stays clean, regardless of class balance.
    return replace(
        lexicon,
        intercept=min(float(coefficients[0]), -1.0),
        slope=max(float(coefficients[1]), 0.0),
    )
