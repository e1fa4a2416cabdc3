"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over the full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from doublebill.llm import neighbours
from doublebill.llm.encoding import TextEncoder, resolve_vocabulary_path
from doublebill.llm.exact_dedup import find_exact_duplicates
from doublebill.llm.language_model import score_documents
from doublebill.llm.lexicon import Lexicon
from doublebill.llm.minhash import MinHash
from doublebill.llm.mixing import schedule_documents
from doublebill.llm.near_dedup import find_near_duplicates
from doublebill.llm.packing import split_into_pieces, assign_pieces_to_sequences
from doublebill.llm.personal_data import PII_KINDS, find_personal_data
from doublebill.llm.simhash import find_simhash_duplicates
from doublebill.llm.token_counts import count_tokens
from doublebill.llm.token_files import read_token_files, write_token_files
from doublebill.llm.toxicity import learn_lexicon, score_toxicity
from doublebill.sources.scratch import create_scratch_folder
from doublebill.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents transitively, at 80% similarity of two-word shingles."""
    return find_near_duplicates(documents(spark, data_dir), MinHash(shingle_words=2))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its transitive cluster at Hamming distance <= 2."""
    groups = find_simhash_duplicates(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    return score_documents(documents(spark, data_dir), training=~_in_fold(2, 7))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stream position, weighting sources by the square root of byte size."""
    return schedule_documents(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th id, with measured index recall and cost."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    index = neighbours.build_index(vectors, k=20)
    results = neighbours.search(index, vectors.filter(col("vec_id") % 20 == 0))
    metrics = {"index_recall": index.recall, "scores_per_query": index.scores_per_query}
    return results.withColumns({name: lit(value) for name, value in metrics.items()})


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's location and checksum."""
    path = create_scratch_folder(spark)
    encoder = TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), end_id=1)
    write_token_files(documents(spark, data_dir), path, encoder)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates after whitespace normalisation."""
    return find_exact_duplicates(documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on 80% of the labels in ``data_dir``, holding out the rest for testing."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return learn_lexicon(docs, labels.filter(~_in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, toxicity_lexicon(spark, docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    encoder = TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), end_id=0)
    pieces = split_into_pieces(documents(spark, data_dir), encoder)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        documents(spark, data_dir), resolve_vocabulary_path(PIECE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as comma-separated ``kind:start:end`` entries.

    The per-kind counts and the digest cover only unobfuscated spans. ``spans`` also includes the
    ``n_disguised`` spans found by deobfuscation.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    spans = col("spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (size(spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )
