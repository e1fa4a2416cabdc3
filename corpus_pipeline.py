"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage is written to Parquet and read back by the next, so losing an executor recomputes at most
part of one stage. See each operator's docstring for how it handles invalid rows. Extra columns pass
through unchanged until packing, whatever their names; only ``position`` is overwritten, by mixing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from doublebill.llm.encoding import TextEncoder, resolve_vocabulary_path
from doublebill.llm.exact_dedup import drop_exact_duplicates
from doublebill.llm.mixing import mix_documents
from doublebill.llm.near_dedup import drop_near_duplicates
from doublebill.llm.packing import assemble_sequences
from doublebill.llm.queries import WORD_VOCABULARY, documents, toxicity_lexicon
from doublebill.llm.stream_packing import pack_stream
from doublebill.llm.toxicity import drop_toxic
from doublebill.session import build_session
from doublebill.sources.scratch import create_scratch_folder, scratch_scope

_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size (default 64 MB), as executors and workers retain their largest batch."""
    spark.conf.set(_ARROW_BATCH, spark.conf.get(_ARROW_BATCH, None) or "2m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon learned from the labels in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_lexicon(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of texts linked by 80% five-word shingle overlap, keeping the smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position``, weighting sources by the square root of their byte size."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and location in a 2,048-token sequence.

    Sequences follow ``position`` order, window by window, so reading them in order preserves the
    source weights.
    """
    return pack_stream(
        docs, TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), end_id=0)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/{name}"
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus for training."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the table of sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
