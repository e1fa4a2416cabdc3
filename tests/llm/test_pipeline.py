"""Tests for the corpus pipeline. All texts, including the insults, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    edited,
    generate_text,
)


def write_data_folder(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: generate_text(200, seed=n) for n in range(100, 300)}
    toxic = {n: f"idiot {generate_text(60, seed=n)} 1d10t" for n in range(300, 330)}
    duplicates = {
        400: clean[100].replace(" ", "\n"),
        401: edited(clean[101], 2, seed=0),
    }
    rows = [*clean.items(), *toxic.items(), *duplicates.items(), *EDGE_CASE_ROWS]
    sources = ["books"] * 20 + ["web"] * 180 + [None] * (len(rows) - 200)
    labels = [(n, int(n in toxic)) for n in range(100, 330, 2)]
    data_dir = write_data_folder(
        spark, tmp_path, make_corpus_df(spark, rows, sources), labels
    )

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert set(doc_counts.values()) == {1}
    assert set(doc_counts) == {*clean, *EDGE_CASE_TEXTS} - {2, 5, 8, 9}
    assert all(row.offset + row.length <= 2048 for row in pieces)


def test_first_window_of_sequences_matches_target_source_weights(spark):
    sources = ["web"] * 16_000 + ["books"] * 1000
    docs_df = make_corpus_df(
        spark, ((n, "some words " * 20) for n in range(len(sources))), sources
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df.checkpoint(), "").checkpoint()
    pieces = corpus_pipeline.pack_sequences(spark, mixed_df, "").drop("ids").collect()
    ordered_sources = [
        sources[row.doc_id] for row in sorted(pieces, key=lambda row: row.sequence_id)
    ]
    assert len(ordered_sources) == len(sources)
    assert ordered_sources[:4096].count("books") == pytest.approx(4096 / 5, abs=1)


def test_empty_inputs(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, no_docs, [])
        ).collect()
        == []
    )
