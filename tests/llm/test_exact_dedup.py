import hashlib
import re
from collections import defaultdict

import duckdb
from pyspark.sql.functions import length, spark_partition_id

from doublebill.llm import corpus as corpus_module
from doublebill.llm import queries
from doublebill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_matches_sql, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = queries.exact_copy_groups(spark, sample_dir)
    assert assert_matches_sql(result_df, conn, queries.EXACT_COPY_GROUPS_SQL)


def test_query_matches_python_reference(spark, sample_dir):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows(
        queries.documents(spark, sample_dir).select("doc_id", "text")
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(
            doc_id
        )
    assert rows(queries.exact_copy_groups(spark, sample_dir)) == sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_deduplicates_edge_case_rows_by_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = sorted(row for row in EDGE_CASE_TEXTS.items() if row[0] not in (2, 9))
    assert rows(deduped_df.select("doc_id", "text")) == expected


def test_handles_hash_collisions_and_hot_key_without_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(corpus_module, "BROADCAST_IDS", 0)
    texts = ["a b", "c d", "c\n\td", "e f", "alone", " a b", "long twin", "long twin"]
    texts += ["a  b"] * 500
    result_df = find_exact_duplicates(
        make_corpus_df(spark, enumerate(texts)), salts=2, digest=length
    )
    groups = [(0, 501), (1, 2), (1, 2), (3, 1), (4, 1), (5, 1), (6, 2), (6, 2)] + [
        (0, 501)
    ] * 500
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(groups)
    ]
    assert rows(result_df.drop("digest")) == expected


def test_hot_key_is_spread_across_partitions_without_aqe(
    spark, like_a_cluster, configured
):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        result_pdf = (
            find_exact_duplicates(docs)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    duplicates = result_pdf[result_pdf.keep_id == 0]
    assert len(result_pdf) == 9000 and list(duplicates.group_size) == [3000] * 3000
    assert duplicates.task.value_counts().max() < 1000


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
