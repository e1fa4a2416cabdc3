"""Skew-resistant exact deduplication that never shuffles all copies of a text to one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from doublebill.llm.corpus import deduplicate_by_id, only, select_texts, exclude_ids
from doublebill.session import get_shuffle_partitions
from doublebill.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_TO_NORMALIZE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Salted key for joining documents to their duplicate group, so a hot text is spread over all tasks.
_SALTED_KEY = ["digest", "share"]


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; the smallest id in each group is kept. A text with a unique digest has no duplicates and
    skips further comparison. The rest are aggregated in three stages, each comparing full texts,
    so the result is correct regardless of ``digest`` collisions.

    Null and empty texts are equal. Texts of any length are compared in full. Null and duplicate
    ids are handled as in ``deduplicate_by_id``. Other columns are ignored regardless of their
    names. Empty input returns no rows.
    """
    return _group_duplicates(deduplicate_by_id(docs), salts, digest)


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _group_duplicates(docs, salts, _sha256).filter("NOT kept"))


def _group_duplicates(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    join_salt = pmod(
        xxhash64("doc_id"), lit(max(salts, get_shuffle_partitions(docs.sparkSession)))
    )

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        normalized = df.select(
            "doc_id",
            regexp_replace("text", _WHITESPACE_TO_NORMALIZE, " ").alias("content"),
        )
        return normalized.withColumns(
            {"digest": digest(col("content")), "share": join_salt}
        )

    corpus = select_texts(docs)
    digests = materialize(normalize_and_hash(corpus).drop("content"))
    duplicate_keys = materialize(_find_duplicate_salted_keys(digests))
    candidates = only(corpus, digests.join(duplicate_keys, _SALTED_KEY, "left_semi"))
    canonical_docs = duplicate_keys.join(
        materialize(_select_canonical_docs(normalize_and_hash(candidates), salts)),
        "digest",
    )

    # A digest with one distinct text identifies its group. On a collision, also join on the text.
    colliding_groups = canonical_docs.filter(col("content").isNotNull())
    assignments = digests.join(
        canonical_docs.filter(col("content").isNull()), _SALTED_KEY, "left"
    )
    if not colliding_groups.isEmpty():
        colliding_docs = normalize_and_hash(
            only(corpus, digests.join(colliding_groups, _SALTED_KEY, "left_semi"))
        )
        assignments = assignments.join(
            colliding_groups.select(*_SALTED_KEY), _SALTED_KEY, "left_anti"
        ).unionByName(colliding_docs.join(colliding_groups, [*_SALTED_KEY, "content"]))
    keep_id = coalesce("keep_id", "doc_id")
    return assignments.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _find_duplicate_salted_keys(digests: DataFrame) -> DataFrame:
    """Return the distinct ``digest, share`` keys for digests that occur in multiple documents."""
    docs_per_digest = F.sum("count").over(Window.partitionBy("digest"))
    key_counts = (
        digests.groupBy(*_SALTED_KEY).count().withColumn("in_all", docs_per_digest)
    )
    return key_counts.filter("in_all > 1").select(*_SALTED_KEY)


def _select_canonical_docs(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Select one canonical document per text, retaining ``content`` only on a digest collision.

    1. Map-side: partial aggregation leaves one row per text in each task.
    2. Per salt: all rows in a task share a salt, so a hot text is merged in ``salts`` groups.
    3. Global: at most ``salts`` partial results are merged for each text.
    """
    salted = hashed_docs.withColumn("salt", spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    canonical_docs = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return canonical_docs.withColumn("content", when(has_collision, col("content")))
