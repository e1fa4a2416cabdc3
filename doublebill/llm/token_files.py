"""A tokenised corpus as seekable files: ``frames/*.zst`` and a ``manifest`` table that lists them.

Tasks write straight to the folder, so it must be on storage that both Spark and Arrow reach: a
shared mount, HDFS, S3 or GCS. Each attempt uses new file names, and only the manifest, which Spark
commits, says which files count. A lost executor thus leaves an unused file, never a torn corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doublebill.llm.arrays import to_binary_array, lengths_to_offsets, mark_run_starts
from doublebill.llm.corpus import Batches, rebatch, select_texts
from doublebill.llm.encoding import TextEncoder
from doublebill.llm.seekable import FrameReader, FrameWriter
from doublebill.operators.ranking import add_running_totals
from doublebill.session import add_library_to_worker_path, get_shuffle_partitions
from doublebill.sources.paths import exists, resolve_path
from doublebill.sources.scratch import materialize

TOKENS_PER_FILE = 1 << 27
_TOKENS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, file_tokens: int = TOKENS_PER_FILE
) -> None:
    """Encode every text and write it, in ascending ``doc_id`` order, to a new corpus at ``path``.

    A file is closed after the document that brings it to at least ``file_tokens`` tokens, so
    documents are never split across files. A null or empty text is encoded as just the EOS token.
    Rows with duplicate ids are all written, ordered by text; rows with a null id cannot be ordered
    and are dropped. Empty input produces an empty corpus. An existing corpus is never overwritten.
    Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/manifest/part-*"):
        raise FileExistsError(f"{path} already holds a corpus")
    frames_uri = _resolve_frames_uri(spark, path)

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(frames_uri)
        documents = _encode_documents(batches, encoder)
        for file_index, first_document in enumerate(documents):
            file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{file_name}", None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, encoder.id_bytes)
                for document in chain([first_document], documents):
                    writer.add(*document)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": writer.doc_ids[:1],
                    "last_doc_id": writer.doc_ids[-1:],
                    "n_docs": [len(writer.doc_ids)],
                    "n_tokens": [writer.n_tokens],
                }
            )

    valid_docs = select_texts(docs).filter(col("doc_id").isNotNull())
    partitioned = valid_docs.repartitionByRange(get_shuffle_partitions(spark), "doc_id")
    file_stats = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    with_offsets = add_running_totals(file_stats, [], ["file"], tokens=col("n_tokens"))
    manifest = with_offsets.select(
        *file_stats.columns, col("tokens_before").alias("start")
    )
    manifest.write.mode("append").parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. Only files whose id range contains a requested id are opened, and only the
    requested frames are decompressed. Unknown ids are ignored. A corrupt frame fails the job.
    """
    add_library_to_worker_path(spark)
    frames_uri = _resolve_frames_uri(spark, path)
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(frames_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            min_id = entry["first_doc_id"]
            max_id = entry["last_doc_id"]
            if requested_ids is None or np.any(
                (min_id <= requested_ids) & (requested_ids <= max_id)
            ):
                with fs.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _read_frames(
                        FrameReader(file), entry["start"], requested_ids
                    )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    partitioned = manifest.repartitionByRange(get_shuffle_partitions(spark), "file")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_frames_uri(spark: SparkSession, path: str) -> str:
    uri = resolve_path(spark, f"{path}/frames")[1].toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def _encode_documents(
    batches: Batches, encoder: TextEncoder
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in rebatch(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield doc_id, token_ids[start:stop]


def _read_frames(
    reader: FrameReader, file_start: int, requested_ids: np.ndarray | None
) -> Batches:
    frames = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        frames = frames[np.isin(reader.doc_ids, requested_ids)]
    lengths = np.diff(reader.starts)
    chunk_starts = np.flatnonzero(
        mark_run_starts(np.cumsum(lengths[frames]) // _TOKENS_PER_READ)
    )
    for chunk in np.split(frames, chunk_starts)[1:]:
        token_ids = np.concatenate(
            [reader.ids(frame) for frame in chunk.tolist()], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[chunk],
                "start": file_start + reader.starts[chunk],
                "n_tokens": lengths[chunk],
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths[chunk])),
            }
        )
