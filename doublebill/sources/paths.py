"""Path validation and small metadata file I/O for any Hadoop-compatible file system."""

import os
import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import takewhile

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_WILDCARD = re.compile(r"[*?\[{]")
# Matches Spark job output: part files, marker files, checksums and partition directories.
_JOB_OUTPUT_GLOB = "{part-*,_*,.*.crc,*=*}"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the fully qualified Hadoop ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a literal path or glob, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a literal path or glob matches any existing path."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def count_sequential_paths(spark: SparkSession, get_path: Callable[[int], str]) -> int:
    """Count how many of ``get_path(0), get_path(1), ...`` exist, assuming in-order creation.

    Uses exponential search instead of a directory listing: about ``2 log2 n`` existence checks.
    """

    def is_missing(index: int) -> bool:
        fs, hadoop_path = resolve_path(spark, get_path(index))
        return not fs.exists(hadoop_path)

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
    )


def _get_glob_prefix(pattern: str) -> str:
    segments = takewhile(
        lambda segment: not _WILDCARD.search(segment), str(pattern).split("/")
    )
    return "".join(f"{segment}/" for segment in segments) or "."


def get_common_prefix_depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth of the directory prefix known to be shared by all files in ``pattern``."""
    fs, hadoop_path = resolve_path(spark, _get_glob_prefix(pattern))
    return hadoop_path.depth() - fs.isFile(hadoop_path)


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    uri = resolve_path(spark, path)[1].toUri()
    real_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{real_path.rstrip('/')}/"


def require_disjoint_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise ``ValueError`` if an output path equals, contains or is nested under ``source``.

    Spark's overwrite mode would delete such an input before failing.
    """

    def paths_overlap(*paths: str) -> bool:
        outer, inner = sorted(_canonicalize_path(spark, path) for path in paths)
        return inner.startswith(outer)

    for output in outputs:
        # A glob can match many files, so expand it only if its prefix overlaps the output.
        if paths_overlap(_get_glob_prefix(source), output) and any(
            paths_overlap(path, output) for path in matches(spark, source) or [source]
        ):
            raise ValueError(f"The output {output} overlaps the input {source}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if overwriting ``path`` would delete anything but Spark job output."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    job_outputs = fs.globStatus(hadoop_path.suffix(f"/{_JOB_OUTPUT_GLOB}")) or ()
    if len(job_outputs) < len(fs.listStatus(hadoop_path)):
        raise ValueError(f"Not replacing {path}: it holds files that no job wrote")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a metadata file, or ``None`` if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = _get_raw_file_system(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(
    spark: SparkSession, path: str, text: str, replace: bool = True
) -> None:
    """Write a metadata file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = _get_raw_file_system(fs).create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a metadata file exclusively: all but one writer to a path get ``FileExistsError``.

    This holds on local disks and HDFS; object stores must be configured for conditional writes.
    """
    fs, hadoop_path = resolve_path(spark, path)
    if hadoop_path.toUri().getScheme() == "file":
        # Hadoop's local file system does a non-atomic check-then-create, so writers could race.
        local_path = hadoop_path.toUri().getPath()
        os.makedirs(os.path.dirname(local_path), exist_ok=True)
        with open(local_path, "x", encoding="utf-8") as file:
            file.write(text)
        return
    try:
        write_small_file(spark, path, text, replace=False)
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def _get_raw_file_system(fs: JavaObject) -> JavaObject:
    # Bypass local checksums: they live in a sidecar file that a crash can leave out of sync.
    return fs.getRaw() if fs.getScheme() == "file" else fs
