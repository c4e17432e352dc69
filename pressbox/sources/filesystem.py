"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize the check-and-rename across threads.
_naming_lock = threading.Lock()


class FileMetadata(NamedTuple):
    """A file's size in bytes and its modification time in seconds since the Unix epoch."""

    size: int
    modified: float


def _open(spark: SparkSession, path: str):
    # Looking up the fully qualified class name avoids one JVM call per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _create_output_stream(spark: SparkSession, path: str):
    """Open a file for writing. Skip local checksum files, which external edits would invalidate."""
    fs, hadoop_path = _open(spark, path)
    if fs.getUri().getScheme() == "file":
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(fs.getUri(), spark._jsc.hadoopConfiguration())
    return fs.create(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _open(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme of the file system Spark resolves it to."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded PyArrow URI, mapping the ``s3a`` scheme to ``s3``."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"


def path_on_disk(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without a scheme or host."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def to_relative_paths(
    spark: SparkSession, uris: Iterable[str], folder: str
) -> list[str]:
    """Convert file URIs reported by a scan to paths relative to ``folder``."""
    base_path = path_on_disk(spark, folder).rstrip("/")
    return [unquote(urlsplit(uri).path).removeprefix(f"{base_path}/") for uri in uris]


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the byte size of each file matching a glob, keyed by path relative to ``folder``."""
    fs, hadoop_path = _open(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def list_files_recursive(spark: SparkSession, folder: str) -> dict[str, FileMetadata]:
    """Recursively list file metadata by relative path; empty if ``folder`` does not exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    base_path = path_on_disk(spark, folder)
    listing = fs.listFiles(hadoop_path, True)
    files = {}
    while listing.hasNext():
        status = listing.next()
        path = status.getPath().toUri().getPath().removeprefix(base_path).lstrip("/")
        files[path] = FileMetadata(status.getLen(), status.getModificationTime() / 1000)
    return files


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    stream = _create_output_stream(spark, temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        with _naming_lock:
            publish(spark, temp_path, path)
    except FileExistsError:
        remove_own(spark, temp_path)
        raise


def concatenate_files(
    spark: SparkSession, opening: str, parts: Iterable[str], path: str
) -> None:
    """Overwrite ``path`` with the ``opening`` text followed by the bytes of each part file."""
    target = _create_output_stream(spark, path)
    try:
        target.write(opening.encode())
        for part in parts:
            part_fs, part_path = _open(spark, part)
            source = part_fs.open(part_path)
            try:
                source.transferTo(target)
            finally:
                source.close()
    finally:
        target.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, source = _open(spark, draft)
    _, target = _open(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        error_type = FileExistsError if fs.exists(target) else OSError
        raise error_type(f"Could not publish {draft} as {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder in ``parent``. Only that folder is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a temporary folder and delete it when the ``with`` block exits."""
    temp_folder = create_temp_folder(spark, parent, prefix)
    try:
        yield temp_folder
    finally:
        remove_own(spark, temp_folder)


def remove_own(spark: SparkSession, own_path: str) -> None:
    """Delete a uniquely named file or folder that the caller created during this run."""
    fs, hadoop_path = _open(spark, own_path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
