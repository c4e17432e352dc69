"""Read a directory tree of many small files, distributing both listing and reading across tasks.

Spark's built-in readers hold the entire listing in one process and initialize a Hadoop reader per
file, which takes longer than reading a small file.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.session import materialize
from pressbox.sources import filesystem

# Pickle this module by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``place`` is a path relative to the tree's root, with a leading slash. Folders have a null size.
_LISTING_SCHEMA = pa.schema({"place": pa.string(), "size": pa.int64()})
# The names that Spark's readers ignore, and the characters that they escape in a URI.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]')

_CODECS = {"gz": "gzip", "bz2": "bz2"}
_HADOOP_CODEC_PATTERN = r"(?i)\.(deflate|snappy|lz4|lzo|zstd?|gzip)\z"
_BATCH_BYTES, _TASK_BYTES = 4 << 20, 64 << 20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 4 << 10


def read_file_tree(
    spark: SparkSession, top: str, places: Sequence[str], depth: int
) -> DataFrame | None:
    """Read the ``uri`` and ``body`` of each file under ``places``, which are relative to ``top``.

    Empty files have a null body. Folders in the first ``depth`` levels are distributed across
    tasks. Returns ``None`` if PyArrow cannot open the folder or a file requires a Hadoop codec.
    """
    root = filesystem.to_arrow_uri(spark, top)
    if not _can_open(root):
        return None
    cores = spark.sparkContext.defaultParallelism
    listing_ddl = "place string, size long"
    listing = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(places))).alias("place"),
        F.lit(None).cast("long").alias("size"),
    )
    for _ in range(depth):
        listing = listing.mapInArrow(
            partial(_list_files, root=root, levels=1), listing_ddl
        ).repartition(cores)
    files = materialize(
        listing.mapInArrow(
            partial(_list_files, root=root, levels=math.inf), listing_ddl
        )
    )
    cost_bytes, needs_hadoop_codec = files.agg(
        F.sum(F.col("size") + _FILE_OPEN_COST_BYTES),
        F.bool_or(F.col("place").rlike(_HADOOP_CODEC_PATTERN)),
    ).first()
    if needs_hadoop_codec:
        return None
    cost_bytes = cost_bytes or 1
    num_tasks = max(
        math.ceil(cost_bytes / _TASK_BYTES),
        min(cores, math.ceil(cost_bytes / _BATCH_BYTES)),
    )
    read = partial(_read_files, root=root, prefix=filesystem.qualify_path(spark, top))
    bodies = files.repartition(num_tasks, "place").mapInArrow(
        read, "uri string, body binary"
    )
    return bodies.withColumn("body", F.col("body").cast("string"))


def _can_open(root: str) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(root)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_files(
    batches: Iterator[pa.RecordBatch], root: str, levels: float
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its contents, recursing at most ``levels`` deep."""
    fs, base_path = FileSystem.from_uri(root)

    def walk(place: str, size: int | None, levels: float) -> Iterator[dict]:
        if size is not None or not levels:
            yield {"place": place, "size": size}
            return
        for entry in fs.get_file_info(FileSelector(base_path + place)):
            if not _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name):
                entry_size = entry.size if entry.is_file else None
                yield from walk(f"{place}/{entry.base_name}", entry_size, levels - 1)

    rows = (row for batch in batches for row in batch.to_pylist())
    entries = (entry for row in rows for entry in walk(**row, levels=levels))
    while chunk := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str, prefix: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for batch in batches:
        uris, bodies, buffered_bytes = [], [], 0
        for file_count, file in enumerate(batch.to_pylist(), 1):
            subpath, body = file["place"], None
            if file["size"]:
                codec = _CODECS.get(subpath.rpartition(".")[2])
                with fs.open_input_stream(
                    base_path + subpath, compression=codec
                ) as stream:
                    body = stream.read(None if codec else file["size"])
                buffered_bytes += len(body)
            uris.append(
                _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), prefix + subpath)
            )
            bodies.append(body)
            if buffered_bytes >= _BATCH_BYTES or file_count == len(batch):
                yield pa.record_batch(
                    {"uri": uris, "body": pa.array(bodies, pa.binary())}
                )
                uris, bodies, buffered_bytes = [], [], 0
