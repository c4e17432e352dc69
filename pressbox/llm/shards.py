"""Write a corpus as shards of token ids, pre-shuffled into training order.

Documents are ordered by a keyed hash and concatenated into a token stream, which is split into
fixed-length sequences. A Feistel permutation assigns each sequence a slot. Consecutive slots form a
shard, a headerless file of sequences, so the location of slot ``s`` can be computed directly.
Readers scan the files sequentially and need only a slot number to resume.

A completed folder contains the ``shard-*.bin`` files, an ``index`` table, and ``manifest.json``,
which is written last. Until then, ``plan.json`` allows an interrupted job to resume.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressbox.llm.arrays import (
    binary_array,
    rebatch_by_bytes,
    flat_bytes,
    concat_ranges,
)
from pressbox.llm.feistel import permute
from pressbox.llm.frames import (
    DOC_KEY,
    document_key_columns,
    select_with_key,
    text_bytes,
)
from pressbox.llm.scratch import Materializer, workspace, write_table
from pressbox.llm.tokenizer import encode_batch
from pressbox.sources import filesystem

_ENCODED_SCHEMA = "doc_id long, variant long, tokens binary"
_FRAGMENTS_SCHEMA = "slot long, offset long, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, "
    "doc_ids array<long>, sha256 string"
)

# Stream offsets come from a blockwise prefix sum. Block totals go through a single task and are
# broadcast, so the block count is capped. At the cap, each block holds a millionth of the corpus.
_MAX_BLOCKS = 1 << 20
_DOCUMENTS_PER_BLOCK = 64
# Limits on the bytes written per task and the shuffle tasks per wave.
_MAX_BYTES_PER_TASK = 256 << 20
_MAX_TASKS_PER_WAVE = 1 << 15


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate a slot and identify the sequence stored in it."""

    tokenizer: str
    dtype: str
    end_of_document: int
    key: int
    tokens: int
    sequence_length: int
    sequences_per_shard: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: tiktoken.Encoding,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Write shards to a ``folder`` accessible to all executors and return their index.

    The index has one row per ``slot``, with its ``sequence_id`` in the stream, ``shard``,
    ``byte_offset``, ``n_tokens`` excluding padding, ``doc_ids`` and the ``sha256`` of its bytes.
    Output depends only on the input rows and arguments, so task retries are idempotent.
    ``waves`` is the minimum number of write passes; each wave shuffles only its own tokens.

    The folder must be empty or contain an incomplete write of the same rows with the same
    arguments. When resuming, completed waves are skipped.

    Every row is followed by an end-of-document token, which also pads the last sequence. A null or
    empty text produces only that token, and its literal string in a text is encoded as ordinary
    text. Long texts span multiple sequences. Duplicate rows are each written at their own position.
    Null ids are listed as null, and other columns are ignored. Empty input produces a manifest and
    no shards.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    validate_output_folder(spark, folder)
    dtype = "<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4"
    with workspace(spark) as materialize:
        stream, total_tokens, fingerprint = _build_token_stream(
            docs, tokenizer, dtype, key, materialize
        )
        manifest = Manifest(
            tokenizer=tokenizer.name,
            dtype=dtype,
            end_of_document=tokenizer.eot_token,
            key=key,
            tokens=total_tokens,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
        )
        plan = {**asdict(manifest), "fingerprint": fingerprint, "waves": waves}
        _begin_or_resume(spark, folder, json.dumps(plan))
        for shards in _plan_waves(manifest, waves):
            _write_wave(stream, folder, manifest, shards)
    filesystem.create_text(
        spark, f"{folder}/manifest.json", json.dumps(asdict(manifest))
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{folder}/index", recursiveFileLookup=True
    )


def validate_output_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` unless the folder is empty or contains an incomplete write."""
    names = filesystem.list_names(spark, folder)
    if names and ("manifest.json" in names or "plan.json" not in names):
        raise FileExistsError(f"{folder} is not empty")


def read_manifest(folder: str) -> Manifest:
    """Read the manifest from a completed output folder."""
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/manifest.json") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the token ids of each sequence in training order, starting at ``first_slot``."""
    manifest = read_manifest(folder)
    fs, path = _resolve_filesystem(folder)
    first_shard, slots_to_skip = divmod(
        min(first_slot, manifest.sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(_shard_path(path, shard)) as file:
            file.seek(slots_to_skip * manifest.stride if shard == first_shard else 0)
            while record := file.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (unescaped, ``s3a`` for S3) to a PyArrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    if not rest.startswith("/"):
        return FileSystem.from_uri(os.path.abspath(folder))
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    dtype: str,
    key: int,
    materialize: Materializer,
) -> tuple[DataFrame, int, int]:
    """Return each row's ``tokens`` and ``start`` offset, plus the stream length and fingerprint."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            tokens = _encode_texts(batch["text"], broadcast_tokenizer.value, dtype)
            yield batch.select(DOC_KEY).append_column("tokens", tokens)

    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct(document_key_columns()["doc_id"])
    ).first()
    encoded = select_with_key(docs, text=text_bytes()).mapInArrow(
        tokenize, _ENCODED_SCHEMA
    )
    # Unique ids rule out duplicate rows, so skip the shuffle needed to count them.
    with_counts = (
        encoded.withColumn("count", F.lit(1).cast("long"))
        if row_count == distinct_id_count
        else encoded.groupBy(*DOC_KEY, "tokens").count()
    )
    num_blocks = min(_MAX_BLOCKS, row_count // _DOCUMENTS_PER_BLOCK + 1)
    token_count = (F.length("tokens") / np.dtype(dtype).itemsize).cast("long")
    block_window = Window.partitionBy("block").orderBy("lot", *DOC_KEY, "copy")
    with_offsets = materialize(
        with_counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn(
            "lot", F.shiftrightunsigned(F.xxhash64(F.lit(key), *DOC_KEY, "copy"), 2)
        )
        .withColumns(
            {"block": F.expr(f"lot DIV {2**62 // num_blocks + 1}"), "size": token_count}
        )
        .withColumn("within", F.sum("size").over(block_window) - F.col("size"))
        .select("block", "lot", "within", "size", "doc_id", "tokens")
    )
    broadcast_tokenizer.destroy()
    block_totals = with_offsets.groupBy("block").agg(
        F.sum("size").alias("total"), F.bit_xor("lot").alias("lot")
    )
    block_offset = F.sum("total").over(Window.orderBy("block")) - F.col("total")
    block_totals = materialize(block_totals.withColumn("before", block_offset))
    stream = with_offsets.join(F.broadcast(block_totals), "block").select(
        F.expr("before + within AS start"), "doc_id", "tokens"
    )
    total_tokens, fingerprint = block_totals.agg(
        F.sum("total"), F.bit_xor("lot")
    ).first()
    return stream, total_tokens or 0, fingerprint or 0


def _encode_texts(
    texts: pa.Array, tokenizer: tiktoken.Encoding, dtype: str
) -> pa.Array:
    token_ids, offsets = encode_batch(tokenizer, texts)
    token_ids = np.insert(token_ids.astype(dtype), offsets[1:], tokenizer.eot_token)
    return binary_array(
        token_ids, (offsets + np.arange(len(offsets))) * token_ids.itemsize
    )


def _begin_or_resume(spark: SparkSession, folder: str, plan: str) -> None:
    if not filesystem.exists(spark, f"{folder}/plan.json"):
        filesystem.create_text(spark, f"{folder}/plan.json", plan)
    elif filesystem.read_text(spark, f"{folder}/plan.json") != plan:
        raise FileExistsError(
            f"{folder} holds an unfinished write of other rows or arguments"
        )


def _plan_waves(manifest: Manifest, at_least: int) -> list[range]:
    shards = range(max(manifest.shards, 1))
    shards_per_wave = min(
        -(-len(shards) // at_least),
        _MAX_TASKS_PER_WAVE * _max_shards_per_task(manifest),
    )
    return [
        shards[start : start + shards_per_wave] for start in shards[::shards_per_wave]
    ]


def _max_shards_per_task(manifest: Manifest) -> int:
    return max(
        _MAX_BYTES_PER_TASK // (manifest.stride * manifest.sequences_per_shard), 1
    )


def _write_wave(
    stream: DataFrame, folder: str, manifest: Manifest, shards: range
) -> None:
    """Write a range of shards, skipping it if its index (published last) already exists.

    Slots are contiguous, so shards can be range-partitioned across tasks without sampling.
    """
    spark = stream.sparkSession
    index_path = f"{folder}/index/from-shard-{shards.start}"
    if filesystem.exists(spark, index_path):
        return
    target_shards_per_task = -(
        -len(shards) // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shards_per_task = min(target_shards_per_task, _max_shards_per_task(manifest))
    relative_shard_sql = f"slot DIV {manifest.sequences_per_shard:d} - {shards.start}"
    with filesystem.short_lived_folder(spark, folder, "_drafts") as staging_folder:
        index_df = (
            stream.mapInArrow(
                partial(
                    _split_at_sequence_boundaries, manifest=manifest, shards=shards
                ),
                _FRAGMENTS_SCHEMA,
            )
            .repartitionById(
                len(shards[::shards_per_task]),
                F.expr(f"int(({relative_shard_sql}) DIV {shards_per_task})"),
            )
            .sortWithinPartitions("slot", "offset")
            .mapInArrow(
                partial(_write_shard_files, drafts=staging_folder, manifest=manifest),
                _INDEX_SCHEMA,
            )
        )
        write_table(index_df, f"{staging_folder}/index")
        filesystem.publish(spark, f"{staging_folder}/index", index_path)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], manifest: Manifest, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments that belong to ``shards``."""
    sequence_length = manifest.sequence_length
    bytes_per_token = np.dtype(manifest.dtype).itemsize
    for batch in rebatch_by_bytes(batches, "tokens"):
        data, offsets = flat_bytes(batch["tokens"])
        starts = batch["start"].to_numpy()
        counts = (
            (starts + np.diff(offsets) // bytes_per_token - 1) // sequence_length
            - starts // sequence_length
            + 1
        )
        rows = np.arange(len(batch)).repeat(counts)
        sequence_ids = concat_ranges(starts // sequence_length, counts)
        fragment_starts = np.maximum(starts[rows], sequence_ids * sequence_length)
        fragment_offsets = np.append(
            offsets[rows] + (fragment_starts - starts[rows]) * bytes_per_token,
            len(data),
        )
        slots = permute(sequence_ids, manifest.sequences, manifest.key)
        fragments = pa.record_batch(
            {
                "slot": slots,
                "offset": fragment_starts % sequence_length,
                "doc_id": batch["doc_id"].take(rows),
                "tokens": binary_array(data, fragment_offsets),
            }
        )
        shard_ids = slots // manifest.sequences_per_shard
        yield fragments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], drafts: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments to shard files, staging each in ``drafts`` until it is complete."""
    fs, path = _resolve_filesystem(drafts)
    pad_token = np.array(manifest.end_of_document, manifest.dtype).tobytes()
    fragments = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_fragments in groupby(
        fragments, lambda row: row["slot"] // manifest.sequences_per_shard
    ):
        staging_path = f"{path}/{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(staging_path, buffer_size=1 << 20) as file:
            for slot, slot_fragments in groupby(
                shard_fragments, lambda row: row["slot"]
            ):
                doc_ids, chunks = zip(
                    *((row["doc_id"], row["tokens"]) for row in slot_fragments)
                )
                token_count = sum(map(len, chunks)) // len(pad_token)
                record = b"".join(chunks) + pad_token * (
                    manifest.sequence_length - token_count
                )
                file.write(record)
                index_rows.append(
                    (slot, token_count, doc_ids, sha256(record).hexdigest())
                )
        fs.move(staging_path, _shard_path(path.rpartition("/")[0], shard))
        yield _build_index_batch(manifest, *zip(*index_rows))


def _build_index_batch(
    manifest: Manifest,
    slots: tuple,
    token_counts: tuple,
    doc_ids: tuple,
    digests: tuple,
) -> pa.RecordBatch:
    slot_ids = np.array(slots)
    return pa.record_batch(
        {
            "slot": slot_ids,
            "sequence_id": permute(
                slot_ids, manifest.sequences, manifest.key, inverse=True
            ),
            "shard": slot_ids // manifest.sequences_per_shard,
            "byte_offset": slot_ids % manifest.sequences_per_shard * manifest.stride,
            "n_tokens": pa.array(token_counts),
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            "sha256": pa.array(digests),
        }
    )
