"""Tests for the Feistel permutation and for round-tripping texts through training shards."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256, sha512

import numpy as np
import pytest
import xxhash

from pressbox.llm import shards as writer
from pressbox.llm.feistel import permute
from pressbox.llm.shards import read_manifest, read_sequences, write_shards
from pressbox.llm.tokenizer import load_tokenizer
from tests.builders import records
from tests.llm.corpus import documents, prose, add_conflicting_columns

ROWS = [
    *((n, prose(n, n)) for n in range(40)),
    *[(7, prose(7, 7))] * 2,
    (50, None),
    (None, "no id, and <|endoftext|> is only text\0 🙂"),
    (51, prose(51, 20_000)),
]
SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 300, "key": 5}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shards") / "100% new"


@pytest.fixture(scope="module")
def index(spark, folder, tokenizer):
    docs = add_conflicting_columns(documents(spark, ROWS))
    return records(
        write_shards(docs, str(folder), tokenizer, **SHARD_OPTIONS).orderBy("slot")
    )


def read_shard_bytes(folder) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, key=3, inverse=True).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (permute(indices, len(indices), key) for key in (1, 2))
    correlations = np.corrcoef(
        [indices, slots_a, slots_b, np.roll(slots_a, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    endpoints = np.array([0, 10**15 - 1])
    assert (
        permute(permute(endpoints, 10**15, 1), 10**15, 1, inverse=True).tolist()
        == endpoints.tolist()
    )


def test_shards_decode_to_input_rows(folder, index, tokenizer):
    manifest = read_manifest(str(folder))
    sequences = np.array(list(read_sequences(str(folder))))
    slots = permute(np.arange(len(sequences)), len(sequences), manifest.key)
    stream, padding = np.split(sequences[slots].ravel(), [manifest.tokens])
    assert set(padding) <= {tokenizer.eot_token}
    encoded_docs = np.split(stream, np.flatnonzero(stream == tokenizer.eot_token) + 1)[
        :-1
    ]
    texts = [tokenizer.decode(tokens[:-1].tolist()) for tokens in encoded_docs]
    indexed_sequences = [
        (index[slot], sequences[slot][: index[slot]["n_tokens"]]) for slot in slots
    ]
    doc_ids = [
        n
        for row, tokens in indexed_sequences
        for n in row["doc_ids"][: (tokens == tokenizer.eot_token).sum()]
    ]
    assert Counter(zip(doc_ids, texts)) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_index_locates_each_slot_at_fixed_stride(folder, index):
    shards = read_shard_bytes(folder)
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {300 * 128}
    assert [row["slot"] for row in index] == sorted(row["sequence_id"] for row in index)
    for slot, row in enumerate(index):
        assert (row["shard"], row["byte_offset"]) == (slot // 300, slot % 300 * 128)
        assert (
            sha256(shards[row["shard"]][row["byte_offset"] :][:128]).hexdigest()
            == row["sha256"]
        )


def test_reading_resumes_at_any_slot(folder, index):
    all_sequences = [tokens.tolist() for tokens in read_sequences(str(folder))]
    for slot in (1, 299, 300, len(index) - 1, len(index), 10**9):
        assert [
            tokens.tolist() for tokens in read_sequences(str(folder), slot)
        ] == all_sequences[slot:]


def reference_shuffle_slot(sequence_id: int, size: int, key: int) -> int:
    """Compute a sequence's slot using a scalar Feistel network with cycle-walking."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    left, right = divmod(sequence_id, 2**half_bits)
    for offset in range(0, 64, 8):
        mixed = right ^ int.from_bytes(
            sha512(str(key).encode()).digest()[offset : offset + 8], "little"
        )
        for _ in range(2):
            mixed = mixed * 0x9E3779B97F4A7C15 % 2**64
            mixed ^= mixed >> 29
        left, right = right, left ^ mixed % 2**half_bits
    slot = right * 2**half_bits + left
    return slot if slot < size else reference_shuffle_slot(slot, size, key)


def test_shard_files_match_in_memory_reference(folder, index, tokenizer):
    def compute_shuffle_hash(doc_id: int | None, text: str | None, copy: int) -> int:
        """Reproduce Spark's multi-column xxhash64: each non-null value's hash seeds the next."""
        seed = 42
        text_hash = 42 if text is None else xxhash.xxh64_intdigest(text.encode(), 42)
        for value, width in (
            (SHARD_OPTIONS["key"], 4),
            (doc_id, 8),
            (text_hash, 8),
            (copy, 8),
        ):
            if value is not None:
                seed = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), seed)
        return seed

    copies = [
        (*row, copy + 1)
        for row, count in Counter(ROWS).items()
        for copy in range(count)
    ]
    eot_token, stream = tokenizer.eot_token, []
    for _, text, _ in sorted(copies, key=lambda row: compute_shuffle_hash(*row)):
        stream += [*tokenizer.encode_ordinary(text or ""), eot_token]
    sequences = np.array(stream + [eot_token] * (-len(stream) % 64), "<u2").reshape(
        -1, 64
    )
    order = np.argsort(
        [
            reference_shuffle_slot(n, len(sequences), SHARD_OPTIONS["key"])
            for n in range(len(sequences))
        ]
    )
    assert b"".join(read_shard_bytes(folder)) == sequences[order].tobytes()


def test_shard_files_are_independent_of_partitioning(
    spark, folder, index, tokenizer, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", "2")
    write_shards(
        documents(spark, ROWS[::-1], 7),
        str(tmp_path),
        tokenizer,
        **SHARD_OPTIONS,
        waves=1,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder)


def test_tasks_per_wave_are_bounded_for_large_corpus():
    manifest = writer.Manifest("any", "<u2", 0, 0, 30 * 10**12, 2048, 4096)
    waves = writer._plan_waves(manifest, at_least=2)
    assert (
        sum(map(len, waves)) == manifest.shards and max(map(len, waves)) == 16 * 32_768
    )


def test_resumes_interrupted_write(
    spark, folder, index, tokenizer, tmp_path, monkeypatch
):
    docs = documents(spark, ROWS)
    write_table = writer.write_table

    def fail_after_index_write(df, path):
        write_table(df, path)
        if (tmp_path / "index").exists():
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(writer, "write_table", fail_after_index_write)
        write_shards(docs, str(tmp_path), tokenizer, **SHARD_OPTIONS)
    first_shard_stat = (tmp_path / "shard-00000000.bin").stat()
    with pytest.raises(FileExistsError, match="other rows"):
        write_shards(
            docs.withColumn("doc_id", docs.doc_id + 1),
            str(tmp_path),
            tokenizer,
            **SHARD_OPTIONS,
        )
    resumed = write_shards(docs, str(tmp_path), tokenizer, **SHARD_OPTIONS)
    assert (tmp_path / "shard-00000000.bin").stat() == first_shard_stat
    assert (records(resumed.orderBy("slot")), read_shard_bytes(tmp_path)) == (
        index,
        read_shard_bytes(folder),
    )
    assert list(tmp_path.glob("_*")) == []


def test_duplicate_row_does_not_reorder_other_documents(spark, tokenizer, tmp_path):
    def write_and_get_doc_order(rows: list[tuple]) -> list[int]:
        output_dir = f"{tmp_path}/{len(rows)}"
        (index_row,) = write_shards(
            documents(spark, rows), output_dir, tokenizer
        ).collect()
        assert sorted(index_row.doc_ids) == sorted(doc_id for doc_id, _ in rows)
        return [doc_id for doc_id in index_row.doc_ids if doc_id]

    rows = [(n, prose(n, 3)) for n in range(30)]
    assert write_and_get_doc_order(rows) == write_and_get_doc_order([*rows, rows[0]])


def test_refuses_to_overwrite_existing_output(spark, folder, index, tokenizer):
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ROWS), str(folder), tokenizer)


def test_handles_empty_input(spark, tokenizer, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path), tokenizer).collect() == []
    assert list(read_sequences(str(tmp_path))) == read_shard_bytes(tmp_path) == []
