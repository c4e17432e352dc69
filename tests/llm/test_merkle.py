"""Tests for the Merkle manifest against in-memory reference trees. All rows are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pressbox.llm.label_queue import ExternalPriorityQueue
from pressbox.llm.merkle import DEFAULT_FIELDS, Manifest, build_manifest
from pressbox.llm.queries import manifest_audit
from pressbox.session import run_concurrently
from tests.builders import records
from tests.llm.corpus import count_rows_by, documents, prose, add_conflicting_columns


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (None if row[name] is None else str(row[name]) for name in DEFAULT_FIELDS)
    return digest(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in values)
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[tuple]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, span = [()] * len(nodes), 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf in range(len(proofs)):
            group_index, offset = divmod(leaf // span, fan_out)
            proofs[leaf] += (
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                ),
            )
        nodes, span = [digest(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def reference_merkle_proofs(rows: list[dict], fan_out: int = 16) -> Counter:
    """Return the expected multiset of (doc_id, leaf, subroot, root, proof) for all rows."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))
    ):
        by_source[row["source"] is not None, (row["source"] or "").encode()].append(row)
    sources = [by_source[key] for key in sorted(by_source)]
    trees = [
        build_merkle_tree([*map(leaf_of, source_rows)], fan_out)
        for source_rows in sources
    ]
    root, suffixes = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return Counter(
        (row["doc_id"], leaf_of(row), subroot, root, proof + suffix)
        for source_rows, (subroot, proofs), suffix in zip(sources, trees, suffixes)
        for row, proof in zip(source_rows, proofs)
    )


def table(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text"))


def listed(manifest: Manifest) -> Counter:
    return Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in manifest.proofs().collect()
    )


def test_proofs_match_reference_across_tree_shapes(spark, setting):
    def assert_matches_reference(sizes: list[int], fan_out: int) -> None:
        sources = [
            f"s{source}" for source, size in enumerate(sizes) for _ in range(size)
        ]
        docs = table(
            spark,
            [(7 * n % 1009 - 99, f"t{n}", "xx", s) for n, s in enumerate(sources)],
        )
        assert listed(build_manifest(docs, fan_out=fan_out)) == reference_merkle_proofs(
            records(docs), fan_out
        )

    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shapes = [
        ([1], 16),
        ([17], 16),
        ([1, 1], 16),
        ([257, 1, 16], 16),
        ([28, 1, 3, 4, 9, 10, 1], 3),
    ]
    run_concurrently(
        spark, *(partial(assert_matches_reference, *shape) for shape in shapes)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    sources = [None, "", "a", "Z", "é", "\uffff", "🙂"]
    rows = [
        (n % 3 or None, ["", None, "-", "é🙂"][n % 4], None, sources[n % 7])
        for n in range(40)
    ]
    docs = table(spark, [*rows, *rows[:9], (5, prose(1, 200_000), "xx", None)])
    conflicting_df = add_conflicting_columns(docs).withColumns(
        dict.fromkeys(["leaf", "to", "group"], F.lit(1))
    )
    manifest = build_manifest(conflicting_df, fan_out=2)
    assert listed(manifest) == reference_merkle_proofs(records(docs), 2)
    assert count_rows_by(manifest.verify(conflicting_df), "verified") == {(True,): 50}


def test_saved_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [(n, f"Text {n}", "xx", "ab"[n % 2]) for n in range(40)]
    root = build_manifest(table(spark, rows), str(tmp_path)).root()
    manifest = Manifest(spark, str(tmp_path))
    # Deliberately invalid: modified text, modified source, a nulled value and an unknown ID.
    tampered_rows = [
        (0, "text 0", "xx", "a"),
        (1, "Text 1", "xx", "a"),
        (2, "Text 2", None, "a"),
        (99,),
    ]
    results = (
        manifest.verify(table(spark, tampered_rows + rows[3:6]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.verified for row in results] == [False] * 3 + [True] * 3 + [False]
    assert [row.root for row in results] == [root] * 6 + [None]
    assert len({row.folded_root for row in results}) == 5


def test_audit_hashes_each_proof(spark):
    docs = table(spark, [(n, f"t{n}", "xx", "aab"[n % 3]) for n in range(60)])
    assert count_rows_by(
        manifest_audit(docs, docs), "doc_id", "proof_sha256", "folded_root"
    ) == {
        (doc_id, digest(*map("".join, proof)), root): 1
        for doc_id, _, _, root, proof in reference_merkle_proofs(records(docs))
    }


def test_handles_empty_input(spark):
    manifest = build_manifest(table(spark, []))
    assert (manifest.root(), manifest.proofs().collect()) == (None, [])
    assert count_rows_by(manifest.verify(table(spark, [(1, "a")])), "verified") == {
        (False,): 1
    }


@pytest.mark.parametrize("descending", [False, True])
def test_priority_queue_drains_levels_in_order(spark, tmp_path, descending):
    queue = ExternalPriorityQueue(str(tmp_path), descending)
    for levels in ([10, 2], [2, 7], []):
        messages = spark.createDataFrame(
            [((level,),) for level in levels], "to struct<level: int>"
        )
        queue.push(messages)
    popped = [(level, batch_df.count()) for level, batch_df in queue.drain()]
    assert popped == sorted([(2, 2), (7, 1), (10, 1)], reverse=descending)
