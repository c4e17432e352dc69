"""Build a Merkle manifest: a root digest for a dataset and an inclusion proof for each row.

Rows are the leaves of one tree per source. The roots of these trees, the subroots, are the leaves
of a top-level tree. Every node has a label ``(level, tree, index)`` that sorts before its parent's.
A bottom-up sweep sends digests to the parents through a priority queue. A top-down sweep then
gives each node the proof suffix shared by all leaves below it.

No node has more than ``fan_out`` children, so task size does not depend on source size. Digests
are lowercase hex SHA-256 and are hashed as hex strings. Digests are shuffled; texts never are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm.frames import union_all
from pressbox.llm.label_queue import ExternalPriorityQueue
from pressbox.llm.scratch import Materializer, workspace, write_table
from pressbox.operators.skew import with_blockwise_running_sums, join_lookup
from pressbox.session import create_scratch_folder, get_shared_folder
from pressbox.sources import filesystem

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
# Tree ids of the top-level tree over the subroots, and of the sentinel node that receives the root.
_TOP_TREE, _OUTSIDE = -1, -2


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in ``folder``, built over the given ``fields``.

    The ``leaves`` table holds each row's digest and its position under its parent. The ``parents``
    table holds the rest of the proof, stored once per group of siblings.
    """

    spark: SparkSession
    folder: str
    fields: Sequence[str] = DEFAULT_FIELDS

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        parent = self._table("parents").select("root").first()
        return parent.root if parent else None

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per ancestor, with the concatenated ``left`` and ``right`` siblings.
        """
        return self._with_proofs(self._table("leaves"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the matching ``proofs`` row for each one.

        ``folded_root`` is the root recomputed from the row's current values and its proof. The row
        is ``verified`` if this equals the stored root. If an id has several leaves, the first with
        the same digest is used, or else the first overall. An unknown id has no proof and fails.
        """
        leaves = self._table("leaves").select(
            "doc_id", "leaf", _leaf_entry().alias("entry")
        )
        # Wrap the id in a struct to make the join key null-safe.
        by_id = leaves.groupBy(F.struct("doc_id").alias("id")).agg(
            F.min("entry").alias("first")
        )
        by_digest = leaves.groupBy(F.col("leaf").alias("digest")).agg(
            F.min("entry").alias("equal")
        )
        hashed_docs = docs.select(
            F.struct(_doc_id_as_long()).alias("id"),
            leaf_digest(self.fields).alias("digest"),
        )
        matched = (
            join_lookup(join_lookup(hashed_docs, by_digest, ["digest"]), by_id, ["id"])
            .withColumn("entry", F.coalesce("equal", "first"))
            .select("id.doc_id", "entry.*", "digest")
        )
        return (
            self._with_proofs(matched)
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
            )
            .withColumn(
                "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
            )
            .drop("digest")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        # A leaf with no parent in a source tree is its source's only row, and so its own subroot.
        subroot = F.coalesce("subroot", "leaf").alias("subroot")
        return leaves.join(self._table("parents"), "to", "left").select(
            *leaves.drop("to", "place").columns,
            subroot,
            "root",
            _build_child_proof().alias("proof"),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    fan_out: int = 16,
) -> Manifest:
    """Write the manifest of ``docs`` to a new ``folder``, by default a scratch folder.

    Within a source, leaves are sorted by ``doc_id``. Every ``fan_out`` consecutive nodes are hashed
    into a parent until one node remains. A trailing partial group also gets a parent, even if it is
    a single node. Subroots are combined the same way, in the byte order of their sources.

    Null sources and ids sort first, and a null field hashes differently from an empty one. Rows
    with the same id are ordered by digest, and duplicate rows each get a leaf. Texts are never
    truncated. Columns not in ``fields`` are ignored. Empty input has no root.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for two children at least")
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "manifest")
    with (
        workspace(spark) as materialize,
        filesystem.short_lived_folder(
            spark, get_shared_folder(spark), "pressbox-queue"
        ) as queue_folder,
    ):
        nodes, shape = _build_leaves(docs, fields, fan_out, materialize)
        leaf_messages = materialize(shape.to_parents(nodes))
        upward_queue = ExternalPriorityQueue(queue_folder)
        upward_queue.push(leaf_messages.drop("doc_id", "source"))
        leaf_parent_levels = upward_queue.levels()
        # With no leaves the queue is empty, so the tables are written with only their schema.
        nodes_by_level = _sweep_bottom_up(upward_queue, shape) or {
            shape.last_level: _group_children(leaf_messages)
        }
        proofs_by_level = _sweep_top_down(
            ExternalPriorityQueue(queue_folder, descending=True), nodes_by_level, shape
        )
        parents = union_all(
            proofs_by_level[level] for level in leaf_parent_levels or proofs_by_level
        )
        write_table(parents.drop("senders"), f"{folder}/parents")
        leaves = leaf_messages.select(
            "doc_id", "source", F.col("digest").alias("leaf"), "to", "place"
        )
        write_table(leaves, f"{folder}/leaves")
    return Manifest(spark, folder, fields)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""

    def encode_field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, from the lowest level up and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class _TreeShape:
    """Tree dimensions that, with the ``width`` of a node's level, determine its parent's label."""

    fan_out: int
    sources: int
    largest_source: int

    @property
    def subroot_level(self) -> int:
        """The level where all subroots join the top tree: the height of the tallest source tree."""
        return self._height(self.largest_source)

    @property
    def last_level(self) -> int:
        return self.subroot_level + self._height(self.sources) + 1

    def to_parents(self, nodes: DataFrame) -> DataFrame:
        """Address each ``sender`` to its parent, with its ``place`` and the parent level's width."""
        sender, width = F.col("sender"), F.col("width")
        is_subroot = (width == 1) & (sender["tree"] != _TOP_TREE)
        node = F.when(
            is_subroot, _node_label(self.subroot_level, _TOP_TREE, sender["tree"])
        )
        node = node.otherwise(sender)
        width = F.when(is_subroot, self.sources).otherwise(width)
        parent = _node_label(
            node["level"] + 1, node["tree"], self._run_of(node["index"])
        )
        return nodes.withColumns(
            {
                "to": F.when(width > 1, parent).otherwise(
                    _node_label(self.last_level, _OUTSIDE, 0)
                ),
                "place": (node["index"] % self.fan_out).cast("int"),
                "width": self._run_of(width - 1) + 1,
            }
        )

    def _run_of(self, index: Column) -> Column:
        return F.call_function("div", index, F.lit(self.fan_out))

    def _height(self, num_leaves: int) -> int:
        return next(
            height for height in range(64) if self.fan_out**height >= num_leaves
        )


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], fan_out: int, materialize: Materializer
) -> tuple[DataFrame, _TreeShape]:
    """Build the leaves, each with its label as ``sender``. This is the only scan of the texts."""
    # Wrap the source in a struct to make the join key null-safe.
    group_key = F.struct(F.col("source").cast("string").alias("source")).alias("group")
    leaves = materialize(
        docs.select(group_key, _doc_id_as_long(), leaf_digest(fields).alias("digest"))
    )
    source_sizes = materialize(leaves.groupBy("group").agg(F.count("*").alias("width")))
    num_sources, max_source_size = source_sizes.agg(
        F.count("*"), F.zeroifnull(F.max("width"))
    ).first()
    trees = materialize(
        _with_row_index(source_sizes, [], ["group"], materialize).withColumnRenamed(
            "number", "tree"
        )
    )
    nodes = _with_row_index(leaves, ["group"], ["doc_id", "digest"], materialize).join(
        trees, "group"
    )
    sender = _node_label(0, F.col("tree"), F.col("number")).alias("sender")
    return (
        nodes.select("doc_id", "group.source", sender, "width", "digest"),
        _TreeShape(fan_out, num_sources, max_source_size),
    )


def _with_row_index(
    df: DataFrame, group_by: list[str], order_by: list[str], materialize: Materializer
) -> DataFrame:
    """Number each group's rows from 0. Range partitioning spreads large groups across tasks."""
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
    numbered = with_blockwise_running_sums(
        materialize(partitioned), group_by, order_by, {"number": F.lit(1)}
    )
    return numbered.withColumn("number", F.col("number") - 1)


def _sweep_bottom_up(
    queue: ExternalPriorityQueue, shape: _TreeShape
) -> dict[int, DataFrame]:
    """Hash the internal nodes in label order. Return each level's nodes with their children."""
    nodes_by_level = {}
    for level, messages in queue.drain():
        nodes_by_level[level] = _group_children(messages)
        if level < shape.last_level:
            digest = F.sha2(F.array_join("digests", ""), 256).alias("digest")
            nodes = nodes_by_level[level].select(
                F.col("to").alias("sender"), "width", digest
            )
            queue.push(shape.to_parents(nodes))
    return nodes_by_level


def _group_children(messages: DataFrame) -> DataFrame:
    children = F.sort_array(F.collect_list(F.struct("place", "sender", "digest")))
    return messages.groupBy("to").agg(
        F.max("width").alias("width"),
        children["sender"].alias("senders"),
        children["digest"].alias("digests"),
    )


def _sweep_top_down(
    queue: ExternalPriorityQueue,
    nodes_by_level: dict[int, DataFrame],
    shape: _TreeShape,
) -> dict[int, DataFrame]:
    """Visit the internal nodes in reverse order, adding the proof ``suffix`` their leaves share."""
    sentinel = nodes_by_level[shape.last_level].drop("width")
    proofs_by_level = {
        shape.last_level: sentinel.withColumns(
            {
                "subroot": F.lit(None).cast("string"),
                "root": F.col("digests")[0],
                "suffix": F.array().cast(_PROOF_SCHEMA),
            }
        )
    }
    queue.push(_build_child_messages(proofs_by_level[shape.last_level]))
    for level, messages in queue.drain():
        proofs_by_level[level] = (
            nodes_by_level[level].drop("width").join(messages, "to")
        )
        if level > 1:
            queue.push(_build_child_messages(proofs_by_level[level]))
    return proofs_by_level


def _build_child_messages(parents: DataFrame) -> DataFrame:
    """Build a message per non-leaf child. Leaves are numerous, so their proofs are built on read."""
    child = F.col("child")
    child_digest = F.when(child["tree"] != _TOP_TREE, F.col("digests")[F.col("place")])
    return (
        parents.select("*", F.posexplode("senders").alias("place", "child"))
        .filter(child["level"] > 0)
        .select(
            child.alias("to"),
            F.coalesce("subroot", child_digest).alias("subroot"),
            "root",
            _build_child_proof().alias("suffix"),
        )
    )


def _build_child_proof() -> Column:
    """Build the proof for the child at ``place``: its siblings, followed by its parent's proof."""
    position = F.col("place")
    step = F.struct(
        F.array_join(F.slice("digests", 1, position), "").alias("left"),
        F.array_join(F.slice("digests", position + 2, F.size("digests")), "").alias(
            "right"
        ),
    )
    is_root = F.col("to.tree") == _OUTSIDE
    return F.when(is_root, F.col("suffix")).otherwise(F.concat(F.array(step), "suffix"))


def _node_label(level: Column | int, tree: Column | int, index: Column | int) -> Column:
    label = F.struct(F.lit(level), F.lit(tree), F.lit(index))
    return label.cast("struct<level: int, tree: bigint, index: bigint>")


def _leaf_entry() -> Column:
    return F.struct("source", "to", "place", "leaf")


def _doc_id_as_long() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")
