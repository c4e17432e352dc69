"""An external-memory priority queue of messages for time-forward graph processing.

Nodes are labelled in topological order, so every edge points to a larger label. A node sends its
value by pushing a message keyed by the receiver's label. When a node is processed, all its inputs
are at the head of the queue (Chiang et al., "External-memory graph algorithms", 1995).
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import union_all
from pressbox.llm.scratch import write_table
from pressbox.sources import filesystem


class ExternalPriorityQueue:
    """A queue of rows stored in ``folder``, keyed by ``to``, a struct whose first field is ``level``.

    Nodes on the same level have no edges between them, so each level is stored as one bucket of
    files and popped as a whole. The shuffle that sorts a bucket by label can use any number of tasks.
    """

    def __init__(self, folder: str, descending: bool = False):
        self._folder = folder
        self._first_of = max if descending else min
        self._buckets: dict[int, list[DataFrame]] = defaultdict(list)

    def push(self, messages: DataFrame) -> None:
        """Write messages to their buckets, partitioned by level. They may target any levels."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        written = write_table(
            messages.withColumn("bucket", F.col("to.level")), path, "bucket"
        )
        for partition_dir in filesystem.list_names(messages.sparkSession, path):
            level = int(partition_dir.removeprefix("bucket="))
            self._buckets[level].append(
                written.filter(F.col("bucket") == level).drop("bucket")
            )

    def drain(self) -> Iterator[tuple[int, DataFrame]]:
        """Pop ``(level, messages)`` in priority order until empty. Callers may push while iterating."""
        while self._buckets:
            level = self._first_of(self._buckets)
            yield level, union_all(self._buckets.pop(level))

    def levels(self) -> set[int]:
        """Return the levels that have pending messages."""
        return set(self._buckets)
