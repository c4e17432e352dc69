"""A versioned Parquet table, partitioned by season, with atomic commits.

Each write puts its files in a unique subfolder of each partition, for example
``season=2019/<write_id>/part-0.parquet``. Only the version log records which files are active, so
read the table through this class or ``read_table``, never directly from its folder. An existing
plain Parquet table with the same partitioning is adopted in place as version 0.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.operators import packed
from pressbox.session import use_job_settings, run_concurrently
from pressbox.sources import filesystem, key_ranges
from pressbox.sources.scans import create_empty_df
from pressbox.sources.versions import (
    ConflictError,
    DataFile,
    Files,
    Version,
    VersionLog,
    by_partition,
    in_seasons,
)

_DATA_FILE_GLOB = "[^._]*.parquet"
# Data files written by this process, keyed by table path. Only these files are ever deleted.
_own_files: dict[str, set[str]] = {}


def rebalance_by_season(rows: DataFrame) -> DataFrame:
    """Rebalance rows by season to write fewer, evenly sized files. Large seasons are split."""
    return rows.hint("rebalance", "season")


@dataclass(frozen=True)
class SeasonTable:
    """A table with an explicit schema and per-file min/max statistics for an integer ``key``.

    Each write method returns the version number it committed. If a write is interrupted at any
    point, readers still see the complete previous version and the write can be safely retried.
    Concurrent writers are supported on any file system whose rename does not overwrite.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ("season",)
    key: str | None = None

    @property
    def log(self) -> VersionLog:
        return VersionLog(self.spark, self.path, self._unversioned_files)

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return self.log.history()

    def read(self, *seasons: int, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given seasons (default: all) at ``version`` (default: latest)."""
        return self._scan(self.log.files(version, seasons))

    def changes(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed and of the files added between two versions.

        A row that was copied unchanged into a new file appears in both DataFrames.
        """
        before = self.log.files(since)
        after = self.log.files(until)
        return self._scan(_exclude_known_files(before, after)), self._scan(
            _exclude_known_files(after, before)
        )

    def matching(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df``, skipping files that cannot contain a match."""
        candidate_files = self._candidates(self.log.files(version), keys_df)
        return (
            self._scan(candidate_files)
            .join(keys_df, keys_df.columns, "left_semi")
            .to(self.schema)
        )

    def replace(self, rows: DataFrame, operation: str = "replace") -> int:
        """Overwrite only the partitions present in ``rows``.

        Columns are matched by name, and those missing from ``rows`` are stored as null.
        """
        return self._replace_by(self._write(rows), operation)

    def overwrite(self, rows: DataFrame, operation: str, based_on: int) -> int:
        """Overwrite the table with ``rows``, failing if it changed since version ``based_on``."""
        snapshot_files = self.log.files(based_on)
        new_files = self._write(rows)

        def update_files(active_files: Files) -> Files:
            if _get_paths(active_files) != _get_paths(snapshot_files):
                raise ConflictError(f"{self.path} has changed since version {based_on}")
            return new_files

        return self._commit_or_discard(operation, update_files, new_files)

    def append(self, rows: DataFrame, operation: str = "append") -> int:
        """Append ``rows`` to the table."""
        return self.log.commit(operation, self._write(rows).union)

    def draft(self) -> AbstractContextManager[str]:
        """Return a context manager for a temporary folder to stage files for ``replace_from``."""
        return filesystem.short_lived_folder(self.spark, self.log.folder, "_draft")

    def replace_from(self, folder: str, operation: str = "replace") -> int:
        """Like ``replace``, but move in staged files that already use the table's partitioning."""
        return self._replace_by(self._move_in(folder), operation)

    def merge(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        operation: str = "merge",
        based_on: int | None = None,
    ) -> int:
        """Delete all stored rows that match ``keys_df`` and insert ``rows``.

        Files are pruned by key range, then the key columns of the rest are scanned for matches.
        Only files with a match are rewritten, once each. ``keys_df`` is scanned several times, so
        materialize it if it is expensive. If ``rows`` were derived from this table, pass the source
        version as ``based_on`` so that a later change to the same files raises a conflict instead
        of being overwritten.
        """
        null_partition_filter = " OR ".join(
            f"{name} IS NULL" for name in self.partitions
        )
        if null_partition_filter and not rows.filter(null_partition_filter).isEmpty():
            raise ValueError(
                f"Rows merged into {self.path} need {' and '.join(self.partitions)}"
            )
        snapshot_files = self.log.files(based_on)
        matched_files = self._holding(
            self._candidates(snapshot_files, keys_df), keys_df
        )
        retained_df = self._scan(matched_files).join(
            keys_df, keys_df.columns, "left_anti"
        )
        incoming_df = rows.to(self.schema).hint("rebalance", *self.partitions)
        new_files = self._write(retained_df.unionByName(incoming_df))

        def update_files(active_files: Files) -> Files:
            if not _get_paths(matched_files) <= _get_paths(
                active_files
            ) or self._candidates(
                _exclude_known_files(active_files, snapshot_files), keys_df
            ):
                raise ConflictError(f"{self.path} changed during the merge")
            return _exclude_known_files(active_files, matched_files) | new_files

        return self._commit_or_discard(operation, update_files, new_files)

    def restore(self, version: int, *seasons: int) -> int:
        """Restore the given seasons (default: all) to ``version`` without writing data files."""
        restored_files = self.log.files(version, seasons)

        def update_files(active_files: Files) -> Files:
            return restored_files.union(
                file for file in active_files if not in_seasons(file.partition, seasons)
            )

        return self.log.commit(f"restore version {version}", update_files)

    def compact(self, target_bytes: int, *seasons: int) -> int:
        """Compact small or overlapping files in the given seasons (default: all).

        Output files aim for ``target_bytes``. Afterwards, all rows for a key are in one file and
        key ranges within a partition do not overlap. Files that are already compact are skipped,
        so a second run rewrites nothing.
        """
        if target_bytes < 1:
            raise ValueError("The target size must be positive")
        compaction_plan = {}
        for files in by_partition(self.log.files(seasons=seasons)).values():
            if groups := key_ranges.groups_to_compact(files, target_bytes):
                compaction_plan[frozenset(files)] = groups
        groups = [
            group
            for partition_groups in compaction_plan.values()
            for group in partition_groups
        ]
        rewrite_tasks = (
            partial(self._rewrite, group, target_bytes) for group in groups
        )
        new_files = frozenset().union(*run_concurrently(self.spark, *rewrite_tasks))
        before = frozenset().union(*compaction_plan)
        after = before.difference(*groups) | new_files

        def update_files(active_files: Files) -> Files:
            if not before <= active_files:
                raise ConflictError(f"{self.path} changed during the compaction")
            return (active_files - before).union(
                file._replace(compact_at=target_bytes) for file in after
            )

        return self._commit_or_discard("compact", update_files, new_files)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the last ``keep`` versions and clean up the files only they referenced.

        Files written by this process are deleted. The paths of the rest are returned for their
        owner to delete. Retain enough versions to cover the longest-running query.
        """
        expired_paths = self.log.expire(keep)
        self._remove_own_among(expired_paths)
        paths = (f"{self.path}/{path}" for path in sorted(expired_paths))
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _commit_or_discard(
        self, operation: str, update_files: Callable[[Files], Files], new_files: Files
    ) -> int:
        try:
            return self.log.commit(operation, update_files)
        except ConflictError:
            self._remove_own_among(_get_paths(new_files))
            raise

    def _remove_own_among(self, paths: set[str]) -> None:
        for own_file in _own_files.get(self.path, set()) & paths:
            filesystem.remove_own(self.spark, f"{self.path}/{own_file}")

    def _scan(self, files: Collection[DataFile], with_file: bool = False) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, self.schema)
        paths = sorted(
            filesystem.escape_glob(f"{self.path}/{file.path}") for file in files
        )
        with use_job_settings(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        df = df.select(
            *self.schema.names, *(["_metadata.file_path"] if with_file else [])
        )
        # Partition paths encode empty strings and nulls alike, and partition keys are never null.
        return df.fillna("", list(self.partitions))

    def _candidates(self, files: Files, keys_df: DataFrame) -> Files:
        return (
            key_ranges.may_hold(files, keys_df, self.key)
            if self.key in keys_df.columns
            else files
        )

    def _holding(self, files: Files, keys_df: DataFrame) -> Files:
        if not files:
            return files
        file_keys_df = (
            self._scan(files, with_file=True)
            .select(*keys_df.columns, "file_path")
            .distinct()
        )
        matched_df = file_keys_df.join(keys_df, keys_df.columns, "left_semi")
        uris = [uri for (uri,) in matched_df.select("file_path").distinct().collect()]
        paths = set(filesystem.to_relative_paths(self.spark, uris, self.path))
        return frozenset(file for file in files if file.path in paths)

    def _replace_by(self, new_files: Files, operation: str) -> int:
        replaced_partitions = {file.partition for file in new_files}
        return self.log.commit(
            operation,
            lambda active_files: new_files.union(
                f for f in active_files if f.partition not in replaced_partitions
            ),
        )

    def _rewrite(self, files: Collection[DataFile], target_bytes: int) -> Files:
        num_partitions = math.ceil(key_ranges.total_size(files) / target_bytes)
        df = self._scan(files)
        if not self.key:
            return self._write(df.repartition(num_partitions))
        repartitioned_df = packed.repartition_by_range(df, self.key, num_partitions)
        return self._write(
            repartitioned_df.sortWithinPartitions(*self.partitions, self.key)
        )

    def _write(self, rows: DataFrame) -> Files:
        with self.draft() as staging_dir, use_job_settings(self.spark):
            # Disable the per-file row limit, which could split a key across files.
            writer = rows.to(self.schema).write.option("maxRecordsPerFile", 0)
            writer.partitionBy(*self.partitions).parquet(
                f"{staging_dir}/rows", compression="zstd"
            )
            return self._move_in(f"{staging_dir}/rows")

    def _move_in(self, folder: str) -> Files:
        write_id, moved_files = uuid.uuid4().hex, []
        for partition, files in by_partition(self._describe(folder)).items():
            target = f"{partition}/{write_id}".lstrip("/")
            filesystem.publish(
                self.spark, f"{folder}/{partition}", f"{self.path}/{target}"
            )
            moved_files += [
                f._replace(path=f"{target}/{f.path.rpartition('/')[2]}") for f in files
            ]
        _own_files.setdefault(self.path, set()).update(_get_paths(moved_files))
        return frozenset(moved_files)

    def _unversioned_files(self) -> Files:
        if self.partitions and filesystem.get_file_sizes(
            self.spark, self.path, _DATA_FILE_GLOB
        ):
            raise ValueError(
                f"{self.path} has files outside its seasons; load it into a new store"
            )
        return self._describe(self.path)

    def _describe(self, folder: str) -> Files:
        """Collect statistics for files directly under each partition, reading only the key."""
        pattern = "/".join(
            [*(f"{name}=*" for name in self.partitions), _DATA_FILE_GLOB]
        )
        sizes, ranges = filesystem.get_file_sizes(self.spark, folder, pattern), {}
        if sizes and self.key:
            reader = self.spark.read.schema(StructType([self.schema[self.key]]))
            partition_glob = (
                f"{filesystem.escape_glob(folder)}/{pattern.rpartition('/')[0]}"
            )
            file_stats = (
                reader.parquet(partition_glob, recursiveFileLookup=True)
                .groupBy("_metadata.file_path")
                .agg(F.min(self.key), F.max(self.key))
                .collect()
            )
            paths = filesystem.to_relative_paths(
                self.spark, [row[0] for row in file_stats], folder
            )
            ranges = {path: row[1:] for path, row in zip(paths, file_stats)}
        return frozenset(
            DataFile(path, sizes[path], *ranges.get(path, ())) for path in sizes
        )


def _get_paths(files: Collection[DataFile]) -> set[str]:
    return {file.path for file in files}


def _exclude_known_files(files: Files, known_files: Files) -> Files:
    """Return the files not in ``known_files``, comparing by path to ignore compaction metadata."""
    known_paths = _get_paths(known_files)
    return frozenset(file for file in files if file.path not in known_paths)
