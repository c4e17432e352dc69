"""Check a table's data files against its version log, without opening or deleting them."""

from __future__ import annotations

import re
import time
from datetime import timedelta
from typing import NamedTuple

from pressbox.sources import filesystem
from pressbox.sources.season_table import SeasonTable
from pressbox.sources.versions import LOG_FOLDER

# Matches a write's staging folder or its final folder within a partition.
_CHANGE_FOLDER_PATTERN = re.compile(
    rf"({LOG_FOLDER}/_draft-|([^/=]+=[^/]*/)*)[0-9a-f]{{32}}(?=/)"
)


class IntegrityIssue(NamedTuple):
    """A file that is ``missing`` or ``altered`` in size, or a folder that is ``abandoned``."""

    problem: str
    path: str


def verify(
    table: SeasonTable, max_job_duration: timedelta = timedelta(days=1)
) -> list[IntegrityIssue]:
    """Find missing or altered files in retained versions, and folders orphaned by failed writes.

    No version references the files in an orphaned folder, so its owner can delete it. An
    in-progress write is distinguished only by having a file modified within ``max_job_duration``.
    """
    expected_files = table.log.kept_files()
    actual_files = filesystem.list_files_recursive(table.spark, table.path)
    problems = {
        file.path: "altered" if file.path in actual_files else "missing"
        for file in expected_files
        if file.path not in actual_files or actual_files[file.path].size != file.size
    }
    cutoff_time = time.time() - max_job_duration.total_seconds()
    # Re-read the log in case a write was committed during the listing.
    paths_in_use = table.log.named_paths().union(
        p for p in actual_files if actual_files[p].modified > cutoff_time
    )
    orphaned_folders = _get_change_folders(set(actual_files)) - _get_change_folders(
        paths_in_use
    )
    problems |= dict.fromkeys(orphaned_folders, "abandoned")
    return sorted(
        IntegrityIssue(problem, f"{table.path}/{path}")
        for path, problem in problems.items()
    )


def _get_change_folders(paths: set[str]) -> set[str]:
    return {match[0] for match in map(_CHANGE_FOLDER_PATTERN.match, paths) if match}
