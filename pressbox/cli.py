"""The command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException

from pressbox.catalog import ALL_SEASONS
from pressbox.operators.audits import changed_games
from pressbox.plans import corrections, data_folder, imports, publish, season_run
from pressbox.plans.backfill import Backfill
from pressbox.queries.index import get_all_queries
from pressbox.session import get_session
from pressbox.sources import filesystem, upkeep
from pressbox.sources.csv_files import MissingColumnError, write_csv
from pressbox.sources.csv_records import MalformedCsvError
from pressbox.sources.feeds import FLAT_FEEDS
from pressbox.sources.season_table import SeasonTable
from pressbox.sources.store import FeedStore
from pressbox.sources.tables import read_table
from pressbox.sources.versions import ConflictError, NoSuchVersionError
from pressbox.streaming import line_jobs, payload_jobs

LIVE_JOBS = {
    "boxscore-ingest": payload_jobs.BoxscoreIngest,
    "game-totals": payload_jobs.GameTotals,
    "fetch-health": payload_jobs.FetchHealth,
    "schedule-match": payload_jobs.ScheduleMatch,
    "line-dedup": line_jobs.LineDedup,
    "team-games": line_jobs.TeamGames,
    "receiving-shares": line_jobs.ReceivingShares,
}

_PATH_ARG_HELP = {
    "csv": "CSV file, or folder of them, with a header in each",
    "data": "folder of input tables",
    "folder": "folder of per-season CSV files",
    "landing": "folder of landed responses, as payload tables or as one file each",
    "store": "root folder of the store",
    "output": "folder to write the results to",
}

_INPUT_ERRORS = (
    publish.MalformedValueError,
    data_folder.LayoutError,
    MalformedCsvError,
    MissingColumnError,
    NoSuchVersionError,
    ConflictError,
    FileNotFoundError,
    IsADirectoryError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except _INPUT_ERRORS as error:
        print(error, file=sys.stderr)
        return 1


def _cmd_run(options: argparse.Namespace) -> None:
    """Ingest the landed responses and publish the four player tables."""
    store = FeedStore(get_session(), options.store)
    season_run.run(
        options.landing, store, options.output, options.season, options.strict
    )


def _cmd_profile(options: argparse.Namespace) -> None:
    """Put each productive receiver's peak and career side by side, from a skill_stats export."""
    profiles = publish.profile_receivers(get_session(), options.skill_stats)
    write_csv(profiles, f"{options.output}/receiver_profile")


def _cmd_load(options: argparse.Namespace) -> None:
    """Fill a store from existing tables of lines, games, ratings and rosters."""
    season_run.load_store(options.data, FeedStore(get_session(), options.store))


def _cmd_import(options: argparse.Namespace) -> None:
    """Bring CSV files of stat lines, season totals or ages into a store."""
    imports.import_csv(
        options.table, options.csv, FeedStore(get_session(), options.store)
    )


def _cmd_import_folder(options: argparse.Namespace) -> None:
    """Bring a whole folder of per-season CSV files into a store."""
    data_folder.import_folder(options.folder, FeedStore(get_session(), options.store))


def _cmd_export(options: argparse.Namespace) -> None:
    """Hand a store out as a folder of per-season CSV files, with every delivered field."""
    store = FeedStore(get_session(), options.store)
    data_folder.export_store(
        store, options.folder, *options.season, plain_files=options.plain
    )


def _cmd_rebuild(options: argparse.Namespace) -> None:
    """Import a folder of per-season CSV files, and rebuild the four player tables inside it."""
    data_folder.rebuild_folder(
        options.folder, FeedStore(get_session(), options.store), options.plain
    )


def _versions(options: argparse.Namespace) -> None:
    """List the versions of a stored table, with the seasons that each one changed."""
    for number, committed_at, change, partitions, kept in _table(options).history():
        print(
            number,
            committed_at,
            change + ("" if kept else " (expired)"),
            *partitions,
            sep="\t",
        )


def _cmd_diff(options: argparse.Namespace) -> None:
    """Report the games whose stored lines differ between two versions."""
    lines = FeedStore(get_session(), options.store).lines
    games = changed_games(*lines.changes(options.since, options.until))
    write_csv(games, f"{options.output}/changed_games")


def _cmd_restore(options: argparse.Namespace) -> None:
    """Put seasons of a stored table back as they were in an earlier version."""
    _table(options).restore(options.version, *options.season)


def _cmd_rewind(options: argparse.Namespace) -> None:
    """Put seasons of all stored feeds back as they were at an earlier time, to undo a whole run."""
    store = FeedStore(get_session(), options.store)
    if not filesystem.exists(store.spark, store.root):
        raise FileNotFoundError(f"There is no store {store.root}")
    for path, version in store.rewind(options.to, *options.season).items():
        print(path, version, sep="\t")


def _verify(options: argparse.Namespace) -> int:
    """List the folders that killed changes left in a stored table, and fail on damaged files."""
    findings = upkeep.verify(_table(options), timedelta(hours=options.hours))
    for finding in findings:
        print(*finding, sep="\t")
    return int(any(finding.problem != "abandoned" for finding in findings))


def _cmd_compact(options: argparse.Namespace) -> None:
    """Rewrite the small and overlapping files of a stored table, keeping each game together."""
    _table(options).compact(round(options.target_mb * 2**20), *options.season)


def _cmd_expire(options: argparse.Namespace) -> None:
    """Give up the older versions of a stored table, and list the files that can now be removed."""
    for path in _table(options).expire(options.keep):
        print(path)


def _table(options: argparse.Namespace) -> SeasonTable:
    table = FeedStore(get_session(), options.store).feed_tables()[options.table]
    if not filesystem.exists(table.spark, table.path):
        raise FileNotFoundError(f"There is no table {table.path}")
    return table


def _cmd_backfill(options: argparse.Namespace) -> None:
    """Ingest the box scores of many seasons, resuming where an earlier backfill stopped."""
    spark = get_session()
    Backfill(FeedStore(spark, options.store)).run(
        read_table(spark, options.landing, "boxscore_payloads"),
        read_table(spark, options.landing, "schedule_payloads"),
        range(options.first, options.last + 1),
        options.step,
    )


def _cmd_correct(options: argparse.Namespace) -> None:
    """Merge refetched box scores and schedules into the store, game by game."""
    corrections.apply_corrections(
        options.landing, FeedStore(get_session(), options.store)
    )


def _cmd_live(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that land, resuming from its checkpoint."""
    job = LIVE_JOBS[options.job](get_session(), f"{options.output}/{options.job}")
    job.start(options.landing, options.every).awaitTermination()


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all as Parquet."""
    rows = get_all_queries()[options.name](get_session(), options.data)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _cmd_list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _parse_timestamp(text: str) -> datetime:
    moment = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pressbox", description="Football box scores on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Callable, *folders: str) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        for folder in folders:
            arguments.add_argument(
                f"--{folder}", required=True, help=_PATH_ARG_HELP[folder]
            )
        return arguments

    run = add("run", _cmd_run, "landing", "store", "output")
    run.add_argument("--season", type=int, help="ingest only this season")
    run.add_argument(
        "--strict", action="store_true", help="stop if a stat value is malformed"
    )

    profile = add("profile", _cmd_profile, "output")
    profile.add_argument(
        "--skill-stats", required=True, help="CSV file or folder of season totals"
    )

    add("load", _cmd_load, "data", "store")

    importing = add("import", _cmd_import, "csv", "store")
    importing.add_argument("table", choices=imports.FEED_LABELS)

    add("import-folder", _cmd_import_folder, "folder", "store")

    export = add("export", _cmd_export, "store", "folder")
    rebuild = add("rebuild", _cmd_rebuild, "folder", "store")
    for command in (export, rebuild):
        command.add_argument(
            "--plain", action="store_true", help="write single files, not folders"
        )

    versions = add("versions", _versions, "store")
    diff = add("diff", _cmd_diff, "store", "output")
    diff.add_argument("--since", type=int, required=True, help="the earlier version")
    diff.add_argument(
        "--until", type=int, help="the later version, by default the current one"
    )
    restore = add("restore", _cmd_restore, "store")
    restore.add_argument(
        "--version", type=int, required=True, help="see the versions command"
    )
    rewind = add("rewind", _cmd_rewind, "store")
    rewind.add_argument(
        "--to",
        type=_parse_timestamp,
        required=True,
        help="ISO 8601 time, by default UTC",
    )
    verify = add("verify", _verify, "store")
    verify.add_argument(
        "--hours", type=float, default=24, help="the longest that a job may run"
    )
    compact = add("compact", _cmd_compact, "store")
    compact.add_argument(
        "--target-mb", type=float, default=256, help="size to aim for in a file"
    )
    expire = add("expire", _cmd_expire, "store")
    expire.add_argument(
        "--keep", type=int, required=True, help="number of versions to keep"
    )
    tables = ("stat_lines", *(feed.table for feed in FLAT_FEEDS))
    for command in (versions, restore, verify, compact, expire):
        command.add_argument("--table", choices=tables, default=tables[0])
    for command in (export, restore, rewind, compact):
        command.add_argument(
            "--season", type=int, nargs="+", default=[], help="only these seasons"
        )

    backfill = add("backfill", _cmd_backfill, "landing", "store")
    backfill.add_argument(
        "--first", type=int, default=ALL_SEASONS[0], help="first season"
    )
    backfill.add_argument(
        "--last", type=int, default=ALL_SEASONS[-1], help="last season"
    )
    backfill.add_argument(
        "--step", type=int, default=1, help="seasons to ingest in one job"
    )

    add("correct", _cmd_correct, "landing", "store")

    live = add("live", _cmd_live, "landing", "output")
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument("--every", help='keep running at an interval such as "1 minute"')

    query = add("query", _cmd_query, "data")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--output", help="new folder to write the rows to")

    add("list", _cmd_list)
    return parser
