"""The command line: load snapshots and readings into a store, and query it."""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence
from datetime import date

from roadsense.functions.catalog import register_functions
from roadsense.jobs import (
    change_log,
    compaction,
    ingest,
    maintenance,
    setup,
    summaries,
    traffic,
    views,
)
from roadsense.operators.validation import LoadRules
from roadsense.schemas import TABLES
from roadsense.session import create_session
from roadsense.sources.dataset import Dataset
from roadsense.sources.filesystem import escape_globs
from roadsense.sources.landing import SNAPSHOT_PATTERN
from roadsense.sources.store import Store
from roadsense.streaming.snapshots import ingest_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 if any file failed to load."""
    args = _build_parser().parse_args(argv)
    return args.run(Store(create_session(), args.store), args)


def _ingest(store: Store, args: argparse.Namespace) -> int:
    setup.create_registry(store)
    attempts = ingest.ingest_directory(
        store,
        args.root,
        args.pattern,
        args.reparse,
        skip_uploads=args.skip_uploads,
        rules=_build_load_rules(args),
    )
    attempt_count, failure_count = attempts.selectExpr(
        "count(*)", "count(error)"
    ).first()
    print(f"{attempt_count - failure_count} files loaded, {failure_count} broken")
    return 1 if failure_count else 0


def _watch(store: Store, args: argparse.Namespace) -> int:
    setup.create_registry(store)
    while True:
        ingest_stream(
            store,
            args.root,
            args.pattern,
            skip_uploads=args.skip_uploads,
            rules=_build_load_rules(args),
        ).awaitTermination()
        if args.every is None:
            return 0
        time.sleep(args.every)


def _ingest_file(store: Store, args: argparse.Namespace) -> int:
    setup.create_registry(store)
    error = ingest.load_file(store, args.file, args.date, _build_load_rules(args))
    print(error or "loaded")
    return 1 if error else 0


def _withdraw_snapshots(store: Store, args: argparse.Namespace) -> int:
    query_params = {"district": args.district, "day": args.date}
    snapshot = store.spark.sql(
        "SELECT :district AS district, :day AS version", query_params
    )
    print(
        f"{maintenance.withdraw_snapshots(store, snapshot).count()} versions withdrawn"
    )
    return 0


def _migrate_tables(store: Store, args: argparse.Namespace) -> int:
    dataset = Dataset(store.spark, args.folder)
    setup.migrate_tables(
        dataset,
        args.tables or [name for name in TABLES if name in dataset],
        store.location,
    )
    return 0


def _import(store: Store, args: argparse.Namespace) -> int:
    setup.import_normalized(store, args.folder)
    return 0


def _ingest_readings(store: Store, args: argparse.Namespace) -> int:
    readings = store.spark.read.schema(TABLES["lane_readings"]).parquet(
        escape_globs(args.path)
    )
    print(
        "loaded"
        if traffic.ingest_readings(store, readings, args.name)
        else "already loaded"
    )
    return 0


def _start_log(store: Store, args: argparse.Namespace) -> int:
    change_log.start_log(store)
    return 0


def _sync_replica(store: Store, args: argparse.Namespace) -> int:
    print(
        f"{change_log.sync_replica(store, Store(store.spark, args.source))} batches applied"
    )
    return 0


def _summarize(store: Store, args: argparse.Namespace) -> int:
    summaries.build_summaries(store)
    return 0


def _restate(store: Store, args: argparse.Namespace) -> int:
    print(f"{summaries.restate_summaries(store).count()} station-years corrected")
    return 0


def _compact(store: Store, args: argparse.Namespace) -> int:
    for name in args.tables or [name for name in TABLES if name in store]:
        compaction.compact(store, name)
    return 0


def _list_superseded(store: Store, args: argparse.Namespace) -> int:
    for folder in compaction.list_superseded_folders(store):
        print(folder)
    return 0


def _sql(store: Store, args: argparse.Namespace) -> int:
    register_functions(store.spark)
    views.publish_tables(store, [name for name in TABLES if name in store])
    for name, report in views.standard_reports(store).items():
        report.createOrReplaceTempView(name)
    result = store.spark.sql(args.statement)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return 0


def _build_load_rules(args: argparse.Namespace) -> LoadRules:
    return LoadRules(bare_fractions=args.bare_fractions, follow_moves=args.follow_moves)


def _build_parser() -> argparse.ArgumentParser:
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument("store", help="the folder that holds the tables")
    merge_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    merge_options.add_argument(
        "--bare-fractions", action="store_true", help="read a postmile like .5 as 0.5"
    )
    merge_options.add_argument(
        "--follow-moves",
        action="store_true",
        help="give a station new points when it moves",
    )
    load_options = argparse.ArgumentParser(add_help=False, parents=[merge_options])
    load_options.add_argument("root", help="the landing folder")
    load_options.add_argument(
        "--pattern",
        default=SNAPSHOT_PATTERN,
        help="a regular expression for snapshot paths",
    )
    load_options.add_argument(
        "--skip-uploads",
        action="store_true",
        help="leave empty files and names starting with _ or .",
    )

    parser = argparse.ArgumentParser(prog="roadsense", description=__doc__)
    commands = parser.add_subparsers(required=True)

    ingest_cmd = commands.add_parser(
        "ingest", parents=[load_options], help="load the unprocessed snapshot files"
    )
    ingest_cmd.add_argument(
        "--reparse", action="store_true", help="load processed files too"
    )
    ingest_cmd.set_defaults(run=_ingest)

    watch_cmd = commands.add_parser(
        "watch", parents=[load_options], help="load snapshot files as they land"
    )
    watch_cmd.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and wait this long between looks",
    )
    watch_cmd.set_defaults(run=_watch)

    load_file_cmd = commands.add_parser(
        "load-file",
        parents=[merge_options],
        help="load one file as the snapshot of a given date",
    )
    load_file_cmd.add_argument("file")
    load_file_cmd.add_argument("date", type=date.fromisoformat)
    load_file_cmd.set_defaults(run=_ingest_file)

    withdraw_cmd = commands.add_parser(
        "withdraw",
        parents=[store_options],
        help="take a district's snapshot out of history",
    )
    withdraw_cmd.add_argument("district", type=int)
    withdraw_cmd.add_argument("date", type=date.fromisoformat)
    withdraw_cmd.set_defaults(run=_withdraw_snapshots)

    migrate_cmd = commands.add_parser(
        "take-over",
        parents=[store_options],
        help="copy tables in, filed by date and station",
    )
    migrate_cmd.add_argument("folder", help="holds each table as <name>.parquet")
    migrate_cmd.add_argument(
        "tables", nargs="*", help="by default all that the folder has"
    )
    migrate_cmd.set_defaults(run=_migrate_tables)

    import_cmd = commands.add_parser(
        "import",
        parents=[store_options],
        help="start a registry from twelve normalized tables",
    )
    import_cmd.add_argument("folder", help="holds each table as <name>.parquet")
    import_cmd.set_defaults(run=_import)

    readings_cmd = commands.add_parser(
        "readings", parents=[store_options], help="load a delivery of raw lane readings"
    )
    readings_cmd.add_argument("path", help="a Parquet file or folder")
    readings_cmd.add_argument(
        "--name", help="identifies the delivery; by default a checksum of its rows does"
    )
    readings_cmd.set_defaults(run=_ingest_readings)

    start_log_cmd = commands.add_parser(
        "start-log",
        parents=[store_options],
        help="log all later changes of the registry",
    )
    start_log_cmd.set_defaults(run=_start_log)

    sync_cmd = commands.add_parser(
        "follow",
        parents=[store_options],
        help="bring a copy of a registry up to date from its log",
    )
    sync_cmd.add_argument("source", help="the store that keeps the log")
    sync_cmd.set_defaults(run=_sync_replica)

    summarize_cmd = commands.add_parser(
        "summarize",
        parents=[store_options],
        help="store five-minute figures and vehicle miles",
    )
    summarize_cmd.set_defaults(run=_summarize)

    restate_cmd = commands.add_parser(
        "restate",
        parents=[store_options],
        help="correct those summaries after snapshot loads",
    )
    restate_cmd.set_defaults(run=_restate)

    compact_cmd = commands.add_parser(
        "compact",
        parents=[store_options],
        help="fold updates into tables and merge small files",
    )
    compact_cmd.add_argument("tables", nargs="*", help="by default all")
    compact_cmd.set_defaults(run=_compact)

    superseded_cmd = commands.add_parser(
        "superseded",
        parents=[store_options],
        help="list the folders that only old revisions use",
    )
    superseded_cmd.set_defaults(run=_list_superseded)

    sql_cmd = commands.add_parser(
        "sql", parents=[store_options], help="run SQL over the tables and reports"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without, its top is shown",
    )
    sql_cmd.set_defaults(run=_sql)
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
