"""Command-line interface: `python -m carryover <command>`."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import datetime
from pathlib import Path

from carryover.accounts.corrections import post_corrections
from carryover.audits.acceptance import verify_delivery
from carryover.catalog import QUERIES
from carryover.errors import MigrationError
from carryover.plans import jobs
from carryover.plans.in_place import migrate_database
from carryover.plans.increments import top_up
from carryover.repairs.orphans import summarize_orphans, quarantine_orphans
from carryover.repairs.people import merge_duplicate_people
from carryover.repairs.rollback import roll_back_load, summarize_rollback
from carryover.runtime.session import build_session
from carryover.schema import EXPORT_SCHEMA, LINES_SCHEMA
from carryover.settings import parse_rate
from carryover.sources.database import Database
from carryover.sources.dialect import BRAZILIAN, PLAIN, Dialect
from carryover.sources.export import scan_export
from carryover.sources.jdbc import write_jdbc
from carryover.sources.jdbc_changes import Counter
from carryover.sources.snapshot import Snapshot, read_snapshot
from carryover.sources.target import Target, read_target, summarize_tables
from carryover.streaming.loading import migrate_continuously
from carryover.streaming.sink import StreamOptions, read_inbox_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("carryover").setLevel(logging.INFO)
    try:
        args.run(args)
    except MigrationError as error:
        print(f"carryover: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--rate",
        required=True,
        type=_parse_rate_arg,
        help="the price of an hour, such as 2.5 or 2,5",
    )
    load_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time stamped on new rows (default: now); repeat it to resume a stopped run",
    )
    batch_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    batch_parser.add_argument(
        "--strict", action="store_true", help="fail on rows that would be set aside"
    )
    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument(
        "--target",
        help="a dump of the target or an earlier delivery; omit for an empty target",
    )
    paths_parser.add_argument(
        "--output", required=True, help="the folder to deliver to"
    )

    def add_database_args(command: argparse.ArgumentParser) -> None:
        command.add_argument("url", help="the database's JDBC address")
        command.add_argument(
            "--options",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        )

    parser = argparse.ArgumentParser(
        prog="carryover", description="Migrate customer exports with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    command = subparsers.add_parser(
        "migrate", parents=[paths_parser, batch_parser], help="load a Parquet export"
    )
    command.add_argument("export")
    command.add_argument(
        "--list-accounts",
        action="store_true",
        help="add the tables that `correct` needs",
    )
    command.set_defaults(run=_cmd_migrate)

    command = subparsers.add_parser(
        "migrate-csv",
        parents=[paths_parser, batch_parser],
        help="load a folder of CSV exports",
    )
    command.add_argument("folder")
    command.add_argument(
        "--skip-accounts-of",
        metavar="EXPORT",
        help="an export whose accounts are already migrated",
    )
    dialect_group = command.add_argument_group("the files' form")
    dialect_group.add_argument(
        "--brazilian",
        action="store_true",
        help="take the defaults from Brazilian regional settings",
    )
    dialect_group.add_argument("--separator", help="between cells (default: ,)")
    dialect_group.add_argument(
        "--encoding", help="UTF-8 (default) or a single-byte one such as windows-1252"
    )
    dialect_group.add_argument("--decimal-mark", help="in amounts (default: .)")
    dialect_group.add_argument(
        "--day-first",
        action=argparse.BooleanOptionalAction,
        help="birth dates may be dd/MM/yyyy",
    )
    dialect_group.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="quoted cells may span lines",
    )
    command.set_defaults(run=_cmd_migrate_csv)

    command = subparsers.add_parser(
        "top-up", parents=[batch_parser], help="add a small export to a large delivery"
    )
    command.add_argument("export")
    command.add_argument("delivery", help="the folder that gets a new version")
    command.add_argument(
        "--target", help="what to start from, if that folder has no delivery yet"
    )
    command.set_defaults(run=_cmd_top_up)

    command = subparsers.add_parser(
        "migrate-database",
        parents=[batch_parser],
        help="load an export into a live database",
    )
    command.add_argument("export")
    add_database_args(command)
    command.add_argument(
        "--counters",
        type=Path,
        help="a JSON file of the SQL to `read` and `advance` each id counter",
    )
    command.set_defaults(run=_cmd_migrate_database)

    command = subparsers.add_parser(
        "stream",
        parents=[paths_parser, load_parser],
        help="load Parquet exports as they arrive",
    )
    command.add_argument("inbox")
    command.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop after catching up",
    )
    command.set_defaults(run=_cmd_stream)

    command = subparsers.add_parser(
        "load-database", help="replace a database's rows by those of a delivery"
    )
    command.add_argument("delivery")
    add_database_args(command)
    command.set_defaults(run=_cmd_load_database)

    command = subparsers.add_parser(
        "correct",
        parents=[load_parser],
        help="bring a delivery's ledger up to the newest exports",
    )
    command.add_argument("delivery", help="one that was made with --list-accounts")
    command.add_argument("export", help="the Parquet export that it was made from")
    command.add_argument("lines", help="the Parquet archive of all follow-up lines")
    command.set_defaults(run=_cmd_correct)

    command = subparsers.add_parser(
        "merge-people", help="merge the people whom a delivery holds more than once"
    )
    command.add_argument("delivery")
    command.add_argument("--output", required=True, help="the folder to deliver to")
    command.set_defaults(
        run=lambda args: _show_delivery_summary(
            merge_duplicate_people(build_session(), args.delivery, args.output)
        )
    )

    command = subparsers.add_parser(
        "verify", help="check that each customer finds their data in a delivery"
    )
    command.add_argument("delivery")
    command.add_argument("export", help="the Parquet export that it was made from")
    command.add_argument(
        "--rate",
        required=True,
        type=_parse_rate_arg,
        help="the price of an hour that was agreed",
    )
    command.add_argument("--output", required=True, help="the folder for the report")
    command.set_defaults(run=_cmd_verify)

    command = subparsers.add_parser(
        "quarantine-orphans", help="set aside the rows of a target whose owner is gone"
    )
    command.add_argument("target")
    command.add_argument("--output", required=True, help="the folder to deliver to")
    command.set_defaults(run=_cmd_quarantine_orphans)

    command = subparsers.add_parser(
        "roll-back", help="undo a load, but for what later work relies on"
    )
    command.add_argument("load", help="the folder to which the load delivered")
    command.add_argument(
        "--version", type=int, help="the load's version there (default: the newest)"
    )
    command.add_argument(
        "--target", help="what it was loaded into (default: the version before it)"
    )
    command.add_argument(
        "--current", help="the folder with the later work (default: the load's own)"
    )
    command.add_argument("--output", required=True, help="the folder to deliver to")
    command.set_defaults(run=_cmd_roll_back)

    command = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="a new folder for the whole result; without it, show the first rows",
    )
    command.set_defaults(run=_cmd_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_cmd_list_queries
    )
    return parser


def _parse_rate_arg(text: str) -> float:
    try:
        return parse_rate(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_rate_and_run_time(args: argparse.Namespace) -> tuple[float, datetime]:
    return args.rate, args.run_time or datetime.now().replace(microsecond=0)


def _build_database(args: argparse.Namespace) -> Database:
    return Database(args.url, _load_settings(args.options))


def _load_settings(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


def _cmd_migrate(args: argparse.Namespace) -> None:
    job_args = (args.target, args.output, *_get_rate_and_run_time(args))
    options = {"strict": args.strict, "list_accounts": args.list_accounts}
    _show_delivery_summary(
        jobs.migrate_export(build_session(), args.export, *job_args, **options)
    )


def _cmd_migrate_csv(args: argparse.Namespace) -> None:
    overrides = {
        field.name: value
        for field in fields(Dialect)
        if (value := getattr(args, field.name)) is not None
    }
    dialect = replace(BRAZILIAN if args.brazilian else PLAIN, **overrides)
    job_args = (args.target, args.output, *_get_rate_and_run_time(args))
    options = {
        "strict": args.strict,
        "dialect": dialect,
        "migrated_export": args.skip_accounts_of,
    }
    _show_delivery_summary(
        jobs.migrate_csv_files(build_session(), args.folder, *job_args, **options)
    )


def _cmd_top_up(args: argparse.Namespace) -> None:
    spark = build_session()
    options = {
        "target": read_target(spark, args.target) if args.target else None,
        "strict": args.strict,
    }
    delivery = top_up(
        scan_export(spark, args.export),
        args.delivery,
        *_get_rate_and_run_time(args),
        **options,
    )
    print(f"The delivery is at version {delivery.version}")


def _cmd_migrate_database(args: argparse.Namespace) -> None:
    counters = {
        table: Counter(**sql) for table, sql in _load_settings(args.counters).items()
    }
    job_args = (_build_database(args), *_get_rate_and_run_time(args))
    loaded = migrate_database(
        build_session(), args.export, *job_args, strict=args.strict, counters=counters
    )
    print(
        "Loaded"
        if loaded
        else "Nothing to do: the database has these customers already"
    )


def _cmd_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    target = read_target(spark, args.target) if args.target else {}
    export_stream = read_inbox_stream(spark, args.inbox, EXPORT_SCHEMA)
    options = StreamOptions(args.every)
    migrate_continuously(
        export_stream, args.output, target, args.rate, args.run_time, options
    ).awaitTermination()


def _cmd_load_database(args: argparse.Namespace) -> None:
    write_jdbc(
        read_snapshot(build_session(), args.delivery), _build_database(args)
    ).show()


def _cmd_correct(args: argparse.Namespace) -> None:
    spark = build_session()
    lines = spark.read.schema(LINES_SCHEMA).parquet(args.lines)
    _show_delivery_summary(
        post_corrections(
            scan_export(spark, args.export),
            lines,
            args.delivery,
            *_get_rate_and_run_time(args),
        )
    )


def _cmd_verify(args: argparse.Namespace) -> None:
    report = verify_delivery(
        scan_export(build_session(), args.export), args.rate, args.delivery, args.output
    )
    report["outcomes"].groupBy("field").pivot("outcome").sum("n_customers").fillna(
        0
    ).orderBy("field").show()


def _cmd_quarantine_orphans(args: argparse.Namespace) -> None:
    summarize_orphans(
        quarantine_orphans(build_session(), args.target, args.output)
    ).orderBy("table_name").show()


def _cmd_roll_back(args: argparse.Namespace) -> None:
    spark = build_session()
    post_load = read_snapshot(spark, args.load, args.version)
    current = read_snapshot(spark, args.current or args.load)
    pre_load = (
        read_target(spark, args.target)
        if args.target
        else read_snapshot(spark, args.load, post_load.version - 1)
    )
    rolled_back = roll_back_load(
        Target.of(spark, pre_load), post_load, current, args.output
    )
    summarize_rollback(rolled_back).orderBy("table_name").show()


def _cmd_query(args: argparse.Namespace) -> None:
    result = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _cmd_list_queries(args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        )
    )


def _show_delivery_summary(delivery: Snapshot) -> None:
    print(f"Delivered version {delivery.version}")
    summarize_tables(delivery).drop("n_added").orderBy("table_name").show()
