"""Inventory, replenishment and sales reporting on Spark."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from shelfwright import registry
from shelfwright.plans.refresh import refresh_steps
from shelfwright.plans.restatements import backfill_score_card
from shelfwright.plans.stages import Stages
from shelfwright.plans.tables import REPORTING_TABLES
from shelfwright.session import build_session
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.target import Table, Target, UnpublishedTableError
from shelfwright.sources.shop import SourceSchemaError, check_schemas, read_stream
from shelfwright.streaming.live import follow

_START_DATES = ("calendar_from", "sales_from", "trailing_from")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (SourceSchemaError, UnpublishedTableError) as error:
        print(f"shelfwright: {error}", file=sys.stderr)
        return 1
    return 0


def _list_reports(_: argparse.Namespace) -> None:
    """List all reports with their descriptions."""
    for name, report in registry.discover_reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the three reporting tables, or resume an interrupted rebuild."""
    target = _build_target(options)
    for table in refresh_steps(
        target.spark, options.source, target, _build_settings(options)
    ):
        print(f"published {table.name}")


def _run(options: argparse.Namespace) -> None:
    """Run a report and publish it under its name. Jobs publish their own tables and print their result."""
    report = registry.discover_reports()[options.report]
    target = _build_target(options)
    available_kwargs = {"target": options.target, "settings": _build_settings(options)}
    report_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & inspect.signature(report).parameters
    }
    if "target" in report_kwargs:
        report(target.spark, options.source, **report_kwargs).show()
        return
    check_schemas(target.spark, options.source)
    target.publish(
        Table(options.report), report(target.spark, options.source, **report_kwargs)
    )
    print(f"published {options.report}")


def _backfill(options: argparse.Namespace) -> None:
    """Backfill a date range in the published score card."""
    if options.first > options.last:
        sys.exit("shelfwright: the first date lies after the last")
    backfill_score_card(
        _build_target(options),
        _read_validated_stages(options),
        options.first,
        options.last,
    )


def _merge_incremental(options: argparse.Namespace) -> None:
    """Merge rows that arrived since the last run into an incrementally maintained table."""
    check_schemas(_get_session(), options.source)
    registry.maintained_tables()[options.table].catch_up(
        _build_target(options), options.source, _build_settings(options)
    )


def _stream_updates(options: argparse.Namespace) -> None:
    """Update a maintained table by streaming new files from its source directories."""
    job = registry.maintained_tables()[options.table]
    target = _build_target(options)
    streams = {
        feed: read_stream(target.spark, options.source, feed) for feed in job.feeds
    }
    follow(
        job, streams, lambda: _read_validated_stages(options), target, options.every
    ).awaitTermination()


def _show(options: argparse.Namespace) -> None:
    """Print the first rows of a published table."""
    job = registry.maintained_tables().get(options.table)
    target = _build_target(options)
    (job.read(target) if job else target.read(Table(options.table))).show()


def _create_views(options: argparse.Namespace) -> None:
    """Register the three reporting tables as views in a catalog database, for dashboards to query."""
    _build_target(options).expose(options.database, REPORTING_TABLES)


def _list_superseded(options: argparse.Namespace) -> None:
    """List directories that no current table references, for a retention job to delete."""
    for directory in _build_target(options).superseded():
        print(directory)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_target(options: argparse.Namespace) -> Target:
    return Target(_get_session(), options.target)


def _build_settings(options: argparse.Namespace) -> Settings:
    as_of = options.as_of or datetime.now(UTC).replace(tzinfo=None)
    return Settings(as_of, **{name: getattr(options, name) for name in _START_DATES})


def _read_validated_stages(options: argparse.Namespace) -> Stages:
    check_schemas(_get_session(), options.source)
    return Stages.read(_get_session(), options.source, _build_settings(options))


def _parse_utc_time(text: str) -> datetime | None:
    """Parse an ISO timestamp to naive UTC. Return None for ``now``, which streams must resolve per batch."""
    if text == "now":
        return None
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> argparse.ArgumentParser:
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target", required=True, help="folder of the published tables"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[target_parser])
    job_parser.add_argument(
        "--source", required=True, help="folder with one <table>.parquet per source"
    )
    job_parser.add_argument(
        "--as-of",
        required=True,
        type=_parse_utc_time,
        help="the run's UTC time, or 'now'",
    )
    for name in _START_DATES:
        flag = "--" + name.replace("_", "-")
        job_parser.add_argument(
            flag,
            type=date.fromisoformat,
            default=getattr(DEFAULTS, name),
            metavar="DATE",
        )

    parser = argparse.ArgumentParser(prog="shelfwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_reports)
    add_command("refresh", _refresh, job_parser)
    add_command("run", _run, job_parser).add_argument(
        "report", choices=registry.discover_reports(), metavar="REPORT"
    )
    backfill_parser = add_command("backfill", _backfill, job_parser)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    add_command("catch-up", _merge_incremental, job_parser).add_argument(
        "table", choices=registry.maintained_tables()
    )
    follow_parser = add_command("follow", _stream_updates, job_parser)
    follow_parser.add_argument("table", choices=registry.maintained_tables())
    follow_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    add_command("show", _show, target_parser).add_argument("table")
    add_command("expose", _create_views, target_parser).add_argument("database")
    add_command("superseded", _list_superseded, target_parser)
    return parser
