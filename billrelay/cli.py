"""The command line: one subcommand per job, and ``query`` for the ready-made audits and reports."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from billrelay.audits.delivery import (
    read_control_rows,
    find_delivery_discrepancies,
    with_owning_bill_id,
)
from billrelay.codes import PUBLISHING, STAGING
from billrelay.jobs.extract import (
    consolidate_extracts,
    extract_hospital,
    update_extracts,
)
from billrelay.jobs.fetch import fetch_sources, store_extracts
from billrelay.jobs.generate import generate
from billrelay.jobs.migrate import export_dump, import_dump
from billrelay.jobs.publish import Exchange, publish
from billrelay.jobs.refresh import logged_changes, refresh_extracts
from billrelay.jobs.relay import Relay, RelayRuns
from billrelay.jobs.repair import repair
from billrelay.jobs.restage import restage
from billrelay.jobs.run import Run
from billrelay.parameters import DayWindow, Scope
from billrelay.reports.progress import work_counts
from billrelay.runtime import build_session, materialized, workspace
from billrelay.settings import Settings
from billrelay.sources.database import ExchangeDatabase
from billrelay.sources.extracts import Extracts, StagingDump
from billrelay.sources.hospital_systems import (
    BillingSystem,
    SystemDatabase,
    SystemExport,
)
from billrelay.sources.lease import WriterConflict
from billrelay.sources.stores import BillStore, ExchangeStore, StagingStore
from billrelay.streaming.landing import Landing
from billrelay.streaming.sync import relay_unseen, sync_settlements, sync_systems

_QUERY_PACKAGES = ("plans", "jobs", "audits", "reports", "models", "streaming")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"billrelay.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """The subcommands. Each method's docstring is its help text."""

    spark: SparkSession
    args: Namespace

    def init(self) -> None:
        """Create the staging and exchange stores that do not exist yet."""
        folder = self._settings.folder("staging")
        if self.args.replace or not StagingStore.exists(self.spark, folder):
            if self.args.dump:
                import_dump(
                    StagingDump(self.spark, self.args.dump), folder, check_required=True
                )
            else:
                StagingStore.create(self.spark, folder)
            print(f"created {folder}")
        folder = self._settings.folders.get("exchange")
        if folder and (
            self.args.replace or not ExchangeStore.exists(self.spark, folder)
        ):
            ExchangeStore.create(self.spark, folder)
            print(f"created {folder}")

    def extract(self) -> None:
        """Bring the extracts up to date with the billing systems."""
        if self.args.snapshot:
            extract_hospital(self.spark, *self._systems, self._extracts.folder)
        elif self.args.compare:
            logged = refresh_extracts(
                self.spark, *self._systems, self._extracts.folder, whole=self.args.whole
            )
            print(f"logged {logged.count()} changes")
        else:
            update_extracts(
                self.spark, *self._systems, self._extracts.folder, self.args.before
            )

    def changes(self) -> None:
        """List the inserted, updated and deleted rows that comparing the billing systems has found."""
        self._output(logged_changes(self.spark, self._extracts.folder))

    def store(self) -> None:
        """Copy extracts that were made elsewhere, or have grown by many fetches, into one key order."""
        if self._extracts.fetches:
            consolidate_extracts(self.spark, self._extracts.folder, self.args.folder)
        else:
            store_extracts(self._extracts, self.args.folder)

    def fetch(self) -> None:
        """Write just the source rows behind the settlements of a range of days, as extracts of their own."""
        fetch_sources(self._extracts, self._window, self.args.folder, self.args.scope)

    def generate(self) -> None:
        """Stage the due bills of a range of days."""
        route = (
            self._extracts,
            self._staging,
            self.args.scope,
            self._window,
            self._settings.institution,
        )
        print(
            _format_run_summary(
                "staged", generate(*route, self_funded=self.args.self_funded)
            )
        )

    def publish(self) -> None:
        """Deliver the staged bills of a range of days."""
        run = publish(
            self._staging,
            self._exchange,
            self.args.scope,
            self._window,
            self._settings.institution,
        )
        print(_format_run_summary("published", run))

    def daily(self) -> None:
        """Fetch what is new, if the settings name the billing systems; then stage and publish the day before."""
        if self.args.since and not self.args.catch_up:
            raise ValueError("--since goes with --catch-up")
        if self.args.catch_up:
            _report(self._catch_up())
        elif self._has_systems:
            _report(
                self._relay.run_from_systems(
                    *self._systems, self.args.run_date, compare=self.args.compare
                )
            )
        else:
            _report(self._relay.run_previous_day(self.args.run_date))

    def backfill(self) -> None:
        """Stage and publish a long range of days, a few days at a time."""
        for runs in self._relay.backfill(self._window.split(self.args.days)):
            _report(runs)

    def sync(self) -> None:
        """Stage and publish settlements as they and their evidence land."""
        landing = Landing(
            self.spark, self._settings.folder("landing"), self._settings.codes
        )
        start = sync_settlements
        if self.args.from_systems:
            start = partial(sync_systems, lists_folder=self._settings.folder("systems"))
        start(
            landing,
            self._settings.folder("progress"),
            relay=self._relay,
            every=self.args.every,
        ).awaitTermination()

    def status(self) -> None:
        """Count the bills of a range of days that are still to be staged, to be published, and done."""
        self._output(
            work_counts(
                self._extracts, self._staging.ledger.read(self._window), self._window
            )
        )

    def rejects(self) -> None:
        """List the rows that staging could not store for a range of days, with their bills."""
        self._output(self._staging.rejects_with_bills(self._window))

    def verify(self) -> None:
        """List the exchange rows of a range of days that are not what the staging store says they should be."""
        staging, window = self._staging, self._window
        ledger = staging.ledger.read()
        delivered = read_control_rows(partial(self._exchange.read, window=window))
        with materialized(
            with_owning_bill_id(delivered, ledger, staging.read)
        ) as owned:
            self._output(
                find_delivery_discrepancies(
                    ledger, partial(staging.read, window=window), owned, window
                )
            )

    def repair(self) -> None:
        """Deliver every bill again whose exchange rows are faulty."""
        run = repair(
            self._staging,
            self._exchange,
            self._settings.institution,
            self.args.unrepaired,
        )
        print(_format_run_summary("repaired", run))

    def restage(self) -> None:
        """Build the published bills of a range of days anew, and deliver those again whose records have changed."""
        route = (
            self._extracts,
            self._staging,
            self._exchange,
            self.args.scope,
            self._window,
        )
        run = restage(
            *route, self._settings.institution, keep_archived=self.args.keep_archived
        )
        print(_format_run_summary("corrected", run))

    def export(self) -> None:
        """Write a range of days of the staging store as a dump, which the ready-made queries can read."""
        export_dump(self._staging, self.args.folder, self._window)

    def compact(self) -> None:
        """Rewrite some months of the stores in few large files, and without the rows that were withdrawn."""
        for store in (self._staging, self._exchange):
            if isinstance(store, BillStore):
                print(
                    f"{store.folder}: compacted {', '.join(store.compact(self.args.months or None)) or 'nothing'}"
                )

    def query(self) -> None:
        """Run a ready-made query on a folder of extracts."""
        with workspace(self.spark):
            self._output(
                discover_queries()[self.args.name](self.spark, self.args.folder)
            )

    def _catch_up(self) -> RelayRuns:
        funding = "all" if self.args.self_funded else "insured"
        relay = self._relay
        progress = (
            f"{self._settings.folder('progress')}/daily-{self.args.scope}-{funding}"
        )
        if self._has_systems and self.args.compare:
            refresh_extracts(self.spark, *self._systems, relay.extracts.folder)
        elif self._has_systems:
            update_extracts(
                self.spark, *self._systems, relay.extracts.folder, self.args.run_date
            )
        return relay_unseen(relay, progress, since=self.args.since)

    @cached_property
    def _settings(self) -> Settings:
        return Settings.load(self.args.settings)

    @property
    def _window(self) -> DayWindow:
        return DayWindow(self.args.first_day, self.args.last_day)

    @property
    def _extracts(self) -> Extracts:
        return Extracts(
            self.spark,
            self.args.extracts or self._settings.folder("extracts"),
            self._settings.codes,
        )

    @property
    def _has_systems(self) -> bool:
        return (
            "systems" in self._settings.folders
            or "inpatient" in self._settings.databases
        )

    @property
    def _systems(self) -> list[BillingSystem]:
        if "systems" in self._settings.folders:
            return [
                SystemExport.in_folder(self.spark, self._settings.folder("systems"))
            ] * 2
        databases = map(self._settings.database, ("outpatient", "inpatient"))
        return [
            SystemDatabase(self.spark, database, self._settings.checksum_sql)
            for database in databases
        ]

    @property
    def _staging(self) -> StagingStore:
        return StagingStore.open(self.spark, self._settings.folder("staging"))

    @property
    def _exchange(self) -> Exchange:
        if "exchange" in self._settings.databases:
            return ExchangeDatabase(self.spark, self._settings.database("exchange"))
        return ExchangeStore.open(self.spark, self._settings.folder("exchange")).of(
            self._settings.institution
        )

    @property
    def _relay(self) -> Relay:
        route = (
            self._extracts,
            self._staging,
            self._exchange,
            self._settings.institution,
        )
        return Relay(*route, self.args.scope, self.args.self_funded)

    def _output(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(truncate=40)


def _format_run_summary(done: str, run: Run) -> str:
    retried = run.bills(state=STAGING) + run.bills(state=PUBLISHING)
    scopes = ", ".join(
        f"{run.bills(scope)} {scope}" for scope in (Scope.OUTPATIENT, Scope.INPATIENT)
    )
    return f"{done} {run.bills()} bills ({scopes}; {retried} taken up again)"


def _report(runs: RelayRuns) -> None:
    days = (
        f"{runs.window.first_day} to {runs.window.last_day}"
        if runs.window.first_day
        else "all days"
    )
    print(
        f"{days}: {_format_run_summary('staged', runs.staged)}, {_format_run_summary('published', runs.published)}"
    )


def _build_parser() -> ArgumentParser:
    days, bills, output = (ArgumentParser(add_help=False) for _ in range(3))
    days.add_argument("first_day", type=date.fromisoformat, help="yyyy-mm-dd")
    days.add_argument("last_day", type=date.fromisoformat, help="yyyy-mm-dd, included")
    bills.add_argument("--scope", type=Scope, choices=list(Scope), default=Scope.ALL)
    funding = ArgumentParser(add_help=False, parents=[bills])
    funding.add_argument(
        "--self-funded", action="store_true", help="also take self-funded bills"
    )
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )

    parser = ArgumentParser(
        prog="billrelay",
        description="Stage settled bills and publish them to the insurer.",
    )
    parser.add_argument(
        "--settings", default="billrelay.toml", help="default: %(default)s"
    )
    parser.add_argument(
        "--extracts",
        help="a folder of extracts to use instead of the one in the settings",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Commands], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    init = add(Commands.init)
    init.add_argument("--dump", help="a folder with an existing staging store to load")
    init.add_argument(
        "--replace", action="store_true", help="start anew even where a store exists"
    )
    extract = add(Commands.extract)
    method = extract.add_mutually_exclusive_group()
    by_checksums = "find changes by checksums, not by day of arrival"
    method.add_argument(
        "--before", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    method.add_argument(
        "--snapshot",
        action="store_true",
        help="copy the whole tables once, into a new folder",
    )
    method.add_argument("--compare", action="store_true", help=by_checksums)
    extract.add_argument(
        "--whole",
        action="store_true",
        help="with --compare, also compare ranges that look unchanged",
    )
    add(Commands.changes, output)
    add(Commands.store).add_argument("folder", help="a new folder")
    add(Commands.fetch, days, bills).add_argument("folder", help="a new folder")
    add(Commands.generate, days, funding)
    add(Commands.publish, days, bills)
    daily = add(Commands.daily, funding)
    daily.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    daily.add_argument("--compare", action="store_true", help=by_checksums)
    daily.add_argument(
        "--catch-up",
        action="store_true",
        help="take all bills that have become due, of any day",
    )
    daily.add_argument(
        "--since",
        type=date.fromisoformat,
        help="with --catch-up, leave out bills of earlier days",
    )
    add(Commands.backfill, days, funding).add_argument(
        "--days", type=int, default=31, help="days at a time"
    )
    sync = add(Commands.sync, funding)
    sync.add_argument(
        "--from-systems",
        action="store_true",
        help="the systems' own rows land, not extracts",
    )
    sync.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )
    add(Commands.status, days, output)
    add(Commands.rejects, days, output)
    add(Commands.verify, days, output)
    add(Commands.repair).add_argument(
        "unrepaired", help="a new folder for the findings that cannot be repaired"
    )
    again = add(Commands.restage, days, bills)
    again.add_argument(
        "--keep-archived",
        action="store_true",
        help="leave bills alone whose settlement is gone",
    )
    add(Commands.export, days).add_argument("folder")
    add(Commands.compact).add_argument(
        "months", nargs="*", help="yyyy-mm; by default those with withdrawn rows"
    )
    query = add(Commands.query, output)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(
            Commands(
                build_session(settings=dict(item.split("=", 1) for item in args.conf)),
                args,
            )
        )
    except (ValueError, FileNotFoundError, WriterConflict) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
