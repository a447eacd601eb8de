"""Courier settlement on Spark: from landed delivery feeds to the monthly payout ledger."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from itertools import chain
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import DataFrame

from wagewheel.operators.screening import ConstraintViolation
from wagewheel.plans import settlement, staging, upkeep
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import API_RESPONSES, STG_DELIVERIES, WAREHOUSE_TABLES
from wagewheel.session import build_session
from wagewheel.sources.archive import read_archive
from wagewheel.sources.feeds import read_page_files
from wagewheel.sources.files import Folder
from wagewheel.sources.publications import WarehouseBusy
from wagewheel.sources.warehouse import Warehouse, open_tables
from wagewheel.streaming import activity, ingest, ledger
from wagewheel.streaming.runner import process_available, read_landing_stream

JOB_PACKAGES = ("audits", "marts", "models", "plans", "sources", "streaming")
RESPONSE_READERS = {
    "parquet": lambda spark, path: spark.read.schema(API_RESPONSES.schema).parquet(
        path
    ),
    "pages": read_page_files,
    "archive": read_archive,
}
STREAMS = {
    "staging": (API_RESPONSES, ingest.staging_writer),
    "couriers": (API_RESPONSES, ingest.courier_writer),
    "versions": (STG_DELIVERIES, ingest.versions_writer),
    "ledger": (STG_DELIVERIES, ledger.ledger_writer),
    "hours": (STG_DELIVERIES, activity.hourly_writer),
    "shifts": (STG_DELIVERIES, activity.shift_writer),
}
APPENDED_TABLES = (
    *WAREHOUSE_TABLES,
    staging.FEED_QUARANTINE,
    staging.STAGED_RUNS,
    ingest.DELIVERY_VERSIONS,
    ingest.COURIER_LISTINGS,
    ledger.FACT_JOURNAL,
    ledger.DELIVERY_INDEX,
    activity.HOURLY_MEMBERS,
    activity.COURIER_EVENTS,
)


class UsageError(ValueError):
    """The command line asks for something that doesn't exist."""


# Expected refusals, which end the program with a message rather than a traceback.
HANDLED_ERRORS = (
    ConstraintViolation,
    FileExistsError,
    FileNotFoundError,
    UsageError,
    WarehouseBusy,
    upkeep.SchemaMismatch,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The settlement functions that need nothing but ``spark`` and a ``source``."""
    jobs = {}
    packages = (import_module(f"wagewheel.{name}") for name in JOB_PACKAGES)
    modules = (
        pkgutil.iter_modules(each.__path__, f"{each.__name__}.") for each in packages
    )
    for module in chain.from_iterable(modules):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [each.name for each in parameters if each.default is each.empty]
            if required == ["spark", "source"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def read_policy(path: str) -> Policy:
    return Policy.from_json(Path(path).read_text(encoding="utf-8"))


def parse_settings(function: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Turn each ``NAME=VALUE`` into an argument of the same kind as the parameter's default."""
    readers = {
        type(None): str,
        bool: lambda text: bool(("false", "true").index(text)),
        datetime: datetime.fromisoformat,
        timedelta: lambda hours: timedelta(hours=float(hours)),
        Policy: read_policy,
        MappingProxyType: json.loads,
    }
    parameters = inspect.signature(function).parameters.values()
    kinds = {
        each.name: type(each.default)
        for each in parameters
        if each.default is not each.empty
    }
    settings = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in kinds:
            raise UsageError(
                f"no setting {name}; there are: {', '.join(kinds) or 'none'}"
            )
        try:
            settings[name] = readers.get(kinds[name], kinds[name])(text)
        except ValueError as error:
            raise UsageError(f"can't read {text!r} as a value for {name}") from error
    return settings


def init(arguments: argparse.Namespace) -> DataFrame:
    """Create a warehouse, empty or from existing tables."""
    warehouse = _open_warehouse(arguments)
    if arguments.source:
        upkeep.bootstrap_warehouse(
            open_tables(warehouse.spark, arguments.source), warehouse, arguments.reset
        )
    else:
        warehouse.create(reset=arguments.reset)
    return upkeep.describe_tables(warehouse.published())


def run(arguments: argparse.Namespace) -> None:
    """Take landed responses through to the published ledger."""
    warehouse = _open_warehouse(arguments)
    landed = Folder(warehouse.spark, arguments.responses).existing()
    responses = RESPONSE_READERS[arguments.format](warehouse.spark, landed.root)
    carry_out = (
        settlement.backfill if arguments.run_by_run else settlement.run_settlement
    )
    carry_out(responses, warehouse, arguments.policy, arguments.strict)


def stream(arguments: argparse.Namespace) -> None:
    """Follow the Parquet files that land in a folder."""
    table, build_writer = STREAMS[arguments.name]
    settings = parse_settings(build_writer, arguments.settings)
    warehouse = _open_warehouse(arguments)
    landing = Folder(warehouse.spark, arguments.landing).existing()
    rows = read_landing_stream(
        warehouse.spark, table, landing.root, arguments.files_per_batch
    )
    writer = build_writer(rows, warehouse, **settings)
    if arguments.every:
        writer.trigger(
            processingTime=f"{arguments.every} seconds"
        ).start().awaitTermination()
    else:
        process_available(writer)


def job(arguments: argparse.Namespace) -> DataFrame:
    """Run one load, audit, mart or model on a warehouse or a folder of tables."""
    function = discover_jobs().get(arguments.name)
    if function is None:
        raise UsageError(f"no job {arguments.name}; 'wagewheel jobs' lists them")
    settings = parse_settings(function, arguments.settings)
    return function(build_session(), arguments.source, **settings)


def jobs(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, function in sorted(discover_jobs().items()):
        print(
            f"{name}\n    {inspect.getdoc(function).splitlines()[0].replace('``', '')}"
        )


def log(arguments: argparse.Namespace) -> DataFrame:
    """Show the published loads, newest first."""
    return _open_warehouse(arguments).load_log().orderBy("publication", ascending=False)


def quarantine(arguments: argparse.Namespace) -> DataFrame:
    """Show the responses, records and rows that loads set aside."""
    return staging.read_all_quarantined(_open_warehouse(arguments).published())


def tidy(arguments: argparse.Namespace) -> None:
    """Merge small files, then list the folders that are no longer used."""
    with _open_warehouse(arguments).run("tidy", wait=True) as writer:
        for table in APPENDED_TABLES:
            writer.compact(table)
        for table in (ledger.FACT_JOURNAL, ledger.LIVE_LEDGER):
            writer.compact_quarantine(table)
        writer.publish()
        print(*upkeep.find_unused_folders(writer), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wagewheel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *positionals: str) -> Callable:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for name in positionals:
            own.add_argument(
                name, choices=STREAMS if (action, name) == (stream, "name") else None
            )
        if action in (job, stream):
            own.add_argument(
                "settings", nargs="*", metavar="NAME=VALUE", help="spans are in hours"
            )
        if action in (init, job, log, quarantine):
            own.add_argument(
                "--out", help="save the whole result as Parquet in this new folder"
            )
            own.add_argument(
                "--rows", type=int, default=20, help="how many rows to show otherwise"
            )
        return own.add_argument

    option = command(init, "warehouse")
    option("--from", dest="source", help="a folder of NAME.parquet tables to take over")
    option(
        "--reset",
        action="store_true",
        help="start anew if there is a warehouse already",
    )
    option = command(run, "responses", "warehouse")
    option("--format", choices=RESPONSE_READERS, default="parquet")
    option(
        "--run-by-run",
        action="store_true",
        help="carry out the landed runs one after another",
    )
    option(
        "--strict",
        action="store_true",
        help="stop at a bad row instead of setting it aside",
    )
    option(
        "--policy",
        type=read_policy,
        default=DEFAULT_POLICY,
        help="a JSON file of settings",
    )
    option = command(stream, "name", "landing", "warehouse")
    option("--files-per-batch", type=int, default=1000)
    option(
        "--every", type=int, metavar="SECONDS", help="keep looking for files this often"
    )
    command(job, "name", "source")
    command(jobs)
    for action in (log, quarantine, tidy):
        command(action, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wagewheel").setLevel(logging.INFO)
    try:
        arguments = build_parser().parse_args(argv)
        result = arguments.action(arguments)
    except HANDLED_ERRORS as refusal:
        print(f"wagewheel: {refusal}", file=sys.stderr)
        return 1
    if result is not None and arguments.out:
        result.write.parquet(arguments.out)
    elif result is not None:
        result.show(arguments.rows, truncate=False)
    return 0


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)
