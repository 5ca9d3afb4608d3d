"""The command line. Every command ends with status 0 on success and 1 on failure."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwater.errors import LakeError
from tillwater.history.backfill import backfill_gold
from tillwater.history.erasure import erase_deleted_customer_pii
from tillwater.ingest.extract import Extractor
from tillwater.ingest.first_load import has_history
from tillwater.ingest.foreign_files import ingest_files
from tillwater.ingest.recovery import recover_late_rows, repair_cursors, replay_fallback
from tillwater.ingest.upkeep import compact
from tillwater.model.shop import (
    CUSTOMERS,
    EXTRACTED_TABLES,
    ORDERS,
    SILVER_TABLES,
    TABLES,
)
from tillwater.model.spec import Table
from tillwater.plans import repairs
from tillwater.plans.daily import run_daily
from tillwater.plans.gold import rebuild_gold
from tillwater.plans.silver import rebuild_silver
from tillwater.quality.constraints import CHECKS
from tillwater.quality.gate import enforce_constraints, enforce_gate
from tillwater.session import build_session, object_store_settings
from tillwater.sources.bronze import Bronze
from tillwater.sources.export import Export
from tillwater.sources.jdbc import Database
from tillwater.sources.lake import Lake
from tillwater.sources.store import Store
from tillwater.streaming import layers, orders, validation
from tillwater.writes.log import apply_log
from tillwater.writes.seeds import load_seed_rows

log = logging.getLogger("tillwater")

QUERY_PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "writes",
    "history",
    "marts",
    "learning",
)

STREAMS = {
    job.output: job
    for job in (
        *map(layers.silver_stream, SILVER_TABLES),
        layers.gold_stream(),
        orders.build_order_rate_job(),
        orders.build_session_job(),
        orders.build_payment_match_job(),
        orders.build_stalled_orders_job(),
        validation.build_validation_job(),
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or in one built from the options."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if spark is None:
        storage = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
        spark = build_session(master=args.master, settings=storage | dict(args.conf))
    try:
        args.command(spark, args)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = [
        import_module(f"tillwater.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Extract, rebuild Silver, pass the gate and publish Gold."""
    report = run_daily(
        _build_extractor(spark, args),
        args.run_time,
        extracted=args.tables,
        checks=args.checks,
        retry_delay=args.retry_seconds,
    )
    report.raise_on_failure()


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Land each table's changed rows in Bronze and advance its cursor."""
    columns = {name: column for name, column in args.tables if column}
    extractor = replace(_build_extractor(spark, args), change_columns=columns)
    extractor.run_or_raise([name for name, _ in args.tables], args.run_time)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from all of Bronze."""
    rebuild_silver(Lake(spark, args.lake), args.tables)


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Fail unless a Silver table's key is present and unique, and Silver passes any checks."""
    silver = Lake(spark, args.lake).silver
    enforce_gate(silver, args.table)
    enforce_constraints(silver, SILVER_TABLES, args.checks)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Publish product performance from Silver."""
    rebuild_gold(Lake(spark, args.lake))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a lake from the history and cursors of an export, without copying them."""
    export = Export(spark, args.export)
    lake = (
        Lake(spark, args.lake)
        .adopt_cursors(export)
        .adopt_history(export, SILVER_TABLES)
    )
    if lacking := [
        name for name, table in TABLES.items() if not has_history(lake, table)
    ]:
        log.warning(
            "run bootstrap before extracting: %s have no history", ", ".join(lacking)
        )


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Fully load every table that has no history, and build Silver for all tables."""
    repairs.bootstrap(Lake(spark, args.lake), _source(spark, args), args.run_time)


def _expose(spark: SparkSession, args: Namespace) -> None:
    """Let SQL read the current Silver and Gold as views in a database of Spark's catalog."""
    Lake(spark, args.lake).expose(args.database)


def _hard_deletes(spark: SparkSession, args: Namespace) -> None:
    """Take the orders that the source no longer has out of Silver and Gold, and keep them out."""
    source = _source(spark, args)
    surviving = source.order_keys() if args.export else source.scan(ORDERS)
    repairs.remove_deleted_orders(Lake(spark, args.lake), surviving)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Quarantine what landed from START until before END, and restore all that was built on it."""
    repairs.roll_back_load(
        Lake(spark, args.lake), args.tables, args.start, args.end, args.run_time
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Move the batches saved in a fallback folder into Bronze."""
    fallback = Bronze(Store(spark, args.fallback))
    replay_fallback(
        Lake(spark, args.lake), fallback, list(TABLES.values()), args.run_time
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Land the source rows that lie behind the cursor and never reached Bronze."""
    rows = _source(spark, args).scan(args.table)
    recover_late_rows(Lake(spark, args.lake), args.table, rows, args.run_time)


def _repair_cursors(spark: SparkSession, args: Namespace) -> None:
    """Reset the cursors to what Bronze holds."""
    repair_cursors(Lake(spark, args.lake), args.tables, args.run_time)


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Land the new Parquet files of an inbox, whatever their layout, in a Bronze table."""
    ingest_files(Lake(spark, args.lake).bronze, args.table, args.inbox, args.run_time)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a Bronze table without its replays to a store."""
    compact(
        Lake(spark, args.lake).history(args.table), args.table, Store(spark, args.store)
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Write Bronze without the personal data of deleted customers to a store."""
    lake = Lake(spark, args.lake)
    erase_deleted_customer_pii(
        Store(spark, args.store), lake.history(CUSTOMERS), lake.history(ORDERS)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish Gold as it stood at the start of earlier dates."""
    lake = Lake(spark, args.lake)
    backfill_gold(lake.gold, lake, args.dates)


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Add the starter categories and suppliers to a store."""
    load_seed_rows(Store(spark, args.store), args.run_time)


def _apply_writes(spark: SparkSession, args: Namespace) -> None:
    """Apply an export's pending statements, and write all tables to a store."""
    export = Export(spark, args.export)
    apply_log(Store(spark, args.store), export.write_requests(), export.stored)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that arrive in INBOX/<input table>."""
    job = STREAMS[args.output]
    store = Store(spark, args.store)
    job.start(
        store, args.inbox, args.files_per_batch, args.every_seconds
    ).awaitTermination()


def _locate(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders that make up a published table, for other tools to read."""
    for folder in Store(spark, args.store).snapshot().folders(args.name):
        print(folder)


def _expired(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a store that its recent snapshots no longer need."""
    for folder in Store(spark, args.store).expired_folders(args.keep):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or model on a lake or an export; show it, or publish it to a store."""
    query = discover_queries()[args.name]
    declared = inspect.signature(query).parameters
    readers = {datetime: _instant, date: date.fromisoformat, timedelta: _seconds}
    readers |= {int: int, float: float}
    arguments = {}
    for name, text in args.set:
        if name not in declared or declared[name].annotation not in readers:
            raise LakeError(
                f"{args.name} has no parameter {name} that can be set from text"
            )
        arguments[name] = readers[declared[name].annotation](text)
    result = query(spark, args.location, **arguments)
    if args.store:
        Store(spark, args.store).publish({args.name: result})
    else:
        result.show(truncate=False)


def _source(spark: SparkSession, args: Namespace) -> Database | Export:
    if args.export:
        return Export(spark, args.export)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, args.jdbc_url, options, args.connections, args.namespace)


def _build_extractor(spark: SparkSession, args: Namespace) -> Extractor:
    fallback = Bronze(Store(spark, args.fallback)) if args.fallback else None
    return Extractor(
        Lake(spark, args.lake), _source(spark, args), args.lookback_seconds, fallback
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwater", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--s3-endpoint", help="address of a self-hosted S3-compatible store"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *locations: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for location in locations:
            added.add_argument(f"--{location}", required=True)
        return added

    daily = command(_daily, "lake")
    extract = command(_extract, "lake")
    silver = command(_silver, "lake")
    gate = command(_gate, "lake")
    command(_gold, "lake")
    command(_adopt, "lake", "export")
    bootstrap = command(_bootstrap, "lake")
    deletes = command(_hard_deletes, "lake")
    command(_expose, "lake", "database")
    withdraw = command(_withdraw, "lake")
    replay = command(_replay, "lake", "fallback")
    recover = command(_recover, "lake")
    repair = command(_repair_cursors, "lake")
    ingest = command(_ingest_files, "lake", "inbox")
    compaction = command(_compact, "lake", "store")
    command(_erase, "lake", "store")
    command(_backfill, "lake").add_argument("dates", nargs="+", type=date.fromisoformat)
    seed = command(_seed, "store")
    command(_apply_writes, "export", "store")
    stream = command(_stream, "inbox", "store")
    query = command(_query)
    command(_locate, "store").add_argument("name")
    command(_expired, "store").add_argument(
        "--keep", type=int, default=7, help="snapshots"
    )

    for each in (daily, extract, recover, bootstrap, deletes):
        source = each.add_mutually_exclusive_group(required=True)
        source.add_argument("--jdbc-url")
        source.add_argument("--export", help="folder of exported tables")
        each.add_argument(
            "--jdbc-options", type=Path, help="JSON file with user, password, ..."
        )
        each.add_argument("--connections", type=int, default=8, help="per table")
        each.add_argument("--namespace", help="database schema that holds the tables")
    for each in (daily, extract):
        each.add_argument("--lookback-seconds", type=_seconds, default=timedelta(0))
        each.add_argument(
            "--fallback", help="where to save a batch that Bronze rejects"
        )
    for each in (
        daily,
        extract,
        replay,
        recover,
        repair,
        ingest,
        seed,
        bootstrap,
        withdraw,
    ):
        each.add_argument("--run-time", type=_instant, default=datetime.now(UTC))
    for each in (daily, repair, silver, withdraw):
        tables = SILVER_TABLES if each is silver else EXTRACTED_TABLES
        each.add_argument(
            "--tables", nargs="+", type=_table, default=tables, metavar="NAME[:KEY]"
        )
    for each in (gate, recover, ingest, compaction):
        each.add_argument("--table", type=_table, default=ORDERS, metavar="NAME[:KEY]")
    for each in (daily, gate):
        each.add_argument("--checks", nargs="+", choices=CHECKS, default=())
    extract.add_argument(
        "--tables",
        nargs="+",
        type=lambda text: text.partition(":")[::2],
        default=[(table.name, "") for table in EXTRACTED_TABLES],
        metavar="NAME[:CHANGE_COLUMN]",
        help="any tables of the source, declared or not",
    )
    withdraw.add_argument("start", type=_instant, metavar="START")
    withdraw.add_argument("end", type=_instant, metavar="END")
    daily.add_argument("--retry-seconds", type=_seconds, default=timedelta(minutes=5))
    stream.add_argument("output", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every-seconds", type=_seconds, help="keep polling instead of ending"
    )
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("location")
    query.add_argument("--store")
    query.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def _table(text: str) -> Table:
    name, _, key = text.partition(":")
    if name not in TABLES or (key and key not in TABLES[name].columns):
        raise ArgumentTypeError(f"{text} is not a declared table, or table:column")
    return replace(TABLES[name], keyed_by=key or None)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value
