"""Load, check, model and monitor order data.

The exit status is 0 on success, 1 if data was missing, turned away or failed a test, and 2 for a
wrong command line, so that a scheduler can alert on it.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit import registry
from gatekit.errors import DataError
from gatekit.history.snapshots import take_snapshot
from gatekit.loads import export, staging
from gatekit.loads.append import WAREHOUSE_SCHEMA, compact_retries
from gatekit.models.data_tests import require_passing
from gatekit.models.layer import CORE, DEFAULT_SCHEMA
from gatekit.plans import cleanup
from gatekit.plans.accounting import run_accounting
from gatekit.plans.daily import require_tests_passed, run_daily
from gatekit.plans.full_replace import run_full_replace
from gatekit.plans.reports import write_reports
from gatekit.plans.store import Store
from gatekit.plans.strict_files import run_files
from gatekit.quality.gate import THRESHOLD, validate_threshold
from gatekit.session import build_session
from gatekit.streaming import launch

log = logging.getLogger(__name__)

SHOWN_ROWS = 25


def _store(args: Namespace) -> Store:
    return Store(build_session(), args.store, args.table_name)


def _print_report(rows: DataFrame, stored_in: str | None = None) -> None:
    rows.show(SHOWN_ROWS, truncate=False)
    if stored_in:
        log.info("The store's table %s holds the whole report", stored_in)


def daily(args: Namespace) -> None:
    """Gate and load the waiting deliveries, build and test the models, and record each run."""
    options = (
        args.target_date,
        args.threshold,
        args.dry_run,
        args.schema,
        args.keep_extra_columns,
    )
    runs = run_daily(_store(args), args.source, *options)
    if not args.dry_run:
        _print_report(runs.orderBy("batch_id"), "journal")
        require_tests_passed(runs)


def load_files(args: Namespace) -> None:
    """Load named CSV files behind the schema and quality gates; fail if any does not pass."""
    options = args.threshold, args.dry_run, args.keep_extra_columns
    runs = run_files(_store(args), args.files, *options)
    if runs is not None:
        _print_report(runs.orderBy("file_id"), "file_reports")


def full_replace(args: Namespace) -> None:
    """Replace a warehouse table with an export that holds all orders."""
    runs = run_full_replace(_store(args), args.source, args.threshold)
    _print_report(runs.orderBy("batch_id"), "full_replace/journal")


def account(args: Namespace) -> None:
    """Record what would become of every record of some CSV files, without loading any."""
    ledger = run_accounting(_store(args), args.files, args.threshold)
    _print_report(ledger.groupBy("fate").count().orderBy("fate"), "ledger")


def report(args: Namespace) -> None:
    """Write the order report, latest orders, customer dashboard and run reconciliation."""
    for name, rows in write_reports(_store(args), args.schema).items():
        _print_report(rows, f"reports/{name}")


def build_models(args: Namespace) -> None:
    """Rebuild all models from the staging table."""
    store = _store(args)
    layer = store.models(args.schema)
    layer.build(store.staging.read(), args.schema_only)
    _print_report(layer.describe())


def check_models(args: Namespace) -> None:
    """Run the data tests on the core model; fail if any row breaks one."""
    require_passing(_store(args).models(args.schema).table(CORE).read())
    log.info("All data tests passed")


def drop_models(args: Namespace) -> None:
    """Drop a model schema with its tables."""
    _store(args).models(args.schema).drop()


def snapshot(args: Namespace) -> None:
    """Merge the staging table into a type 2 history."""
    store = _store(args)
    take_snapshot(
        store.table(args.history), store.staging.read(), datetime.now(UTC), args.watch
    )
    store.models(args.schema).register(store.table(args.history), args.history)


def dedupe_staging(args: Namespace) -> None:
    """Leave the first stored row of each order id in the staging table."""
    staging.dedupe_table(_store(args).staging)


def compact_warehouse(args: Namespace) -> None:
    """Remove the warehouse rows that retried loads appended twice."""
    days = compact_retries(_store(args).warehouse)
    _print_report(days.where(F.col("runs_affected") > 0).orderBy("load_date"))


def roll_back(args: Namespace) -> None:
    """Take the rows of failed runs out of staging and restore each order's last good version."""
    store = _store(args)
    failed_runs = store.audit.read().where(~F.col("success"))
    warehouse = store.warehouse.read_or_empty(WAREHOUSE_SCHEMA)
    restored = staging.roll_back(store.staging, warehouse, failed_runs)
    log.info("Restored %d orders", restored.count())


def clean_up(args: Namespace) -> None:
    """Optionally drop a model schema, then measure and list the files that no table needs."""
    sizes = cleanup.clean_up(_store(args), args.drop_schema)
    sizes.show(sizes.count(), truncate=False)
    log.info(
        "The store's table %s lists the files that may be removed", cleanup.RECLAIMABLE
    )


def export_table(args: Namespace) -> None:
    """Write a stored table as headerless CSV for a database bulk load."""
    export.write_bulk_csv(
        _store(args).table(args.table).read(), args.folder, args.quote_all
    )


def show(args: Namespace) -> None:
    """Print a few rows of a stored table."""
    rows = _store(args).table(args.table).read()
    if args.order_date:
        rows = staging.filter_by_order_date(rows, args.order_date)
    staging.preview(rows, args.rows).show(args.rows, truncate=False)


def query(args: Namespace) -> None:
    """Run a named query over a dataset folder, and print or store its result."""
    result = registry.get_all_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_report(result)


def list_queries(args: Namespace) -> None:
    """Say what each named query does."""
    for package in registry.PACKAGES:
        print(f"{package}:")
        for name, function in registry.get_package_queries(package).items():
            print(f"  {name:30}{function.__doc__}")


def stream(args: Namespace) -> None:
    """Run a streaming job over the files that arrive in a dataset folder."""
    job, rows = launch.JOBS[args.job](build_session(), args.data_dir, args.folder)
    if args.every:
        job.start(rows, processingTime=args.every).awaitTermination()
    else:
        _print_report(job.drain(rows))


def percentage(text: str) -> float:
    """A threshold from the command line."""
    validate_threshold(float(text))
    return float(text)


def _build_option_parser(*flags: str, **settings: object) -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(*flags, **settings)
    return shared


def build_parser() -> ArgumentParser:
    """The command line; each command is named after, and described by, its function."""
    parser = ArgumentParser(prog="gatekit", description=__doc__)
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def command(
        run: Callable[[Namespace], None], *options: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        sub = commands.add_parser(name, parents=options, help=text, description=text)
        sub.set_defaults(run=run)
        return sub

    store = _build_option_parser(
        "--store", required=True, help="folder that holds the tables"
    )
    store.add_argument(
        "--table-name", default="orders", help="the store's name in the audit log"
    )
    source = _build_option_parser(
        "source", help="landing folder, or one CSV file or folder"
    )
    gate = _build_option_parser(
        "--threshold", type=percentage, default=THRESHOLD, help="least percent clean"
    )
    dry_run = _build_option_parser(
        "--dry-run", action="store_true", help="read and write nothing"
    )
    schema = _build_option_parser(
        "--schema", default=DEFAULT_SCHEMA, help="catalog schema of the models"
    )
    table = _build_option_parser(
        "table", help="name under the store, such as staging or audit"
    )
    extra = _build_option_parser(
        "--keep-extra-columns", action="store_true", help="load all CSV columns"
    )

    command(daily, store, source, gate, schema, dry_run, extra).add_argument(
        "--target-date",
        type=date.fromisoformat,
        help="leave deliveries of later days waiting",
    )
    command(load_files, store, gate, dry_run, extra).add_argument("files", nargs="+")
    command(full_replace, store, source, gate)
    command(account, store, gate).add_argument(
        "files", help="a CSV file or a folder of them"
    )
    command(report, store, schema)

    command(build_models, store, schema).add_argument(
        "--schema-only", action="store_true", help="create the tables without any order"
    )
    command(check_models, store, schema)
    command(drop_models, store).add_argument("--schema", required=True)
    sub = command(snapshot, store, schema)
    sub.add_argument(
        "--history", default="order_history", help="name of the history table"
    )
    sub.add_argument(
        "--watch", nargs="+", default=["status"], help="columns that open a version"
    )

    command(dedupe_staging, store)
    command(compact_warehouse, store)
    command(roll_back, store)
    command(clean_up, store).add_argument(
        "--drop-schema", help="model schema to drop first"
    )
    sub = command(export_table, store, table)
    sub.add_argument("folder", help="new folder for the files")
    sub.add_argument(
        "--quote-all", action="store_true", help="quote and backslash-escape values"
    )
    sub = command(show, store, table)
    sub.add_argument("--rows", type=int, default=10)
    sub.add_argument(
        "--order-date", type=date.fromisoformat, help="only orders of this date"
    )

    sub = command(query)
    sub.add_argument("name", choices=registry.get_all_queries(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("--output", help="new folder for the whole result, as Parquet")
    command(list_queries)
    sub = command(stream)
    sub.add_argument("job", choices=launch.JOBS)
    sub.add_argument("data_dir")
    sub.add_argument(
        "folder", help="the job's checkpoint and tables; reuse it to resume"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatekit").setLevel(logging.INFO)
    try:
        args.run(args)
    except (DataError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
