"""Command-line interface for the jobs: `python -m kitsplit <job> <warehouse> ...`."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kitsplit.jobs import (
    breakout,
    catalogue,
    cleaning,
    extend,
    install,
    intake,
    monthly,
    repair,
    restore,
)
from kitsplit.plans.breakout import DISTRIBUTOR_ID, FORMAT_TYPE_ID
from kitsplit.session import get_session
from kitsplit.sources.conform import check_columns
from kitsplit.sources.inputs import Inputs
from kitsplit.sources.tables import (
    ENTRIES,
    EXPORT_LINES,
    REQUESTS,
    SALES,
    STORED_SALES,
    Table,
)
from kitsplit.sources.warehouse import Warehouse

Arguments = argparse.Namespace
Job = Callable[[Warehouse, Arguments], DataFrame | None]


def _install(warehouse: Warehouse, args: Arguments) -> None:
    install.install(warehouse, args.reset)


def _adopt(warehouse: Warehouse, args: Arguments) -> None:
    inputs = Inputs(warehouse.spark, args.folder)
    for table in (SALES, *install.INSTALLED_TABLES):
        check_columns(inputs.read_as_found(table), table)
    with warehouse.transaction() as txn:
        for table in (STORED_SALES, *install.INSTALLED_TABLES):
            txn.attach(table, inputs.path(table))


def _consolidate(warehouse: Warehouse, args: Arguments) -> None:
    install.consolidate(warehouse, args.table)


def _build_options(args: Arguments) -> breakout.Options:
    return breakout.Options(
        sales_table=args.table,
        distributor_id=args.distributor_id,
        format_type_id=args.format_type_id,
        weighted=args.weighted,
    )


def _break_out(warehouse: Warehouse, args: Arguments) -> DataFrame:
    options = _build_options(args)
    result = breakout.break_out_batch(
        warehouse, args.filedate, args.account, options, args.run_id
    )
    return result.replaced


def _backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return breakout.backfill(warehouse, _build_options(args)).replaced


def _process_requests(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return breakout.work_off_requests(
        warehouse, _read_source(warehouse, args, REQUESTS), _build_options(args)
    )


def _undo(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return restore.undo_calls(warehouse, (args.filedate, args.account))


def _read_source(warehouse: Warehouse, args: Arguments, table: Table) -> DataFrame:
    df = warehouse.spark.read.parquet(args.source)
    check_columns(df, table)
    return df


def _job_without_input(job: Callable[[Warehouse], DataFrame]) -> Job:
    return lambda warehouse, args: job(warehouse)


def _job_with_input(
    job: Callable[[Warehouse, DataFrame], DataFrame], table: Table
) -> Job:
    return lambda warehouse, args: job(warehouse, _read_source(warehouse, args, table))


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"kitsplit.{package}.queries"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _parser() -> argparse.ArgumentParser:
    output_args, warehouse_args, batch_args, breakout_args, source_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument("warehouse", help="root folder of the warehouse")
    output_args.add_argument(
        "--output", help="new folder for the result, instead of showing it"
    )
    batch_args.add_argument(
        "filedate", type=datetime.date.fromisoformat, help="as YYYY-MM-DD"
    )
    batch_args.add_argument("account")
    breakout_args.add_argument(
        "--table", default=SALES.name, help="sales table to work on"
    )
    breakout_args.add_argument("--distributor-id", type=int, default=DISTRIBUTOR_ID)
    breakout_args.add_argument("--format-type-id", type=int, default=FORMAT_TYPE_ID)
    breakout_args.add_argument(
        "--weighted", action="store_true", help="book weighted prices"
    )
    source_args.add_argument("source", help="Parquet file or folder to read")

    parser = argparse.ArgumentParser(
        prog="kitsplit", description="Split bundle sales into items."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, summary: str, job: Job, *parents) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, parents=[output_args, warehouse_args, *parents]
        )
        command.set_defaults(
            run=lambda spark, args: job(Warehouse(spark, args.warehouse), args)
        )
        return command

    command = add_job("install", "create missing tables", _install)
    command.add_argument(
        "--reset", action="store_true", help="empty the catalogue and archive"
    )
    command = add_job(
        "adopt", "take over existing Parquet tables without copying them", _adopt
    )
    command.add_argument("folder", help="folder with one <table>.parquet per table")
    command = add_job("consolidate", "merge the small files of a table", _consolidate)
    command.add_argument("table")
    command = add_job(
        "breakout", "archive and split one batch", _break_out, batch_args, breakout_args
    )
    command.add_argument(
        "--run-id", help="name under which a restart finds the finished call"
    )
    add_job(
        "backfill", "break out all batches not yet archived", _backfill, breakout_args
    )
    add_job(
        "requests",
        "work off a queue of calls",
        _process_requests,
        source_args,
        breakout_args,
    )
    add_job("undo", "put the bundle sales of one batch back", _undo, batch_args)
    add_job(
        "repair",
        "finish calls that stopped midway",
        _job_without_input(repair.finish_interrupted_calls),
    )
    add_job(
        "refill",
        "fill blank item rows from entries",
        _job_with_input(repair.backfill_blank_rows, ENTRIES),
        source_args,
    )
    add_job(
        "compact",
        "drop repeats from the archive",
        _job_without_input(repair.compact_archive),
    )
    add_job(
        "store-sales",
        "copy sales into folders by date",
        _job_with_input(intake.store_sales, SALES),
        source_args,
    )
    add_job(
        "load-files",
        "parse sales file lines",
        _job_with_input(intake.load_lines, EXPORT_LINES),
        source_args,
    )
    add_job(
        "merge",
        "merge deliveries into sales",
        _job_with_input(intake.merge_deliveries, EXPORT_LINES),
        source_args,
    )
    monthly_job = _job_with_input(monthly.process_deliveries, EXPORT_LINES)
    add_job(
        "monthly",
        "merge deliveries and split their bundle sales",
        monthly_job,
        source_args,
    )
    add_job(
        "add-late",
        "append late sales under new keys",
        _job_with_input(intake.add_late_sales, SALES),
        source_args,
    )
    add_job(
        "dedupe",
        "remove sales that were loaded twice",
        _job_without_input(cleaning.remove_reload_duplicates),
    )
    add_job(
        "validate",
        "store valid and invalid sales apart",
        _job_with_input(cleaning.validate, SALES),
        source_args,
    )
    add_job(
        "add-bundles",
        "load typed additions",
        _job_with_input(catalogue.load_additions, ENTRIES),
        source_args,
    )
    add_job(
        "extend",
        "add missing items and listings",
        _job_with_input(extend.extend_bundles, ENTRIES),
        source_args,
    )
    add_job(
        "apply-entries",
        "apply the latest entries",
        _job_with_input(catalogue.apply_entries, ENTRIES),
        source_args,
    )

    command = subparsers.add_parser(
        "query", help="run a query on a folder of tables", parents=[output_args]
    )
    command.add_argument(
        "query", type=_resolve_query, help="such as reports.top_items_per_account"
    )
    command.add_argument("folder", help="folder with one <table>.parquet per table")
    command.set_defaults(run=lambda spark, args: args.query(spark, args.folder))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args.run(get_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
