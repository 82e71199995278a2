"""Run the warehouse's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.mart import now_literal, run_log
from martwright.plans.incremental.update import update_warehouse
from martwright.plans.sales import FIRST_LOAD_DATE
from martwright.plans.star.gate import GateClosed
from martwright.plans.star.load import DEFAULT_LAYOUT, Layout, load_star
from martwright.plans.warehouse import (
    STAGES,
    Warehouse,
    export_products,
    publish_products,
)
from martwright.registry import discover_queries
from martwright.runtime import build_session
from martwright.sources.csv_folder import list_landing_files
from martwright.sources.store import Store
from martwright.sources.tables import MissingTable, read_source_tables


def _layout_from_options(options: argparse.Namespace) -> Layout:
    return Layout(options.partition_facts, options.partition_customers)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
        return None
    return result


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = read_source_tables(spark, options.data)
    store = Store(spark, options.store)
    files = (
        list_landing_files(spark, options.files)
        if options.files
        else tables["landing_files"]
    )
    regions = None if options.no_repairs else tables["country_region"]
    warehouse = Warehouse(
        store, files, regions, options.load_date, _layout_from_options(options)
    )
    warehouse.run(options.stage or STAGES)
    return _runs(spark, options)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = read_source_tables(spark, options.data)
    return load_star(
        Store(spark, options.store),
        tables,
        options.load_date,
        _layout_from_options(options),
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return update_warehouse(
        Store(spark, options.store),
        read_source_tables(spark, options.data),
        through=options.through,
        cancel_on_negatives=options.cancel_on_negatives,
        repair=options.repair,
    ).orderBy("loaded_at", ascending=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.store)
    publish_products(store)
    export_products(store)
    return _runs(spark, options)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.store)
    print(*store.folders(options.table), sep="\n")
    return store.read(options.table)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).rewrite(options.table)


def _runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    runs = run_log(Store(spark, options.store)).orderBy("started_at", ascending=False)
    return runs.select("process", "started_at", "duration_s", "outcome", "comment")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and what each returns")

    def command(action, purpose: str, data: bool = True, store: bool = True):
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=purpose, description=purpose
        )
        sub.set_defaults(action=action)
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        if data:
            sub.add_argument(
                "--data", required=True, help="the folder of source tables"
            )
        if store:
            sub.add_argument(
                "--store", required=True, help="the warehouse's root folder"
            )
        return sub

    query = command(_query, "run one query", store=False)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    build = command(_build, "build the warehouse from delivered CSV files")
    build.add_argument(
        "--files", help="a folder of CSV files, in place of landing_files"
    )
    build.add_argument(
        "--stage", action="append", choices=STAGES, help="run only these stages"
    )
    build.add_argument(
        "--no-repairs", action="store_true", help="leave missing values missing"
    )
    load = command(_load, "load the star schema from the typed first-batch tables")
    for loader in (build, load):
        loader.add_argument(
            "--load-date", type=date.fromisoformat, default=FIRST_LOAD_DATE
        )
        for table, default in DEFAULT_LAYOUT._asdict().items():
            purpose = f"SQL for a row's partition number (default: {default})"
            loader.add_argument(f"--partition-{table}", default=default, help=purpose)

    update = command(_update, "merge the waiting batches of the typed delta tables")
    update.add_argument("--through", help="the loaded_at of the last batch to merge")
    update.add_argument(
        "--cancel-on-negatives",
        action="store_true",
        help="skip batches with a negative line",
    )
    update.add_argument(
        "--repair", action="store_true", help="check and repair each batch first"
    )
    command(_publish, "publish the data products and their CSV extracts", data=False)
    command(_runs, "print the run log, newest first", data=False)
    command(_show, "print a stored table and its folders", data=False).add_argument(
        "table"
    )
    command(_compact, "gather a table's appended folders", data=False).add_argument(
        "table"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it stopped, and 3 if it ended with failed checks."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    started = now_literal()
    try:
        result = options.action(spark, options)
    except (GateClosed, MissingTable) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.rows, truncate=60)
    if options.action in (_build, _load, _update, _publish):
        runs = run_log(Store(spark, options.store)).filter(
            F.col("started_at") >= started
        )
        if failed := runs.filter("outcome = 'FAILED'").first():
            print(f"{failed.process}: {failed.comment}", file=sys.stderr)
            return 3
    return 0
