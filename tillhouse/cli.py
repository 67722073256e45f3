"""Command-line interface to bootstrap, load and inspect a warehouse, or run a single query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import queries
from tillhouse.functions.dates import utc_now
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.plans.bootstrap import LEGACY_TABLES, bootstrap
from tillhouse.plans.maintenance import compact, read_statistics, refresh_statistics
from tillhouse.plans.nightly import DEFAULT_LOOKBACK, SOURCE_NAMES, Sources, run_nightly
from tillhouse.session import build_session
from tillhouse.sources.landing import scan_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.state import list_superseded_state_dirs
from tillhouse.tables import EXECUTION_LOG, FACT_SALES


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in the :mod:`tillhouse.queries` modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name != "common" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    specs = LEGACY_TABLES if args.inherit_from else ()
    legacy_tables = {
        spec: scan_table(spark, args.inherit_from, spec.name) for spec in specs
    }
    bootstrap(
        Warehouse(spark, args.warehouse), legacy_tables, args.run_time, args.watermark
    )


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = Sources.landed(spark, args.data_dir, args.only)
    lookback = timedelta(days=args.lookback_days)
    run_nightly(spark, sources, args.warehouse, args.run_time, lookback=lookback)
    _status(spark, args)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    log_df = warehouse.read(EXECUTION_LOG)
    latest_df = log_df.filter(
        F.col("batch_id") == log_df.agg(F.max("batch_id")).first()[0]
    )
    latest_df.orderBy("execution_id").drop("server_name", "user_name", "batch_id").show(
        100, 60
    )
    Watermarks(warehouse).read().show(truncate=False)


def _statistics(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    refresh_statistics(warehouse, FACT_SALES)
    read_statistics(warehouse, FACT_SALES).show(truncate=False)


def _rewind(spark: SparkSession, args: argparse.Namespace) -> None:
    Watermarks(Warehouse(spark, args.warehouse)).reset(args.source, args.to, utc_now())


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    superseded_dirs = [
        path for table in warehouse.tables() for path in table.superseded()
    ]
    for path in superseded_dirs + list_superseded_state_dirs(warehouse):
        print(path)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact(Warehouse(spark, args.warehouse).table(FACT_SALES))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = find_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    bootstrap_cmd = add_command(
        "bootstrap", _bootstrap, "create a warehouse", "warehouse"
    )
    bootstrap_cmd.add_argument(
        "--inherit-from", metavar="DATA_DIR", help="take over dimensions and facts"
    )
    bootstrap_cmd.add_argument(
        "--watermark", help="load only what is newer", **time_kwargs
    )
    bootstrap_cmd.add_argument("--run-time", default=utc_now(), **time_kwargs)

    nightly_cmd = add_command(
        "nightly", _nightly, "run or restart a night", "data_dir", "warehouse"
    )
    nightly_cmd.add_argument(
        "--run-time", required=True, help="the same again to restart", **time_kwargs
    )
    nightly_cmd.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK.days)
    nightly_cmd.add_argument("--only", nargs="+", choices=SOURCE_NAMES, default=())

    add_command(
        "status", _status, "show the latest batch and the watermarks", "warehouse"
    )
    add_command(
        "statistics", _statistics, "show the statistics of the sales facts", "warehouse"
    )
    add_command(
        "superseded", _superseded, "list the folders of replaced tables", "warehouse"
    )
    add_command(
        "compact", _compact, "rewrite the sales facts into ordered files", "warehouse"
    )

    rewind_cmd = add_command(
        "rewind", _rewind, "have the next night read a source again", "warehouse"
    )
    rewind_cmd.add_argument("source", choices=SOURCE_NAMES)
    rewind_cmd.add_argument("--to", help="by default, to the beginning", **time_kwargs)

    query_cmd = add_command("query", _query, "run one query on a landing folder")
    query_cmd.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
