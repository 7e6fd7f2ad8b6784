"""The command line: run the whole job, a ready-made query, or your own SQL."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from forecourt.catalog import QUERIES, get_query_options, writes_tables
from forecourt.errors import ForecourtError
from forecourt.functions.money import DiscountUnit
from forecourt.plans.ingest.staging import REJECTED_FILES
from forecourt.plans.loads.designs import DESIGNS, WarehouseDesign
from forecourt.plans.loads.end_to_end import LAYERS, run_end_to_end
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.session import create_session
from forecourt.sources.layer import Layer
from forecourt.sources.views import create_views
from forecourt.streaming.loads import load_deliveries
from forecourt.tables import RAW_SALES

_BOOLEAN_VALUES = {"true": True, "false": False}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message if a job aborts or a path or name is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        options.command(options)
    except ForecourtError as error:
        raise SystemExit(*error.args) from error
    except AnalysisException as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    result_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="else print this many"
    )

    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("design", choices=DESIGNS)
    job_parser.add_argument(
        "csv", help="the folder of CSV files, or for run also a single one"
    )
    job_parser.add_argument(
        "output", help="the folder for the staging, warehouse and report layers"
    )
    job_parser.add_argument(
        "--discounts", type=DiscountUnit, metavar="{percent,fraction}"
    )
    job_parser.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="of the monthly report"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[job_parser], help="go from CSV files to the reports"
    )
    run_parser.add_argument(
        "--incremental", action="store_true", help="append instead of rebuilding"
    )
    run_parser.set_defaults(command=_run)

    watch_parser = subparsers.add_parser(
        "watch", parents=[job_parser], help="append the files not seen before"
    )
    watch_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for more"
    )
    watch_parser.set_defaults(command=_watch)

    query_parser = subparsers.add_parser(
        "query", parents=[result_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("tables", help="a layer, or a folder of <table>.parquet")
    query_parser.add_argument(
        "--output", help="the layer for the tables that the query writes"
    )
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    query_parser.set_defaults(command=_run_query)

    sql_parser = subparsers.add_parser(
        "sql", parents=[result_parser], help="run Spark SQL on published tables"
    )
    sql_parser.add_argument("folder", help="a layer, or the output of the run command")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables that have grown in many steps"
    )
    compact_parser.add_argument("layer")
    compact_parser.set_defaults(command=_compact)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    design = DESIGNS[options.design]
    root = Layer(create_session(), options.output)
    run_end_to_end(
        options.csv, design, root, options.discounts, options.year, options.incremental
    )
    _print_totals(root, design)


def _watch(options: argparse.Namespace) -> None:
    design = DESIGNS[options.design]
    root = Layer(create_session(), options.output)
    job = load_deliveries(
        root.spark, options.csv, design, options.discounts, options.year
    )
    if options.every:
        job.start(root, processingTime=f"{options.every} seconds").awaitTermination()
    else:
        _print_totals(job.catch_up(root), design)


def _print_totals(root: Layer, design: WarehouseDesign) -> None:
    staging, warehouse, _ = map(root.child, LAYERS)
    if not warehouse.version:
        print("No file has arrived yet.")
        return
    staged = staging[RAW_SALES.name].count()
    loaded = warehouse[design.sales.name].count()
    quarantined = warehouse[design.quarantine].count()
    rejected = staging[REJECTED_FILES].select("file_name").distinct().count()
    print(
        f"{staged} staged, {loaded} loaded, {quarantined} in quarantine, {rejected} rejected file(s)"
    )


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = dict(
        _parse_option(text, get_query_options(query)) for text in options.set
    )
    if options.output:
        if not writes_tables(query):
            raise SystemExit(
                f"{options.name} writes no tables; keep its result with --save."
            )
        query_kwargs["output"] = options.output
    _save_or_show(query(create_session(), options.tables, **query_kwargs), options)


def _parse_option(text: str, defaults: Mapping[str, Any]) -> tuple[str, Any]:
    """Parse ``name=value``, converting the value to the type of the option's default."""
    name, _, value = text.partition("=")
    if name not in defaults:
        raise SystemExit(
            f"The query has no option {name}; the list command shows all options."
        )
    option_type = type(defaults[name])
    parsers = {date: date.fromisoformat, bool: lambda raw: _BOOLEAN_VALUES[raw.lower()]}
    try:
        return name, parsers.get(option_type, option_type)(value)
    except (ValueError, KeyError, ArithmeticError) as error:
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}, not {value}."
        ) from error


def _run_sql(options: argparse.Namespace) -> None:
    """Run SQL on a layer (unqualified names) or a run's output (names like ``car_shop.sales``)."""
    # The views are for this one statement and don't belong in a shared catalog.
    root = Layer(
        create_session({"spark.sql.catalogImplementation": "in-memory"}), options.folder
    )
    layers = {name: layer for name in LAYERS if (layer := root.child(name)).version}
    if not root.version and not layers:
        raise SystemExit(f"Nothing is published at {root.path}.")
    for name, df in root.items():
        df.createOrReplaceTempView(name)
    for name, layer in layers.items():
        create_views(layer, name)
    _save_or_show(root.spark.sql(options.statement), options)


def _compact(options: argparse.Namespace) -> None:
    Layer(create_session(), options.layer).compact()


def _list_queries(options: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        defaults = (
            f"[{option}={value}]" for option, value in get_query_options(query).items()
        )
        print(f"{name:{width}} ", query.__doc__, *defaults)


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
