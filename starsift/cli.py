"""Command-line interface, run with ``python -m starsift`` or ``spark-submit starsift/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from starsift.jobs.ingest import load_dump
from starsift.jobs.scripts import run_scripts
from starsift.queries import get_query_catalog
from starsift.queries.inputs import OUTPUT_DIR_CONF_KEY
from starsift.session import build_session
from starsift.sources.dumps import DumpFormat

MAX_DISPLAY_ROWS = 20
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    return arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Product-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    script_parser = subparsers.add_parser(
        "script", help="run command scripts over a dump and save reports"
    )
    script_parser.add_argument("dump", help="a text or .gz dump, or a folder of them")
    script_parser.add_argument("script", help="a command script or a folder of them")
    script_parser.add_argument("reports", help="the folder for the CSV reports")
    script_parser.add_argument(
        "--size", type=float, default=1.0, help="below 1 samples, above 1 replicates"
    )
    script_parser.add_argument(
        "--seed", type=int, default=0, help="for the sample and the random user"
    )
    script_parser.add_argument(
        "--table",
        help="a review table to use; it is loaded from the dump if it is missing",
    )
    _add_format_options(script_parser)
    script_parser.set_defaults(run=_run_scripts)

    load_parser = subparsers.add_parser(
        "load", help="parse dumps into a Parquet review table"
    )
    load_parser.add_argument("dump", help="a text or .gz dump, or a folder of them")
    load_parser.add_argument("table", help="the folder for the table")
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable score or time"
    )
    load_parser.add_argument(
        "--once",
        action="store_true",
        help="load the dumps only if there is no table yet",
    )
    _add_format_options(load_parser)
    load_parser.set_defaults(run=_run_load)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made job over a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="name",
        help="see the list subcommand",
    )
    query_parser.add_argument("data", help="the folder of input tables")
    query_parser.add_argument(
        "--output", help="a new folder to store the result in, instead of showing it"
    )
    query_parser.add_argument(
        "--keep", help="a folder in which the job's reports and tables outlast the run"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        run=_list_queries
    )
    return parser


def _add_format_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--line-end",
        choices=LINE_ENDINGS,
        help="what alone ends a line of a text dump (default: any)",
    )
    parser.add_argument(
        "--encoding",
        help="of all dumps (default: UTF-8 where valid, else and in .gz ISO-8859-1)",
    )


def _get_dump_format(arguments: argparse.Namespace) -> DumpFormat:
    return DumpFormat(LINE_ENDINGS.get(arguments.line_end), arguments.encoding)


def _run_scripts(arguments: argparse.Namespace) -> int:
    paths = arguments.dump, arguments.script, arguments.reports
    options = (
        arguments.size,
        arguments.seed,
        arguments.table,
        _get_dump_format(arguments),
    )
    results = run_scripts(build_session(), *paths, *options)
    for result in results:
        if result.report:
            print(result.report.path)
            result.report.read().show(MAX_DISPLAY_ROWS, truncate=False)
    return int(any(result.refusal for result in results))


def _run_load(arguments: argparse.Namespace) -> int:
    options = arguments.strict, _get_dump_format(arguments), arguments.once
    reviews_df = load_dump(build_session(), arguments.dump, arguments.table, *options)
    print(f"{arguments.table} holds {reviews_df.count()} reviews")
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    spark = build_session().newSession()
    if arguments.keep:
        spark.conf.set(OUTPUT_DIR_CONF_KEY, arguments.keep)
    result_df = get_query_catalog()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in get_query_catalog().items():
        print(f"{name:30} {inspect.getdoc(query)}")
    return 0
