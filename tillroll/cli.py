"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillroll.catalog import Job, jobs
from tillroll.functions.dates import today
from tillroll.plans.ingest.load import load_exports, open_loaded_shop, open_loaded_shops
from tillroll.plans.reports.batch import STANDARD_MEASURES, Statement
from tillroll.plans.reports.monthly import close_months
from tillroll.plans.synthetic.dataset import write_dataset
from tillroll.session import build_session
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop
from tillroll.streaming.runner import Pace

# A command exits with status 1 if any result row matches its condition, so schedulers can detect the failure.
FAILURE_CONDITIONS = {
    "load": "NOT loadable",
    "ingest_dry_run": "NOT loadable",
    "sql_report_batch": "status = 'failed'",
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    command, job, save_path, show_rows = (
        arguments.pop(name) for name in ("command", "job", "save", "show")
    )
    spark = build_session()
    result = job(spark, **_resolve_job_arguments(spark, arguments))
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    elif command in FAILURE_CONDITIONS:
        result = materialize(result)
    result.show(show_rows, truncate=60)
    return int(
        command in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[command]).isEmpty()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Load, check and analyse an online shop's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in {
        "generate": write_dataset,
        "load": load_exports,
        "close": close_months,
        **jobs(),
    }.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name)
        elif name == "out_dir":
            parser.add_argument(
                option,
                help="where to keep what the job writes (default: scratch space)",
            )
        elif name == "statements":
            parser.add_argument(
                option,
                metavar="FILE",
                nargs="+",
                type=_statement,
                help="one statement per file",
            )
        elif name == "pace":
            parser.add_argument(
                "--batch-bytes",
                type=int,
                help="input per batch (default: a gigabyte per core)",
            )
            parser.add_argument(
                "--poll-seconds",
                type=float,
                help="keep running and look for files this often",
            )
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif name == "as_of" or isinstance(default, date):
            help_text = "a date or 'today' (default: %(default)s)"
            parser.add_argument(
                option, type=_day, default=default or "today", help=help_text
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                option, nargs="+", default=default, help="(default: %(default)s)"
            )
        else:
            parser.add_argument(
                option,
                type=type(default),
                default=default,
                help="(default: %(default)s)",
            )
        if parameter.annotation == "Source":
            group = parser.add_mutually_exclusive_group()
            group.add_argument(
                "--storefront",
                help="source is the output of a load; read this storefront",
            )
            group.add_argument(
                "--stored",
                action="store_true",
                help="source holds rebuilt or arranged tables",
            )
            if job.__name__ in STANDARD_MEASURES:
                group.add_argument(
                    "--all-storefronts",
                    action="store_true",
                    help="report on each loaded storefront",
                )


def _resolve_job_arguments(spark: SparkSession, arguments: dict) -> dict:
    if storefront := arguments.pop("storefront", None):
        arguments["source"] = open_loaded_shop(spark, arguments["source"], storefront)
    if arguments.pop("all_storefronts", False):
        arguments["source"] = open_loaded_shops(spark, arguments["source"])
    if arguments.pop("stored", False):
        arguments["source"] = Shop.stored(spark, arguments["source"])
    if "batch_bytes" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("batch_bytes"), arguments.pop("poll_seconds")
        )
    return arguments


def _day(text: str) -> date:
    """Parse an ISO date, or return the current UTC date for ``today``."""
    return today() if text == "today" else date.fromisoformat(text)


def _statement(path: str) -> Statement:
    try:
        return Statement.from_file(Path(path))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
