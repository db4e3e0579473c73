"""Command-line interface with one subcommand per job. Options are generated from the job's keyword-only parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any, get_args

from hfc_analytics.catalog import JOBS
from hfc_analytics.periods import DayRange
from hfc_analytics.session import build_session
from hfc_analytics.sinks.receivers import (
    BulkSender,
    Destination,
    HttpReceiver,
    Receiver,
)
from hfc_analytics.sources.database import Database
from hfc_analytics.sources.tables import OverlaySource, Source


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


def _load_destination(path: str) -> Destination:
    config = json.loads(Path(path).read_text())
    delivery = config.pop("delivery", None)
    return (
        BulkSender(HttpReceiver(**config), **delivery)
        if delivery
        else HttpReceiver(**config)
    )


def _parse_day_range(text: str) -> DayRange:
    first, last = text.split("..")
    return DayRange.of(first or None, last or None)


# argparse settings for non-string options. Credentials are read from files, never from command-line arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[DayRange]: {
        "nargs": "+",
        "type": _parse_day_range,
        "help": "like 2024-01-15..2024-01-22 or 2024-01-23..",
    },
    Receiver: {
        "type": _load_destination,
        "help": "JSON file with the search cluster's url, credentials and delivery",
    },
    int: {"type": int},
    float: {"type": float},
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    type_kwargs = next(
        (
            _ARGPARSE_KWARGS_BY_TYPE[tp]
            for tp in (annotation, *get_args(annotation))
            if tp in _ARGPARSE_KWARGS_BY_TYPE
        ),
        {},
    )
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": default,
            "help": "default: %(default)s" if default else None,
        }
    parser.add_argument(f"--{name.replace('_', '-')}", **(kwargs | type_kwargs))


def _get_job_options(job: str) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(JOBS[job]).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. A dataclass, such as the health rules, expands to one option per field."""
    parser = argparse.ArgumentParser(
        prog="hfc-analytics", description="Run one cable-network job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", metavar="FOLDER", help="folder of the Parquet source tables"
        )
        if inspect.signature(job).parameters["source"].annotation is not str:
            database_help = "JSON file with the database's url and options"
            source_group.add_argument(
                "--database",
                dest="source",
                type=_load_database_config,
                metavar="FILE",
                help=database_help,
            )
        if inspect.signature(job).parameters["source"].annotation is Source:
            subparser.add_argument(
                "--overlay",
                metavar="FOLDER",
                help="folder of topology tables to use instead",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="new folder for the result, instead of a preview",
        )
        for option in _get_job_options(name):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result as Parquet or show its first rows."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hfc_analytics").setLevel(logging.INFO)

    def resolve_option(option: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(option.annotation):
            return args[option.name]
        return option.annotation(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(option.annotation)
            }
        )

    options = {
        option.name: resolve_option(option) for option in _get_job_options(args["job"])
    }
    source = (
        OverlaySource(args["source"], args["overlay"])
        if args.get("overlay")
        else args["source"]
    )
    result_df = JOBS[args["job"]](build_session(), source, **options)
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show()
