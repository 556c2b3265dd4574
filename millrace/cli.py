"""Command-line interface: one subcommand per job, with its parameters as options, and one to run queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import Row, SparkSession

from millrace.plans.catalog import (
    all_jobs,
    all_queries,
    render_catalog,
    get_docstring_summary,
)
from millrace.session import build_session
from millrace.streaming.runner import Report, Run

# Help text for shared options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "source": "where the input is read from",
    "output": "where the result is written",
    "state": "folder for the job's progress; use the same one again to resume",
    "quarantine": "folder for rejected input, with the reason",
    "registry": "the table of registered schemas",
    "tables": "where the tables are kept",
    "load": "a name for this run's data, which makes the run safe to repeat",
    "grace_seconds": "how long after its end a window accepts late rows",
}
_RUN_OPTIONS = ("interval", "seconds", "files_per_batch", "records_per_batch")


def _print_row(row: Row) -> None:
    print(json.dumps(row.asDict(), default=str), flush=True)


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a parameter's type annotation."""
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Callable:
        return {
            "action": "store_const",
            "const": _print_row,
            "help": "print each row as it arises",
        }
    if origin is Sequence and get_origin(type_args[0]) is None:
        return {"type": type_args[0], "nargs": "*"}
    if origin is not None:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "streaming", "By default the job takes what is there and stops."
    )
    group.add_argument(
        "--interval",
        type=float,
        help="keep running, with a batch every so many seconds",
    )
    group.add_argument("--seconds", type=float, help="stop after this long")
    group.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    group.add_argument(
        "--records-per-batch", type=int, help="most records of a broker in one batch"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if type_hints[name] is Run:
            _add_run_options(parser)
        elif type_hints[name] is not SparkSession:
            help_text = _OPTION_HELP.get(name, "")
            if parameter.default is parameter.empty:
                kwargs = {"required": True, "help": help_text}
            else:
                kwargs = {
                    "default": parameter.default,
                    "help": f"{help_text} (default: %(default)s)",
                }
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs | _argparse_kwargs(type_hints[name]),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Spark jobs for keyed event logs."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "catalog", help="List all jobs and queries with their purpose."
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of datasets."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    for name, job in all_jobs().items():
        help_kwargs = {
            "help": get_docstring_summary(job),
            "description": inspect.getdoc(job),
        }
        _add_job_options(subparsers.add_parser(name, **help_kwargs), job)
    return parser


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_job(
    spark: SparkSession, job: Callable[..., Report], options: dict[str, Any]
) -> Report:
    if "interval" not in options:
        return job(spark, **options)
    run_options = {name: options.pop(name) for name in _RUN_OPTIONS}
    with _stop_on_signal() as stop_event:
        return job(spark, **options, run=Run(stop=stop_event, **run_options))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job's report is printed as a line of JSON."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "catalog":
        print(render_catalog())
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(master)
    if command != "query":
        print(json.dumps(_run_job(spark, all_jobs()[command], options)))
        return
    result = all_queries()[options["name"]](spark, options["data_dir"])
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(truncate=60)
