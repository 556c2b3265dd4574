"""Registry for looking up jobs, queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from millrace.streaming.runner import Report

Query = Callable[[SparkSession, str], DataFrame]
Job = TypeVar("Job", bound=Callable[..., Report])

_queries: dict[str, Query] = {}
_jobs: dict[str, Callable[..., Report]] = {}


def query(function: Query) -> Query:
    """Register a function that takes (spark, data_dir) as a query."""
    _queries[function.__name__] = function
    return function


def job(function: Job) -> Job:
    """Register a function as a job, exposing it as a CLI command with its parameters as options."""
    _jobs[function.__name__.replace("_", "-")] = function
    return function


def _import_plans() -> None:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in alphabetical order."""
    _import_plans()
    return dict(sorted(_queries.items()))


def all_jobs() -> dict[str, Callable[..., Report]]:
    """Return all jobs keyed by command name, in alphabetical order."""
    _import_plans()
    return dict(sorted(_jobs.items()))


def _subject(function: Callable) -> str:
    return function.__module__.rpartition(".")[0]


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]


def render_catalog() -> str:
    """Render all jobs and queries with their summaries as Markdown, grouped by domain."""
    lines = ["# Jobs and queries", "", "Written by `python -m millrace catalog`."]
    for package in sorted(set(map(_subject, all_queries().values()))):
        lines += [
            "",
            f"## {package.rpartition('.')[2].title()}",
            "",
            get_docstring_summary(importlib.import_module(package)),
        ]
        for heading, functions in {
            "Jobs": all_jobs(),
            "Queries": all_queries(),
        }.items():
            entries = {
                name: function
                for name, function in functions.items()
                if _subject(function) == package
            }
            lines += [
                "",
                f"### {heading}",
                "",
                *(
                    f"- `{name}`: {get_docstring_summary(entries[name])}"
                    for name in entries
                ),
            ]
    return "\n".join(lines)


def get_check_sql(function: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    sql_path = resources.files(_subject(function)) / "sql" / f"{function.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
