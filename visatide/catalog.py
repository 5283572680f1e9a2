"""Look up jobs and their reference SQL statements by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Sequence
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from visatide.plans.dashboard import queries as dashboard
from visatide.plans.employment import queries as employment
from visatide.plans.eoi import queries as eoi
from visatide.plans.extracts import queries as extracts
from visatide.plans.models import queries as models
from visatide.plans.pool import queries as pool
from visatide.plans.programs import queries as programs
from visatide.plans.quotas import queries as quotas
from visatide.plans.releases import queries as releases
from visatide.plans.scrape import queries as scrape
from visatide.streaming import queries as streaming

_MODULES = (
    eoi,
    pool,
    extracts,
    dashboard,
    releases,
    employment,
    quotas,
    programs,
    scrape,
    models,
    streaming,
)


def get_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return job functions by name. Each takes a SparkSession, the source data directory and job options."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statement(
    name: str, modules: Sequence[ModuleType] = _MODULES
) -> str | None:
    """Return the job's equivalent DuckDB statement, or None if the job cannot be expressed in SQL.

    Each ``${other}`` placeholder is recursively replaced with the named statement as a subquery.
    """
    for module in modules:
        sql_file = files(module.__package__) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            statement = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)}",
                lambda match: f"(\n{get_sql_statement(match[1], modules)})",
                statement,
            )
    return None
