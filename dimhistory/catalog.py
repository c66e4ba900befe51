"""Catalog of the library's jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from dimhistory import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by the ``plans`` subpackages and by ``streaming``."""
    package_names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    ]
    packages = [*map(importlib.import_module, package_names), streaming]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def parameters(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    job_parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in job_parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def get_reference_sql(job: Job) -> str | None:
    """Return DuckDB SQL that computes a job's default output from the input tables, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
