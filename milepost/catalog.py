"""Discovery of built-in jobs and their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from milepost import plans, streaming

Job = Callable[..., DataFrame]

SHARED_VIEWS = Path(plans.__file__).with_name("shared_views.sql")


def jobs() -> dict[str, Job]:
    """Return all public batch and streaming functions that take ``(spark, data_dir)``, by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            functions = inspect.getmembers(module, inspect.isfunction)
            jobs_by_name |= {
                name: job for name, job in functions if _is_job(job, module_info.name)
            }
    return dict(sorted(jobs_by_name.items()))


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def requires_output_dir(job: Job) -> bool:
    """Return True if the job takes an ``output_dir`` for persisting tables, files or models."""
    return "output_dir" in inspect.signature(job).parameters


def get_equivalent_sql(job: Job) -> str | None:
    """Return DuckDB SQL that computes the job's result, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return f"{SHARED_VIEWS.read_text()}SELECT * FROM (\n{path.read_text()})"


def _is_job(function: Callable, module_name: str) -> bool:
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    )
