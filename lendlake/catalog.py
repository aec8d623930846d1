"""Registry of jobs by name, and their reference SQL definitions."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from lendlake import analytics, audits, models, plans, replay, reports, streaming

_PACKAGES = (reports, plans, audits, analytics, streaming, replay, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB SQL equivalent of each job with its default arguments, for jobs expressible in SQL.

    The queries live in the ``sql`` folder next to each job. They favour readability over performance, and the
    tests validate job output against them.
    """
    sql_files = {
        name: files(package) / "sql" / f"{name}.sql"
        for package in _PACKAGES
        for name in package.__all__
    }
    return {
        name: file.read_text(encoding="utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }
