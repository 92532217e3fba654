"""Unoptimized DuckDB reference queries that define each job's expected output.

The queries live in the ``sql`` directory next to each job and expect the input tables to be
registered under their own names. No job runs them: they serve as documentation and for
cross-checking results against a second engine.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_plain_sql(job: Callable) -> bool:
    """Return whether the job has a reference query."""
    return _get_sql_file(job).is_file()


def load_plain_sql(job: Callable) -> str:
    """Load a job's full reference query, which assumes default options and no existing store."""
    shared_file = files("shelfrank.plans") / "sql" / "examinations_and_scores.sql"
    return f"{shared_file.read_text('utf-8')}\nSELECT * FROM (\n{_get_sql_file(job).read_text('utf-8')})"


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
