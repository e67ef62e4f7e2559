"""Reference SQL queries for validating job results on another engine.

Each job that can be expressed in SQL has a ``sql/<job>.sql`` file in its package. The queries run
on DuckDB over the source tables, are not tuned for scale, and share no logic with the jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or ``None`` if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
