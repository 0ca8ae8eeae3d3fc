"""Reference implementations of the jobs in plain DuckDB SQL over the raw feeds.

``sql/NAME.sql`` next to a job's module defines the expected output of job ``NAME`` with its default arguments.
The queries share no code with the Spark implementation, so they can independently validate both that code and a
deployment's results. They may reference the relations defined in ``star.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the complete reference query for a job, or None if its result can't be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    shared_sql = Path(__file__).with_name("star.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
