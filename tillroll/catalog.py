"""Job registry and lookup of the reference SQL that defines each job's expected result."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillroll import streaming
from tillroll.plans import (
    baskets,
    changes,
    customers,
    ingest,
    models,
    products,
    quality,
    reports,
    revenue,
    sketches,
    synthetic,
    warehouse,
)

Job = Callable[..., DataFrame]

AREAS = (
    ingest,
    quality,
    warehouse,
    changes,
    reports,
    customers,
    products,
    revenue,
    baskets,
    sketches,
    models,
    synthetic,
    streaming,
)


def jobs() -> dict[str, Job]:
    """Return all jobs exported by the packages in ``AREAS``, keyed by name."""
    return {
        name: getattr(package, name) for package in AREAS for name in package.__all__
    }


def plain_sql(job: Job) -> str | None:
    """Return the job's reference SQL, a naive DuckDB query over the landed tables, or None if it has no SQL equivalent.

    The query is stored next to the job's module as ``<job name>.sql``. Tests compare its result with the job's output.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
