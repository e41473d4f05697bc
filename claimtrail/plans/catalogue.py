"""Registry of jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtrail.plans import (
    audits,
    diagnoses,
    estimates,
    funnel,
    incidence,
    live,
    lookups,
    modelling,
    patients,
    reporting,
    tables,
    treatment,
    upkeep,
    vendors,
)

Job = Callable[..., DataFrame]

TOPICS = (
    tables,
    reporting,
    funnel,
    audits,
    incidence,
    lookups,
    diagnoses,
    patients,
    treatment,
    vendors,
    upkeep,
    live,
    estimates,
    modelling,
)

JOBS: dict[str, Job] = {
    name: job
    for module in TOPICS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and inspect.getmodule(job) is module
    and not name.startswith("_")
}


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query for default arguments, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
