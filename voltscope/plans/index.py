"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans import (
    adoption,
    charts,
    cleaning,
    estimates,
    extracts,
    features,
    fleet,
    linear_prices,
    overview,
    quality,
    ranges,
    streams,
    study,
    tree_prices,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    study,
    overview,
    extracts,
    cleaning,
    quality,
    adoption,
    ranges,
    charts,
    estimates,
    features,
    fleet,
    linear_prices,
    tree_prices,
    upkeep,
    streams,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
