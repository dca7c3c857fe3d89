"""Registry of ready-to-run jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtick.plans import (
    ingest,
    learning,
    live,
    network,
    periods,
    replay,
    roads,
    upkeep,
    vehicles,
)

Job = Callable[..., DataFrame]

MODULES = (replay, ingest, live, periods, upkeep, roads, vehicles, network, learning)


def all_jobs() -> dict[str, Job]:
    """Discover the public ``(spark, data_dir, ...) -> DataFrame`` functions in the plan modules."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
