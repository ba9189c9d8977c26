"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hearthlake.jobs import changes, models, quality, reports, streams
from hearthlake.plans import (
    business_cycle,
    extracts,
    layouts,
    load,
    report_suite,
    serving,
    versions,
    year_end,
)

_MODULES = {
    "reports": [reports],
    "quality": [quality],
    "changes": [changes],
    "plans": [
        load,
        report_suite,
        business_cycle,
        serving,
        versions,
        extracts,
        layouts,
        year_end,
    ],
    "streams": [streams],
    "models": [models],
}


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


GROUPS = {
    group: {
        name: job for module in modules for name, job in _discover_jobs(module).items()
    }
    for group, modules in _MODULES.items()
}

JOBS = {name: job for jobs in GROUPS.values() for name, job in jobs.items()}
