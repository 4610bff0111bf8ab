"""Named jobs. Each job is a function ``job(spark, data_dir) -> DataFrame``.

``find_job(name)`` looks a job up by name across the plan modules, which is what the
command line (``python -m fleetflow``) and the tests use.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

PLAN_MODULES = [
    "fleetflow.plans.orders",
    "fleetflow.plans.order_reports",
    "fleetflow.plans.logs",
    "fleetflow.plans.fleet",
    "fleetflow.plans.replication",
    "fleetflow.plans.warehouse",
]


def find_job(name: str) -> Callable:
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module_name:
            return job
    raise KeyError(f"no job named {name!r}")
