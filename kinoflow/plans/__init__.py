"""Ready-made jobs: each public function ``job(spark, folder) -> DataFrame``
reads the raw tables from ``folder`` and returns one result.

``find_job(name)`` looks a job up by name across the plan modules, and
``python -m kinoflow.plans NAME INPUT_FOLDER OUTPUT_PATH`` runs one and
writes its result as Parquet.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

PLAN_MODULES = (
    "kinoflow.plans.movies",
    "kinoflow.plans.rating_sets",
    "kinoflow.plans.activity",
    "kinoflow.plans.plays",
    "kinoflow.plans.viewers",
    "kinoflow.plans.catalog",
    "kinoflow.plans.rules",
    "kinoflow.plans.documents",
)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    names = [p.name for p in params]
    return names[:2] == ["spark", "folder"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:])


def jobs() -> dict[str, Callable]:
    found: dict[str, Callable] = {}
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError as exc:
            if exc.name != module_name:
                raise
            continue
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module_name:
                found[name] = fn
    return found


def find_job(name: str) -> Callable:
    return jobs()[name]
