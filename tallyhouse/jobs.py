"""Discovery of batch jobs that can be run by name on a feed directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallyhouse import analytics, masterdata, models, plans, quality, warehouse

Job = Callable[..., DataFrame]


def discover_batch_jobs() -> dict[str, Job]:
    """Return public functions whose first parameters are ``spark`` and ``source``, by name."""
    jobs = {}
    for package in (plans, warehouse, quality, masterdata, analytics, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    jobs[name] = func
    return jobs


def get_doc_summary(func: Callable) -> str:
    """Return the first line of a function's docstring with backticks removed."""
    return inspect.getdoc(func).partition("\n")[0].replace("`", "")
