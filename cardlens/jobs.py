"""Job discovery: every function `run_<name>(spark, data, ...)` in the package is exposed as the job `<name>`."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("sources", "plans", "maintenance", "graph", "streaming", "learning")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a Spark session and the data directory; other parameters have defaults."""
    modules = [
        import_module(f"cardlens.{package}.{module_info.name}")
        for package in PACKAGES
        for module_info in pkgutil.iter_modules(
            import_module(f"cardlens.{package}").__path__
        )
    ]
    return get_module_jobs(*modules)


def get_module_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs in the given modules, keyed by name."""
    return {
        name.removeprefix("run_"): job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith("run_")
    }
