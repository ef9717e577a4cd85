"""Catalog of built-in jobs: every public function that takes ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rosterflow import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Discover the jobs in ``plans`` and ``streaming`` and return them keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public = func.__module__ == module.name and not name.startswith("_")
                if is_public and inspect.getfullargspec(func).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = func
    return jobs_by_name
