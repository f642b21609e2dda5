"""Discover the built-in jobs: public functions in the package that take ``(spark, landing_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("analytics", "datasets", "plans", "streaming", "warehouse")


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs keyed by name. Each job reads a landing directory and returns a DataFrame."""
    jobs = {}
    for package in (importlib.import_module(f"wattlake.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == [
                    "spark",
                    "landing_dir",
                ]
                if has_job_params and signature.return_annotation is DataFrame:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
