"""Query discovery for the CLI's ``list`` and ``query`` commands."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from filingdesk import jobs, plans, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the plan, job and streaming functions that take ``(spark, data_dir, ...)``."""
    queries = {}
    for package in (plans, jobs, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
