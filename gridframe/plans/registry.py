"""Entry point discovery for the command line."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from gridframe import plans, streaming


@cache
def entry_points(reading: str = "data_dir") -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` and `streaming` that take `(spark, data_dir)`, keyed by name.

    With `reading="warehouse"`, return those that take `(spark, warehouse)` and read job outputs.
    """
    functions_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", reading]:
                    functions_by_name[name] = function
    return functions_by_name
