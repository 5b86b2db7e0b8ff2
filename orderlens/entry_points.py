"""Entry point discovery: finds public functions in ``plans`` and ``streaming`` that take a session and a source."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

import orderlens.plans
import orderlens.streaming

# Jobs that only support file input name their source parameter ``data_dir``.
_LEADING_PARAMETERS = (["spark", "source"], ["spark", "data_dir"])


def parameters(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)


def discover_entry_points() -> dict[str, Callable]:
    entry_points = {}
    for package in (orderlens.plans, orderlens.streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public = func.__module__ == module.name and not name.startswith("_")
                if is_public and parameters(func)[:2] in _LEADING_PARAMETERS:
                    entry_points[name] = func
    return entry_points
