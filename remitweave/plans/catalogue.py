"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from remitweave import plans


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in `plans` whose first parameters are `spark` and `data_dir`."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
