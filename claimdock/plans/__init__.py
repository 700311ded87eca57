"""Job definitions. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of Parquet tables and is never modified. Jobs that write tables put them
in `out_dir` and return the written data or a report on it. Without `out_dir`, the output is
temporary and lasts only until the application ends.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_HELPER_MODULES = {"inputs", "sql"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a `spark` parameter, keyed by name."""
    module_names = {
        info.name for info in pkgutil.iter_modules(__path__)
    } - _HELPER_MODULES
    modules = (
        importlib.import_module(f"{__name__}.{name}") for name in sorted(module_names)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }
