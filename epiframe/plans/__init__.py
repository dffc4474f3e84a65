"""Report entry points: ``plan(spark, data_dir)`` reads a data directory and returns a DataFrame without publishing it.

``epiframe report`` runs these plans. Campaign-specific plans take the campaign as a third argument. To change a
threshold, call the underlying function in ``epiframe.reports`` or ``epiframe.models``. To filter the doses or
read them from the prepared store, see ``epiframe.dose_reports``. The ``sql`` directory defines the expected results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
