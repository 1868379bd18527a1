"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quartercast.plans import (
    dashboard,
    features,
    feeds,
    forecasts,
    models,
    panel,
    reports,
    streams,
)

_MODULES = (feeds, panel, features, models, reports, forecasts, dashboard, streams)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
        if not name.startswith("_")
    }
