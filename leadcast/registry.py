"""Registry of the named queries that run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadcast.features import queries as features
from leadcast.models import queries as models
from leadcast.plans import queries as plans
from leadcast.reports import queries as reports
from leadcast.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (features, models, plans, reports, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
