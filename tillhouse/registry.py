"""Registry of all queries that run on a snapshot folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.dashboard import queries as dashboard
from tillhouse.ingestion import queries as ingestion
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.profiling import queries as profiling
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

_MODULES = (
    plans,
    ingestion,
    models,
    dashboard,
    quality,
    streaming,
    profiling,
    analytics,
    learning,
)

# Every public function defined in a ``queries`` module is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
