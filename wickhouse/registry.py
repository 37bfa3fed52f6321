"""Registry of query functions by name. Each takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickhouse.analytics import queries as analytics
from wickhouse.models import queries as models
from wickhouse.plans import queries as plans
from wickhouse.quality import queries as quality
from wickhouse.sources import queries as sources
from wickhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sources, plans, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
