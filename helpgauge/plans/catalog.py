"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helpgauge.plans import (
    articles,
    classifying,
    enriching,
    feeds,
    history,
    journeys,
    learning,
    loading,
    retention,
    trends,
    tuning,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_PROCESSING = (loading, history, classifying, feeds, enriching, retention)
_ANALYSIS = (tuning, users, articles, trends, journeys, learning)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_PROCESSING, *_ANALYSIS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
