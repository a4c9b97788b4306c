"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftree.analytics import queries as analytics
from rooftree.models import queries as models
from rooftree.operators import queries as operators
from rooftree.plans import queries as plans
from rooftree.quality import queries as quality
from rooftree.sources import queries as sources
from rooftree.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, sources, operators, quality, streaming, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
