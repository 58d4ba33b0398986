"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekglass.plans import (
    audience,
    briefs,
    customers,
    lookups,
    models,
    products,
    profiling,
    properties,
    tracking,
    weekly,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        models,
        profiling,
        tracking,
        properties,
        weekly,
        customers,
        products,
        briefs,
        lookups,
        audience,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
