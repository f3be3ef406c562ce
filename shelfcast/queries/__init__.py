"""Built-in jobs and reports over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files use ``output_dir`` if given, and a scratch folder otherwise.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "runs",
    "sources",
    "mapping",
    "accounting",
    "feeds",
    "changes",
    "patches",
    "logs",
    "streams",
    "insights",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
