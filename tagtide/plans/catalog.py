"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide.plans import (
    dashboards,
    estimates,
    graphs,
    learning,
    messages,
    moods,
    posts,
    publishing,
    stores,
    texts,
    trends,
)

MODULES = (
    publishing,
    dashboards,
    messages,
    stores,
    texts,
    posts,
    trends,
    moods,
    estimates,
    graphs,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
