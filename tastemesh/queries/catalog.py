"""Registry of all built-in queries, keyed by name."""

import inspect

from tastemesh.queries import (
    files,
    learning,
    maintenance,
    prediction,
    ratings,
    recommendation,
    similarity,
    streams,
)

QUERIES = {
    name: function
    for module in (
        files,
        ratings,
        similarity,
        prediction,
        recommendation,
        maintenance,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
