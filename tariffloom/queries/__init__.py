"""Registry of jobs and reports, each a function of a SparkSession and an input data folder.

Jobs write to a new folder under ``spark.checkpoint.dir``, so a query never modifies its input.
To choose the output locations, call ``plans`` and ``streaming`` directly or use the CLI.

Constants ending in ``_SQL`` are DuckDB reference implementations of the queries. They read the
same tables and are not designed to scale. The tests compare the Spark and DuckDB results.
"""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tariffloom.queries import (
    activity,
    archive,
    billing,
    customers,
    ingest,
    insights,
    operations,
    quality,
    segments,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    archive,
    operations,
    insights,
    quality,
    billing,
    customers,
    activity,
    segments,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query(name: str, parameters: Mapping[str, str] | None = None) -> Query:
    """Return the query called ``name``, with any ``parameters`` parsed from strings and bound."""
    queries = get_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}."
        )
    _, _, *query_params = inspect.signature(queries[name]).parameters.values()
    parsers = {
        p.name: date.fromisoformat if p.annotation is date else p.annotation
        for p in query_params
    }
    raw_args = parameters or {}
    if raw_args.keys() - parsers.keys():
        raise ValueError(
            f"{name} takes these parameters: {', '.join(parsers) or 'none'}."
        )
    return partial(
        queries[name], **{key: parsers[key](value) for key, value in raw_args.items()}
    )
