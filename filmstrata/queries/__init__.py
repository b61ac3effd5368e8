"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables of :mod:`filmstrata.sources.tables`. A query that runs a job
writes to a new scratch directory and returns the job's output.

Companion ``*_sql`` modules define the equivalent DuckDB SQL, used as a reference in tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "layer_jobs",
    "ingest",
    "profiling",
    "charts",
    "catalog",
    "incremental",
    "streams",
    "monitoring",
    "estimates",
    "learning",
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public query functions of the topic modules, keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
